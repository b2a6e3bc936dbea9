"""Jobs that read sources and stored state, compose operators, and publish or return the result."""
