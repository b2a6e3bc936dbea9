"""Read source tables, publish results and materialize intermediate tables."""
