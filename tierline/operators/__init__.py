"""DataFrame transformations: business rules and the generic operators they build on."""
