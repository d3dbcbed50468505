"""DataFrame transformations. Each takes and returns DataFrames and is independent of the storage layer."""
