"""DataFrame transformations. Each processes all pools at once and writes no tables."""
