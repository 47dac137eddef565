"""DataFrame-to-DataFrame transformations. This package does not read or write tables."""
