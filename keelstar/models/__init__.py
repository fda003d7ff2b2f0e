"""Star schema tables defined as DataFrame transformations. This package does not write any data."""
