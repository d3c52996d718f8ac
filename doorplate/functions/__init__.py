"""Column expressions for row-level transformations and checks."""
