"""Column expressions for the cells of a permit sheet. All are native and never fail on a cell."""
