"""Column functions: price cells, plain numbers, rounding."""
