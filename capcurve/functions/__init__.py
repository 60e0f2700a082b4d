"""Column expressions and their scalar helper functions."""
