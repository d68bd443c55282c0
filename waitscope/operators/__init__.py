"""Transformations that take DataFrames or a `Star` schema and return DataFrames."""
