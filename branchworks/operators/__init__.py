"""Operators: DataFrames in, DataFrames out, with reference SQL per area."""
