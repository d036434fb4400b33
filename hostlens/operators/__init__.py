"""Reusable analytic operators: DataFrames in, DataFrames out, no actions."""
