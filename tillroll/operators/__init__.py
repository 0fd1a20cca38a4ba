"""Operators: pure functions from shop tables (and feeds) to DataFrames or new tables."""
