"""Readers that load tables, CSV files and constants into DataFrames with a declared schema."""
