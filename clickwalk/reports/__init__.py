"""Reports grouped by subject. Each function takes DataFrames and returns a DataFrame, independent of storage."""
