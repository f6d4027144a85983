"""Table-level jobs: each function takes DataFrames and returns a DataFrame."""
