"""Data lake reports. Each report takes DataFrames and returns a DataFrame."""
