"""The catalogue questions and batch jobs, as functions over lazy DataFrames."""
