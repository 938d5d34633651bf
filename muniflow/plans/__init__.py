"""The import jobs and their reports, each a function from DataFrames to DataFrames."""
