"""Query plans: the jobs' logic as functions from DataFrames to DataFrames."""
