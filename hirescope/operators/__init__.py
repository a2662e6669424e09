"""DataFrame operators: deduplication, cleaning, ranking, distributions,
trends and text mining.  Each takes DataFrames and parameters and returns a
DataFrame."""
