"""Table-level operators of the exposure, premium and claims build.

Each operator is a function from DataFrames to a DataFrame, built from Spark's own
expressions so Catalyst can prune, push down and fuse them.
"""
