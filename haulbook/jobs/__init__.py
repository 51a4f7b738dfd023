"""Batch jobs that write output. Each takes input DataFrames or folders, and an output path."""
