"""Batch jobs that take DataFrames as input and maintain tables under an output directory."""
