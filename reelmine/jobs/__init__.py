"""Batch jobs. Each job takes DataFrames as input and writes under the given output folder."""
