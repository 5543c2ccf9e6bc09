"""Incremental versions of the profiling and rate jobs on Structured Streaming.

Each job takes a streaming DataFrame, keeps its aggregate in Spark's state
store (under a checkpoint folder, so a restart neither loses nor double counts
rows), and appends the rows changed by every micro-batch to an update log.
The current result is the latest logged row of every key.
"""
