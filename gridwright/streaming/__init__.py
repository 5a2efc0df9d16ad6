"""Structured Streaming jobs that incrementally update result tables.

Each job takes a streaming DataFrame and an output folder, which also stores its checkpoint. It processes
all available data and returns, or keeps running if given a trigger interval. When restarted on the same
folder, it resumes from the checkpoint: Spark replays the last incomplete micro-batch, and the tables skip
any batch they have already committed.
"""
