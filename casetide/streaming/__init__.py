"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, an output directory and a checkpoint
directory (``progress``), and returns the running query. A job restarted with the same directories
resumes from its checkpoint.
"""
