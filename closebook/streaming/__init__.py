"""Structured Streaming jobs that incrementally update extracts and totals.

Each ``start_*`` function takes streaming DataFrames from any source and returns the running query. Checkpoints are
stored next to the output, so calling it again resumes the query. No watermark is set, because a financial close must
never drop late data.
"""
