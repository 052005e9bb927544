"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each job processes the files added since its last run on the same ``warehouse_dir`` and returns the
table that it maintains. No job sets a watermark, so late-arriving data is never dropped.
"""
