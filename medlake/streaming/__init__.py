"""Structured Streaming jobs: raw record versions arrive as a stream.

Every job reads the raw table as a file stream (any order, any batch split,
late rows included) and keeps its state under a checkpoint folder, so a
stopped job resumes without losing or double-counting rows.
"""
