"""Structured Streaming jobs over payment records and JSON Lines log arrivals.

Sources are folders of arriving Parquet files. Every job keeps a checkpoint, so a
stopped stream restarted with the same checkpoint neither loses nor repeats rows.
"""
