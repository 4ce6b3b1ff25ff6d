"""Structured Streaming jobs over the tracking and order tables.

Every job reads a folder of Parquet files as a stream with a fixed schema,
keeps its progress and state in a checkpoint folder, and writes a sink
that a restarted job continues without loss or duplicates.
"""
