"""Structured Streaming jobs that incrementally update tables in a store.

Each ``start_...`` function returns a running query. Without ``every``, the query processes the available data and
stops, which suits scheduled runs; with a trigger interval such as ``"1 minute"``, it keeps running. No job uses a
watermark: rows can arrive months late with dates that are years off, and they must not be dropped.
"""
