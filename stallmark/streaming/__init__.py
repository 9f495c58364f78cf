"""Structured Streaming jobs.

Each job takes streaming DataFrames and a namespace, and returns the started query. By default it processes the
available data and stops, which suits scheduled runs; with `every="1 hour"` it keeps running at that interval.

Rows can arrive months late and must not be dropped, so a watermark could never evict state from a state store. State
is kept in partitioned tables instead, and every write is idempotent because a restart replays a micro-batch.
"""
