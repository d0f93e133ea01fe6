"""Structured Streaming jobs that incrementally update output tables.

Nodes can deliver points months late and none may be dropped, so the jobs use no watermarks.
Without a watermark, Spark's state store would retain every point forever. History is therefore
stored in partitioned tables, and a micro-batch reads and rewrites only the affected partitions.
Batch writes are idempotent, which makes restarts safe.
"""
