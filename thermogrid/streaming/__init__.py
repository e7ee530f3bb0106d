"""Streaming jobs that incrementally update stored tables.

Corrections can arrive months late and must not be dropped, so a watermark could never evict state.
Instead of a state store, the jobs use daily Parquet partitions, and each micro-batch reads and rewrites
only the affected days. Batch processing is idempotent, which gives exactly-once results.
"""
