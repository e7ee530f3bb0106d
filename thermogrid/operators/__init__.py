"""DataFrame transformations. None writes to the data lake, though a few trigger counts or checkpoints.

Two conventions guard against data skew. Raw rows are first aggregated or deduplicated to the latest per
key, so duplicates of a hot key are combined map-side. After that, a city or region has at most one row
per day or hour, so window partitions are bounded by the date range rather than the input size.
"""
