"""Structured Streaming jobs whose results match a batch run, regardless of arrival order or batching.

No watermark is set, because a late row is a data quality finding and must not be dropped. Deduplication
state is therefore kept indefinitely: off-heap in RocksDB, or as bitmaps where every record is tracked.
"""
