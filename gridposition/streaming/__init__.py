"""Structured Streaming jobs that update tables incrementally as feed data arrives.

Readings can arrive weeks late and must still be counted, so no watermark could safely evict
their state. Most jobs therefore store state in their own date-partitioned tables and update only
the partitions affected by each micro-batch.
"""
