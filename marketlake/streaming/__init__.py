"""Structured Streaming jobs that incrementally update tables as files arrive.

Corrections can arrive years late, so no watermark could safely evict a price bar or a statement
metric. That state is kept in tables partitioned by date or by ticker hash, and each micro-batch
reads and rewrites only the affected partitions. Every update is idempotent, so replaying a batch
after a restart has no effect. Only the load monitor's counts use Spark's state store.
"""
