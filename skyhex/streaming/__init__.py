"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Rows can arrive days late and must still be processed, so a watermark alone is not enough. State
ingestion and weather matching keep recent rows in Spark's state store and fall back to stored
tables only for rows behind the watermark. The other jobs persist their state in warehouse tables,
read only the hourly partitions that a batch affects, and recompute only the results it can change.
All writes are idempotent, so replaying a batch after a restart is safe.
"""
