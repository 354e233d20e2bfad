"""Structured Streaming jobs that keep warehouse tables up to date.

None of them uses a watermark, because late data must never be dropped. Running aggregates use the RocksDB
state store. State that would need an entry per row of a large table is kept in Parquet tables instead, and each
micro-batch reads only the time range it affects. Every job checkpoints under its warehouse and all writes are
idempotent, so a restart neither loses nor duplicates rows.
"""
