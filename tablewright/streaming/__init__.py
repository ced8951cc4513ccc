"""Structured Streaming counterparts of the audits, profiles, exports and conversions.

Every query checkpoints its progress (and state) so that a stop and restart neither loses nor
repeats input; sinks are Parquet file sinks (exactly-once through their commit log) or
``foreachBatch`` writers that put each micro-batch into its own folder and skip a folder that
an earlier attempt already committed, which makes replays idempotent without deleting anything.
"""
