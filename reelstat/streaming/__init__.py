"""Continuously maintained tables fed by Structured Streaming.

Every stream here writes through ``foreachBatch`` into a keyed table
(:mod:`reelstat.plans.keyed_tables`) with an idempotent upsert, and keeps its
progress and aggregation state in a checkpoint folder.  A restarted query
resumes from the checkpoint; a micro-batch replayed after a failure rewrites
the same rows, so nothing is lost or applied twice.  No watermark drops late
records: service logs can arrive days late and still count.
"""
