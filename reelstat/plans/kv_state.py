"""The key-value service's state table, rebuilt from its set-request log or
updated in place from a new batch of requests.

The state table holds one row per key (``kv_key, kv_value, write_id, ts``)
with its latest valid write; rejected requests (no value) go to a separate
quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import keyed_state
from reelstat.plans import keyed_tables

KEY = ["kv_key"]
ORDER = ["ts", "write_id"]


def rebuild_state(
    spark: SparkSession,
    writes: DataFrame,
    state_path: str,
    quarantine_path: str | None = None,
    buckets: int | None = keyed_tables.DEFAULT_BUCKETS,
) -> DataFrame:
    """Replace the state table with the replay of the whole log; return it read back."""
    if quarantine_path:
        keyed_state.rejected_writes(writes).write.mode("overwrite").parquet(quarantine_path)
    latest = keyed_state.latest_by_key(writes)
    keyed_tables.write_keyed_table(latest, state_path, KEY, buckets)
    return read_state(spark, state_path)


def upsert_state(
    spark: SparkSession,
    state_path: str,
    batch_writes: DataFrame,
    buckets: int | None = keyed_tables.DEFAULT_BUCKETS,
) -> None:
    """Merge a batch of set requests into the state table in place.

    Only newer valid writes replace stored rows; rejected writes and writes
    older than the stored one change nothing; re-merging a batch is harmless.
    """
    latest = keyed_state.latest_by_key(batch_writes)
    keyed_tables.upsert(spark, state_path, latest, KEY, ORDER, buckets)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return keyed_tables.read_keyed_table(spark, state_path).select(*keyed_state.STATE_COLUMNS)
