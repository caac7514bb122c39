"""Streaming versions of the key-value state and the visit-counter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.plans import keyed_tables, kv_state
from reelstat.plans.keyed_tables import DEFAULT_BUCKETS

SITE_COUNTER = "visit_count"
#: State kept on the executors' disks, with a bounded part of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(stream: DataFrame, sink, checkpoint: str, name: str | None, available_now: bool, output_mode: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_kv_state_stream(
    spark: SparkSession,
    writes: DataFrame,
    state_path: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int | None = DEFAULT_BUCKETS,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the key-value state table current from a stream of set requests.

    Each micro-batch is merged with :func:`reelstat.plans.kv_state.upsert_state`:
    only newer valid writes replace a key's row, so late, repeated and
    replayed records are harmless and the stream holds no state of its own.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        kv_state.upsert_state(spark, state_path, batch, buckets)

    return _start(writes, sink, checkpoint, name, available_now, "append")


def hit_totals(hits: DataFrame) -> DataFrame:
    """Streaming totals per counter: distinct ``hit_id`` values, copies once."""
    return (
        hits.select("hit_id", "counter")
        .dropDuplicates(["hit_id"])
        .groupBy("counter")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def hits_by_minute(hits: DataFrame) -> DataFrame:
    """Streaming hits per UTC minute of ``ts``, and those of the site counter."""
    return (
        hits.select("hit_id", "counter", "ts")
        .dropDuplicates(["hit_id"])
        .groupBy(F.window("ts", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("counter") == SITE_COUNTER).alias("site_hits"),
        )
        .select(F.col("w.start").alias("window_start"), "hits", "site_hits")
    )


def _start_totals(
    spark: SparkSession,
    totals: DataFrame,
    key_cols: list[str],
    table_path: str,
    checkpoint: str,
    available_now: bool,
    buckets: int,
    name: str | None,
) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        # The table reads its updates twice; unless they are kept, the stream's state is read and written twice, too.
        changed = batch.persist()
        keyed_tables.upsert(spark, table_path, changed, key_cols, (), buckets)
        changed.unpersist()

    # A query keeps the settings that it starts with, and one that restarts those of its checkpoint.
    ours = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        return _start(totals, sink, checkpoint, name, available_now, "update")
    finally:
        for key in ours:
            spark.conf.unset(key)


def start_visit_count_stream(
    spark: SparkSession,
    hits: DataFrame,
    totals_path: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int | None = DEFAULT_BUCKETS,
    name: str | None = None,
) -> StreamingQuery:
    """Keep per-counter hit totals current from a stream of hits.

    The de-duplication of ``hit_id`` and the running totals live in the
    stream's state store (partitioned by key across executors, and on their
    disks, since it remembers every hit); each batch emits the changed totals,
    which replace the stored rows.
    """
    return _start_totals(spark, hit_totals(hits), ["counter"], totals_path, checkpoint, available_now, buckets, name)


def start_hits_per_minute_stream(
    spark: SparkSession,
    hits: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int | None = DEFAULT_BUCKETS,
    name: str | None = None,
) -> StreamingQuery:
    """Keep hits per minute current from a stream of hits, late hits included."""
    return _start_totals(spark, hits_by_minute(hits), ["window_start"], table_path, checkpoint, available_now, buckets, name)
