"""Streams whose answers late records can revise: reads answered as of their
time, and hits numbered by their time.

A late write changes the value every later read of its key saw; a late hit
shifts the number of every later hit of its counter.  Each micro-batch finds,
per touched key, its earliest new record ("first").  A per-key summary table
(the counter's total, or the key's latest write; the greatest stored key; the
last batch applied) gives the carry-in at first, so a key whose new records
all follow its stored ones touches no stored row.  A key with late records
recomputes its tail from first onwards, with the batch-independent skew-safe
scans.  Tables are partitioned by (key bucket, UTC day), so reads and rewrites
touch only the buckets of touched keys and the days from first onwards.

Answers are written before the summary, and keys whose summary already
records a batch are skipped: a micro-batch replayed after a failure, even one
whose summary write was lost, leaves the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.operators import keyed_state
from reelstat.plans import keyed_tables
from reelstat.plans.keyed_tables import BUCKET, DAY, DEFAULT_BUCKETS, bucket_of, day_of
from reelstat.session import default_parallelism


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _event_key(ts: str, kind: Column, event_id: str) -> Column:
    return F.struct(F.col(ts).alias("ts"), kind.cast("int").alias("kind"), F.col(event_id).alias("event_id"))


def _firsts(new: DataFrame, key: str, first: Column, buckets: int) -> tuple[DataFrame, dict]:
    """Earliest new record per touched key, with its bucket and day, and the
    pruning bounds over all of them (touched buckets are at most ``buckets``).
    ``first`` orders the records by ``ts`` before all else.  The table is kept
    until the caller unpersists it."""
    starts = (
        new.groupBy(key)
        .agg(F.min(first).alias("__first"), day_of(F.min("ts")).alias("__first_day"))
        .withColumn(BUCKET, bucket_of([key], buckets))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    bounds = starts.agg(
        F.min("__first_day").alias("min_day"),
        F.max("__first_day").alias("max_day"),
        F.collect_set(BUCKET).alias("buckets"),
    ).first()
    return starts, bounds.asDict()


def _touched(stored: DataFrame, bounds: dict) -> DataFrame:
    return stored.where(F.col(BUCKET).isin(bounds["buckets"]))


def apply_read_batch(
    spark: SparkSession,
    answers_path: str,
    log_path: str,
    summary_path: str,
    batch: DataFrame,
    batch_id: int,
    buckets: int | None = DEFAULT_BUCKETS,
) -> None:
    """Fold one batch of key-value events (see :func:`keyed_state.kv_events`)
    into the read-answer table.

    Accepted writes are appended to the write log first.  A per-key summary
    (greatest event, latest write, last batch applied) gives the carry-in: the
    latest write before the batch's earliest event of the key, unless a stored
    write lies at or after that event, in which case the key's log is scanned.
    Keys whose new events all follow their stored ones only answer their new
    reads; keys with late events re-answer their stored reads from the earliest
    late event on.  Answers are written before the summary, and keys whose
    summary already records this batch are skipped, so replays are harmless.
    """
    new = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    n = keyed_tables.append_batch(
        spark,
        log_path,
        new.where(F.col("kind") == 0).select("kv_key", "ts", F.col("event_id").alias("write_id"), "kv_value"),
        ["kv_key"],
        "ts",
        batch_id,
        buckets,
    )
    event_key = _event_key("ts", F.col("kind"), "event_id")
    firsts, bounds = _firsts(new, "kv_key", event_key, n)
    if bounds["min_day"] is None:
        firsts.unpersist()
        new.unpersist()
        return
    latest_new = new.groupBy("kv_key").agg(
        F.max(event_key).alias("__last_new"),
        F.max(F.when(F.col("kind") == 0, F.struct("ts", F.col("event_id").alias("write_id"), "kv_value"))).alias(
            "__last_new_write"
        ),
    )
    starts = firsts.join(latest_new, "kv_key")
    if keyed_tables.table_exists(spark, summary_path):
        summary = _touched(keyed_tables.read_partitions(spark, summary_path), bounds).drop(BUCKET)
        starts = starts.join(summary, "kv_key", "left")
    else:
        starts = (
            starts.withColumn("last_event", F.lit(None).cast(starts.schema["__first"].dataType))
            .withColumn("last_write", F.lit(None).cast(starts.schema["__last_new_write"].dataType))
            .withColumn("applied_batch", F.lit(None).cast("long"))
        )
    stored_write_key = F.struct(
        F.col("last_write.ts").alias("ts"), F.lit(0).alias("kind"), F.col("last_write.write_id").alias("event_id")
    )
    pending = (
        starts.where(F.col("applied_batch").isNull() | (F.col("applied_batch") < batch_id))
        .withColumn("__late", F.col("last_event").isNotNull() & (F.col("__first") <= F.col("last_event")))
        .withColumn("__scan", F.col("last_write").isNotNull() & (stored_write_key >= F.col("__first")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    fresh = new.join(pending.select("kv_key"), "kv_key", "left_semi")
    write_key = _event_key("ts", F.lit(0), "write_id")
    scan_days = pending.where("__scan").agg(F.max("__first_day").alias("hi")).first()["hi"]
    late_day = pending.where("__late").agg(F.min("__first_day").alias("lo")).first()["lo"]
    log = _touched(keyed_tables.read_partitions(spark, log_path), bounds)
    carry = pending.where(~F.col("__scan")).select("kv_key", F.col("last_write").alias("c"))
    if scan_days is not None:
        scanned = (
            log.where(F.col(DAY) <= scan_days)
            .join(pending.where("__scan").select("kv_key", "__first"), "kv_key")
            .where(write_key < F.col("__first"))
            .groupBy("kv_key")
            .agg(F.max(F.struct("ts", "write_id", "kv_value")).alias("c"))
        )
        carry = carry.unionByName(scanned)
    tail = carry.where(F.col("c").isNotNull()).select(
        "kv_key", "c.ts", F.lit(0).alias("kind"), F.col("c.write_id").alias("event_id"), "c.kv_value"
    ).unionByName(fresh)
    if late_day is not None:
        late = pending.where("__late").select("kv_key", "__first")
        stored_writes = (
            log.where(F.col(DAY) >= late_day)
            .join(late, "kv_key")
            .where(write_key >= F.col("__first"))
            .select("kv_key", "ts", F.lit(0).alias("kind"), F.col("write_id").alias("event_id"), "kv_value")
        )
        tail = tail.unionByName(stored_writes)
        if keyed_tables.table_exists(spark, answers_path):
            stored_reads = (
                _touched(keyed_tables.read_partitions(spark, answers_path), bounds)
                .where(F.col(DAY) >= late_day)
                .join(late, "kv_key")
                .where(_event_key("ts", F.lit(1), "read_id") >= F.col("__first"))
                .select("kv_key", "ts", F.lit(1).alias("kind"), F.col("read_id").alias("event_id"),
                        F.lit(None).cast("string").alias("kv_value"))
            )
            tail = tail.unionByName(stored_reads)
    answered = keyed_state.reads_as_of(tail)
    keyed_tables.upsert(spark, answers_path, answered, ["read_id"], (), n, bucket_cols=["kv_key"], day_col="ts")
    summary_rows = pending.select(
        "kv_key",
        F.greatest(F.col("last_event"), F.col("__last_new")).alias("last_event"),
        F.greatest(F.col("last_write"), F.col("__last_new_write")).alias("last_write"),
        F.lit(batch_id).cast("long").alias("applied_batch"),
    )
    keyed_tables.upsert(spark, summary_path, summary_rows, ["kv_key"], (), n)
    pending.unpersist()
    firsts.unpersist()
    new.unpersist()


def start_read_answers_stream(
    spark: SparkSession,
    writes: DataFrame,
    reads: DataFrame,
    answers_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int | None = DEFAULT_BUCKETS,
    name: str | None = None,
    summary_path: str | None = None,
) -> StreamingQuery:
    """Answer streaming get requests with the value their key held at their time.

    ``answers_path`` is a keyed table (``read_id, kv_key, ts, kv_value``);
    ``log_path`` keeps the accepted writes and ``summary_path`` (default
    ``<answers_path>_summary``) the per-key summary.  A write that arrives
    after reads it precedes in ``ts`` revises their rows.
    """
    events = keyed_state.kv_events(writes, reads)
    summary = summary_path or answers_path.rstrip("/") + "_summary"

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_read_batch(spark, answers_path, log_path, summary, batch, batch_id, buckets)

    return _start(events, sink, checkpoint, available_now, name)


def apply_hit_batch(
    spark: SparkSession,
    numbers_path: str,
    summary_path: str,
    batch: DataFrame,
    batch_id: int,
    buckets: int | None = DEFAULT_BUCKETS,
) -> None:
    """Fold one batch of hits into the hit-number table and its counter summary.

    ``numbers_path`` holds ``hit_id, counter, ts, visit_number``, partitioned
    by counter bucket and UTC day; ``summary_path`` holds per counter its
    total, its greatest ``ts`` and the last batch applied.  A counter whose new
    hits all come after its stored ones takes its carry-in from the summary;
    only a counter with late hits reads its stored hits from the earliest late
    hit onwards and renumbers them, from the least number they had.  That is
    the same before and after the batch is stored, so a batch replayed after a
    failure changes nothing twice.  The numbers are written before the summary,
    and a counter whose summary already records this batch is skipped.

    A counter's hits from its earliest new one onwards are replaced as a whole,
    so no stored hit is looked up by its id.
    """
    new = batch.select("hit_id", "counter", "ts").persist(StorageLevel.MEMORY_AND_DISK)
    numbers_exist = keyed_tables.table_exists(spark, numbers_path)
    n = keyed_tables.table_buckets(spark, numbers_path) if numbers_exist else None
    n = n or buckets or default_parallelism(spark)
    firsts, bounds = _firsts(new, "counter", F.col("ts"), n)
    if bounds["min_day"] is None:
        firsts.unpersist()
        new.unpersist()
        return
    if keyed_tables.table_exists(spark, summary_path):
        summary = _touched(keyed_tables.read_partitions(spark, summary_path), bounds).drop(BUCKET)
        starts = firsts.join(summary, "counter", "left")
    else:
        starts = (
            firsts.withColumn("total", F.lit(None).cast("long"))
            .withColumn("last_ts", F.lit(None).cast("timestamp"))
            .withColumn("applied_batch", F.lit(None).cast("long"))
        )
    starts = (
        starts.withColumn("__applied", F.coalesce(F.col("applied_batch") >= batch_id, F.lit(False)))
        .withColumn("__late", ~F.col("__applied") & F.coalesce(F.col("__first") <= F.col("last_ts"), F.lit(False)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    found = starts.agg(F.min(F.when(F.col("__late"), F.col("__first_day"))).alias("late_day"), F.bool_or("__applied").alias("replayed")).first()
    pending = starts.where(~F.col("__applied"))
    tail = new.join(pending.select("counter"), "counter", "left_semi").select(*new.columns) if found["replayed"] else new
    base = pending.select("counter", F.coalesce("total", F.lit(0)).alias("__base"))
    prior = None
    if numbers_exist and found["late_day"] is not None:
        prior = (
            _touched(keyed_tables.read_partitions(spark, numbers_path), bounds)
            .where(F.col(DAY) >= found["late_day"])
            .join(pending.where("__late").select("counter", "__first"), "counter")
            .where(F.col("ts") >= F.col("__first"))
            .select("hit_id", "counter", "ts", "visit_number")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        tail = tail.unionByName(prior.drop("visit_number"))
        least = prior.groupBy("counter").agg(F.min("visit_number").alias("__least"))
        base = base.join(least, "counter", "left").select("counter", F.coalesce(F.col("__least") - 1, "__base").alias("__base"))
    numbered = (
        keyed_state.running_count(tail)
        .join(base, "counter")
        .select("hit_id", "counter", "ts", (F.col("visit_number") + F.col("__base")).alias("visit_number"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def before_tail(stored: DataFrame) -> DataFrame:
        began = stored.join(pending.select("counter", "__first"), "counter", "left")
        return began.where(F.col("__first").isNull() | (F.col("ts") < F.col("__first")))

    keyed_tables.replace_rows(spark, numbers_path, numbered, before_tail, ["counter"], n, day_col="ts")
    summary_rows = numbered.groupBy("counter").agg(
        F.max("visit_number").alias("total"),
        F.max("ts").alias("last_ts"),
        F.lit(batch_id).cast("long").alias("applied_batch"),
    )
    keyed_tables.upsert(spark, summary_path, summary_rows, ["counter"], (), n)
    for frame in (numbered, prior, starts, firsts, new):
        if frame is not None:
            frame.unpersist()


def start_hit_numbers_stream(
    spark: SparkSession,
    hits: DataFrame,
    numbers_path: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int | None = DEFAULT_BUCKETS,
    name: str | None = None,
    summary_path: str | None = None,
) -> StreamingQuery:
    """Number streaming visit-counter hits by their time, late hits included.

    ``numbers_path`` is a keyed table (``hit_id, counter, ts, visit_number``)
    partitioned by counter bucket and day; a late hit takes the number its
    ``ts`` gives it and renumbers the later hits of its counter.  The counter
    summary lives at ``summary_path`` (default: ``<numbers_path>_summary``).
    """
    summary = summary_path or numbers_path.rstrip("/") + "_summary"

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_hit_batch(spark, numbers_path, summary, batch, batch_id, buckets)

    return _start(hits, sink, checkpoint, available_now, name)
