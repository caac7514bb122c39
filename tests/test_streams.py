"""Streams stopped half-way and restarted from their checkpoint equal the batch result."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reelstat.operators import keyed_state
from reelstat.plans import keyed_tables, kv_state
from reelstat.streaming import service_streams

T0 = dt.datetime(2026, 1, 1)


def _hits(spark, n=400, seed=3):
    # Made-up visit-counter hits for the test: a busy site counter, a few page counters,
    # some copies and some records arriving two days late.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        counter = "visit_count" if rng.random() < 0.4 else f"page:/movie/{rng.randint(1, 5)}"
        # Spread over four days; some hits arrive two days late, across day boundaries.
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 4 * 86400))
        late = dt.timedelta(days=2) if rng.random() < 0.1 else dt.timedelta(seconds=1)
        rows.append((i, ts, counter, ts + late))
        if rng.random() < 0.05:
            rows.append((i, ts, counter, ts + late + dt.timedelta(seconds=5)))
    return spark.createDataFrame(rows, "hit_id long, ts timestamp, counter string, received_at timestamp")


def _run_in_two_parts(spark, df, scratch, start):
    ordered = df.orderBy("received_at").collect()
    half = len(ordered) // 2
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    for part in (ordered[:half], ordered[half:]):
        for chunk in (part[: len(part) // 2], part[len(part) // 2:]):
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, checkpoint).awaitTermination()


def test_visit_totals_stream_equals_batch(spark, scratch):
    hits = _hits(spark)
    path = f"{scratch}/totals"
    _run_in_two_parts(
        spark, hits, scratch,
        lambda s, cp: service_streams.start_visit_count_stream(spark, s, path, cp, available_now=True, buckets=4),
    )
    got = sorted(tuple(r) for r in keyed_tables.read_keyed_table(spark, path).select("counter", "hits").collect())
    assert got == sorted(tuple(r) for r in keyed_state.count_by_key(hits).collect())


def test_remembered_hits_are_kept_on_disk(spark, scratch):
    hits = _hits(spark, n=50)
    hits.write.parquet(f"{scratch}/hits")
    for start in (service_streams.start_visit_count_stream, service_streams.start_hits_per_minute_stream):
        stream = spark.readStream.schema(hits.schema).parquet(f"{scratch}/hits")
        query = start(spark, stream, f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}-checkpoint", available_now=True, buckets=2)
        query.awaitTermination()
        operators = query.recentProgress[0].stateOperators
        assert len(operators) == 2 and all(any(name.startswith("rocksdb") for name in one.customMetrics) for one in operators)
    assert all(spark.conf.get(name, None) is None for name in service_streams.STATE_ON_DISK)


def test_totals_pass_through_the_state_once(spark, scratch):
    hits = _hits(spark, n=60)
    for part in (hits.where("hit_id < 30"), hits.where("hit_id >= 30")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/hits")
    stream = spark.readStream.schema(hits.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/hits")
    query = service_streams.start_visit_count_stream(spark, stream, f"{scratch}/totals", f"{scratch}/checkpoint", available_now=True, buckets=2)
    query.awaitTermination()
    remembered = [min(one.numRowsUpdated for one in progress.stateOperators if one.operatorName == "dedupe") for progress in query.recentProgress]
    assert remembered == [30, 30]


def test_hits_per_minute_stream_counts_late_hits(spark, scratch):
    hits = _hits(spark, seed=5)
    path = f"{scratch}/per_minute"
    _run_in_two_parts(
        spark, hits, scratch,
        lambda s, cp: service_streams.start_hits_per_minute_stream(spark, s, path, cp, available_now=True, buckets=4),
    )
    got = sorted(tuple(r) for r in keyed_tables.read_keyed_table(spark, path).select("window_start", "hits", "site_hits").collect())
    distinct = hits.dropDuplicates(["hit_id"])
    expected = (
        distinct.groupBy(F.window("ts", "1 minute").start.alias("w"))
        .agg(F.count(F.lit(1)), F.count_if(F.col("counter") == "visit_count"))
        .collect()
    )
    assert got == sorted(tuple(r) for r in expected)
    assert sum(r[1] for r in got) == distinct.count()


def test_kv_state_stream_equals_batch(spark, scratch):
    # Made-up set requests for the test, some rejected and some arriving an hour late.
    rng = random.Random(11)
    rows = []
    for i in range(300):
        ts = T0 + dt.timedelta(milliseconds=rng.randint(0, 5000))
        value = None if rng.random() < 0.1 else f"v{i}"
        rows.append((i, ts, f"k{rng.randint(0, 9)}", value, ts + dt.timedelta(seconds=rng.choice([1, 1, 1, 3600]))))
    writes = spark.createDataFrame(rows, "write_id long, ts timestamp, kv_key string, kv_value string, received_at timestamp")
    path = f"{scratch}/state"
    _run_in_two_parts(
        spark, writes, scratch,
        lambda s, cp: service_streams.start_kv_state_stream(spark, s, path, cp, available_now=True, buckets=4),
    )
    got = sorted(tuple(r) for r in kv_state.read_state(spark, path).collect())
    assert got == sorted(tuple(r) for r in keyed_state.latest_by_key(writes).collect())


def test_hit_numbers_stream_equals_batch(spark, scratch):
    from reelstat.streaming import replay_streams

    hits = _hits(spark, seed=9)
    path = f"{scratch}/numbers"
    _run_in_two_parts(
        spark, hits, scratch,
        lambda s, cp: replay_streams.start_hit_numbers_stream(spark, s, path, cp, available_now=True, buckets=4),
    )
    got = sorted(tuple(r) for r in keyed_tables.read_keyed_table(spark, path).select("hit_id", "counter", "ts", "visit_number").collect())
    assert got == sorted(tuple(r) for r in keyed_state.running_count(hits).collect())


def test_read_answers_stream_sees_late_writes(spark, scratch):
    from reelstat.streaming import replay_streams

    rng = random.Random(13)
    writes, reads = [], []
    for i in range(200):
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        late = dt.timedelta(days=1, hours=5) if rng.random() < 0.2 else dt.timedelta(seconds=1)
        value = None if rng.random() < 0.1 else f"v{i}"
        writes.append((i, ts, f"k{rng.randint(0, 4)}", value, ts + late))
    for i in range(200):
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400 + 600))
        reads.append((1000 + i, ts, rng.choice(["k0", "k1", "k2", "k3", "k4", "K1"]), ts + dt.timedelta(seconds=2)))
    w = spark.createDataFrame(writes, "write_id long, ts timestamp, kv_key string, kv_value string, received_at timestamp")
    r = spark.createDataFrame(reads, "read_id long, ts timestamp, kv_key string, received_at timestamp")
    w_rows, r_rows = w.orderBy("received_at").collect(), r.orderBy("received_at").collect()
    answers = f"{scratch}/answers"
    for part in (slice(0, 100), slice(100, 200)):
        spark.createDataFrame(w_rows[part], w.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/w")
        spark.createDataFrame(r_rows[part], r.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/r")
        replay_streams.start_read_answers_stream(
            spark,
            spark.readStream.schema(w.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/w"),
            spark.readStream.schema(r.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/r"),
            answers, f"{scratch}/log", f"{scratch}/checkpoint", available_now=True, buckets=4,
        ).awaitTermination()
    got = sorted(tuple(x) for x in keyed_tables.read_keyed_table(spark, answers).select("read_id", "kv_key", "ts", "kv_value").collect())
    assert got == sorted(tuple(x) for x in keyed_state.value_at_read(w, r).collect())


def test_hit_batches_survive_replay(spark, scratch):
    import shutil

    from reelstat.streaming import replay_streams

    hits = _hits(spark, n=300, seed=21).drop("received_at")
    rows = sorted(hits.collect(), key=lambda r: r.hit_id)
    first, second = rows[::2], rows[1::2]  # the second batch holds hits earlier than stored ones
    numbers = f"{scratch}/numbers"

    def apply(part, batch_id, summary):
        replay_streams.apply_hit_batch(spark, numbers, summary, spark.createDataFrame(part, hits.schema), batch_id, 4)

    def current():
        table = keyed_tables.read_keyed_table(spark, numbers).select("hit_id", "counter", "ts", "visit_number")
        return sorted(tuple(r) for r in table.collect())

    expected = sorted(tuple(r) for r in keyed_state.running_count(hits).collect())
    apply(first, 0, f"{scratch}/summary")
    # The summary as it was before batch 1, to replay batch 1 as if its summary write had been lost.
    shutil.copytree(f"{scratch}/summary", f"{scratch}/summary_before")
    apply(second, 1, f"{scratch}/summary")
    apply(second, 1, f"{scratch}/summary")  # a replay of an applied batch changes nothing
    assert current() == expected
    apply(second, 1, f"{scratch}/summary_before")  # numbers already updated, summary not
    assert current() == expected


def test_numbered_hits_are_not_dealt_out_by_id(spark, scratch, monkeypatch):
    from reelstat.streaming import replay_streams

    plans, write = [], keyed_tables._write_version

    def noting_plan(rows, path, part_cols):
        if path.endswith("/numbers"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, path, part_cols)

    monkeypatch.setattr(keyed_tables, "_write_version", noting_plan)
    hits = _hits(spark, n=200, seed=17).drop("received_at")
    for batch_id in (0, 1):  # the second batch holds hits earlier than stored ones
        part = hits.where(F.col("hit_id") % 2 == batch_id)
        replay_streams.apply_hit_batch(spark, f"{scratch}/numbers", f"{scratch}/summary", part, batch_id, 4)
    assert len(plans) == 2 and not any("hashpartitioning(hit_id" in plan for plan in plans)
    got = keyed_tables.read_keyed_table(spark, f"{scratch}/numbers").select("hit_id", "counter", "ts", "visit_number")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, keyed_state.running_count(hits).collect()))


def test_read_batches_survive_replay(spark, scratch):
    import shutil

    from reelstat.streaming import replay_streams

    rng = random.Random(31)
    writes = [(i, T0 + dt.timedelta(seconds=rng.randint(0, 2 * 86400)), f"k{rng.randint(0, 3)}",
               None if rng.random() < 0.1 else f"v{i}") for i in range(120)]
    reads = [(1000 + i, T0 + dt.timedelta(seconds=rng.randint(0, 2 * 86400)), f"k{rng.randint(0, 4)}") for i in range(120)]
    w = spark.createDataFrame(writes, "write_id long, ts timestamp, kv_key string, kv_value string")
    r = spark.createDataFrame(reads, "read_id long, ts timestamp, kv_key string")
    events = keyed_state.kv_events(w, r).collect()
    schema = keyed_state.kv_events(w, r).schema
    first, second = events[::2], events[1::2]  # the second batch is full of late events
    answers, log = f"{scratch}/answers", f"{scratch}/log"

    def apply(part, batch_id, summary):
        replay_streams.apply_read_batch(spark, answers, log, summary, spark.createDataFrame(part, schema), batch_id, 4)

    def current():
        table = keyed_tables.read_keyed_table(spark, answers).select("read_id", "kv_key", "ts", "kv_value")
        return sorted(tuple(x) for x in table.collect())

    expected = sorted(tuple(x) for x in keyed_state.value_at_read(w, r).collect())
    apply(first, 0, f"{scratch}/summary")
    shutil.copytree(f"{scratch}/summary", f"{scratch}/summary_before")
    apply(second, 1, f"{scratch}/summary")
    apply(second, 1, f"{scratch}/summary")
    assert current() == expected
    apply(second, 1, f"{scratch}/summary_before")
    assert current() == expected
