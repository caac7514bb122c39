from __future__ import annotations

import datetime as dt

from reelstat.operators import keyed_state
from reelstat.plans import keyed_tables, kv_state

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _writes(spark, rows):
    # Made-up set requests for the tests.
    return spark.createDataFrame(
        [(wid, T0 + dt.timedelta(seconds=s), k, v, "application/json", "10.0.0.1") for wid, s, k, v in rows],
        "write_id long, ts timestamp, kv_key string, kv_value string, content_type string, client_addr string",
    )


def test_last_valid_write_wins(spark):
    # (write_id, second, key, value); a NULL value is a rejected request.
    w = _writes(spark, [(1, 1, "a", "x"), (2, 2, "a", "y"), (3, 3, "a", None), (4, 1, "b", ""), (4, 1, "b", ""),
                        (5, 5, "a ", "z"), (6, 2, "A", "w"), (7, 1, "c", None)])
    state = {r.kv_key: r.kv_value for r in keyed_state.latest_by_key(w).collect()}
    assert state == {"a": "y", "b": "", "a ": "z", "A": "w"}
    assert sorted(r.write_id for r in keyed_state.rejected_writes(w).collect()) == [3, 7]


def test_same_ts_goes_to_greater_write_id(spark):
    w = _writes(spark, [(10, 1, "k", "first"), (11, 1, "k", "second")])
    assert keyed_state.latest_by_key(w).first().kv_value == "second"


def test_lookup_unknown_key_is_null(spark):
    w = _writes(spark, [(1, 1, "a", "x")])
    reads = spark.createDataFrame([("a",), ("c",), ("c",)], "kv_key string")
    got = {r.kv_key: r.kv_value for r in keyed_state.key_lookup(reads, keyed_state.latest_by_key(w)).collect()}
    assert got == {"a": "x", "c": None}


def test_value_at_read(spark):
    w = _writes(spark, [(1, 10, "a", "x"), (2, 20, "a", "y"), (3, 20, "a", None), (4, 30, "b", "q")])
    reads = spark.createDataFrame(
        [(101, T0 + dt.timedelta(seconds=5), "a"), (102, T0 + dt.timedelta(seconds=10), "a"),
           (103, T0 + dt.timedelta(seconds=25), "a"), (103, T0 + dt.timedelta(seconds=25), "a"),
           (104, T0 + dt.timedelta(seconds=40), "b"), (105, T0 + dt.timedelta(seconds=40), "B")],
        "read_id long, ts timestamp, kv_key string",
    )
    got = {r.read_id: r.kv_value for r in keyed_state.value_at_read(w, reads).collect()}
    assert got == {101: None, 102: "x", 103: "y", 104: "q", 105: None}


def test_upsert_is_idempotent_and_ignores_older(spark, scratch):
    path = f"{scratch}/state"
    kv_state.rebuild_state(spark, _writes(spark, [(1, 10, "a", "x"), (2, 10, "b", "y")]), path, buckets=4)
    batch = _writes(spark, [(3, 5, "a", "older"), (4, 20, "b", "newer"), (5, 1, "c", "new key"), (6, 30, "a", None)])
    kv_state.upsert_state(spark, path, batch, buckets=4)
    first = sorted(tuple(r) for r in kv_state.read_state(spark, path).collect())
    kv_state.upsert_state(spark, path, batch, buckets=4)
    second = sorted(tuple(r) for r in kv_state.read_state(spark, path).collect())
    assert first == second
    assert {r[0]: r[1] for r in first} == {"a": "x", "b": "newer", "c": "new key"}


def test_replace_upsert(spark, scratch):
    path = f"{scratch}/totals"
    df = spark.createDataFrame([("x", 1), ("y", 2)], "counter string, hits long")
    keyed_tables.upsert(spark, path, df, ["counter"], buckets=4)
    keyed_tables.upsert(spark, path, spark.createDataFrame([("x", 5)], "counter string, hits long"), ["counter"], buckets=4)
    got = {r.counter: r.hits for r in keyed_tables.read_keyed_table(spark, path).collect()}
    assert got == {"x": 5, "y": 2}


def test_counters(spark):
    hits = spark.createDataFrame(
        [(1, T0, "page:/a"), (1, T0, "page:/a"), (2, T0, "page:/a"), (3, T0 + dt.timedelta(seconds=1), "page:/a/"),
         (0, T0 + dt.timedelta(seconds=2), "page:/a")],
        "hit_id long, ts timestamp, counter string",
    )
    totals = {r.counter: r.hits for r in keyed_state.count_by_key(hits).collect()}
    assert totals == {"page:/a": 3, "page:/a/": 1}
    numbers = {r.hit_id: r.visit_number for r in keyed_state.running_count(hits).collect()}
    assert numbers == {1: 1, 2: 2, 0: 3, 3: 1}


def test_rebuild_quarantines_rejected_writes(spark, scratch):
    w = _writes(spark, [(1, 1, "a", "x"), (2, 2, "a", None), (2, 2, "a", None), (3, 3, "b", None)])
    state = kv_state.rebuild_state(spark, w, f"{scratch}/state", f"{scratch}/rejected", buckets=4)
    assert {r.kv_key: r.kv_value for r in state.collect()} == {"a": "x"}
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert sorted(r.write_id for r in rejected.collect()) == [2, 3]
    assert keyed_tables.table_buckets(spark, f"{scratch}/state") == 4


def test_bucket_count_cannot_change(spark, scratch):
    import pytest

    path = f"{scratch}/t"
    df = spark.createDataFrame([("x", 1)], "counter string, hits long")
    keyed_tables.upsert(spark, path, df, ["counter"], buckets=4)
    with pytest.raises(keyed_tables.BucketMismatch):
        keyed_tables.upsert(spark, path, df, ["counter"], buckets=8)
