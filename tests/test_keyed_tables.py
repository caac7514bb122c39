"""Keyed tables under unusual settings and with nothing in them."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelstat.plans import keyed_tables


def test_rebuild_replaces_every_bucket(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for count in (8, 1):
            keyed_tables.write_keyed_table(spark.range(count), f"{scratch}/table", ["id"], 4)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert keyed_tables.read_keyed_table(spark, f"{scratch}/table").count() == 1


def test_table_that_starts_empty(spark, scratch):
    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    keyed_tables.upsert(spark, f"{scratch}/table", rows.limit(0), ["k"], buckets=4)
    assert keyed_tables.read_keyed_table(spark, f"{scratch}/table").columns == ["k", "v"]
    keyed_tables.upsert(spark, f"{scratch}/table", rows, ["k"])
    assert keyed_tables.read_keyed_table(spark, f"{scratch}/table").collect() == [("a", 1)]


def test_no_key_is_lost_when_a_write_stops(spark, scratch, monkeypatch):
    """A job may stop before the table is switched to what it wrote, or right after."""
    path = f"{scratch}/table"
    state = lambda: sorted(map(tuple, keyed_tables.read_keyed_table(spark, path).collect()))
    rows = lambda value, *keys: spark.createDataFrame([(key, value) for key in keys], "k int, v string")
    keyed_tables.upsert(spark, path, rows("old", *range(20)), ["k"], buckets=3)
    switch, stored = keyed_tables._switch, state()

    def stop_before(*_):
        raise KeyboardInterrupt

    def stop_after(*contents):
        switch(*contents)
        raise KeyboardInterrupt

    merged = sorted([(key, "old") for key in range(1, 20)] + [(0, "new"), (99, "new")])
    for stop, expected in ((stop_before, stored), (stop_after, merged)):
        monkeypatch.setattr(keyed_tables, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            keyed_tables.upsert(spark, path, rows("new", 0, 99), ["k"])
        assert state() == expected
    monkeypatch.setattr(keyed_tables, "_switch", switch)
    keyed_tables.upsert(spark, path, rows("new", 0, 99), ["k"])
    assert state() == merged


def test_two_jobs_at_once(spark, scratch):
    path, rows = f"{scratch}/table", spark.range(5)
    keyed_tables.upsert(spark, path, rows, ["id"], buckets=2)
    before = keyed_tables._contents(spark, path)
    keyed_tables.upsert(spark, path, rows, ["id"])
    with pytest.raises(keyed_tables.ConcurrentWrite):
        keyed_tables._replace(spark, path, before, 2, rows.schema, {})
    assert keyed_tables.read_keyed_table(spark, path).count() == 5


def test_unused_versions_of_this_process_are_removed(spark, scratch):
    path = f"{scratch}/table"
    for value in range(5):
        keyed_tables.upsert(spark, path, spark.createDataFrame([(1, value)], "k int, v int"), ["k"], buckets=1)
    assert len(list(Path(path).glob("version=*"))) == 2
    assert keyed_tables.read_keyed_table(spark, path).collect() == [(1, 4)]
