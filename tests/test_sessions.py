"""Visits of clients at the edges of their rule, over made-up hits."""

from __future__ import annotations

import datetime as dt

from reelstat.operators.sessions import client_sessions

START = dt.datetime(2026, 1, 1, 23, 45)
MINUTE = dt.timedelta(minutes=1)


def test_pauses(spark):
    second = dt.timedelta(microseconds=1)
    times = [START, START + 30 * MINUTE, START + 60 * MINUTE, START + 90 * MINUTE + second, START + 91 * MINUTE]
    hits = [(n, at, "same" if n % 2 else f"c{n}", "a") for n, at in enumerate(times)]
    hits += [(10, START, "x", "b"), (9, START, "y", "b"), (9, START, "y", "b"), (11, START, "z", None)]
    rows = spark.createDataFrame(hits[::-1], "hit_id long, ts timestamp, counter string, client_addr string")
    assert sorted(map(tuple, client_sessions(rows).collect())) == [
        ("a", times[0], times[2], 3, 3, "c0", "c2"),
        ("a", times[3], times[4], 2, 2, "same", "c4"),
        ("b", START, START, 2, 2, "y", "x"),
    ]
    assert client_sessions(rows, pause_minutes=29).where("client_addr = 'a'").count() == 4
    assert client_sessions(rows.limit(0)).collect() == []


def test_times_before_1970(spark):
    rows = spark.createDataFrame([(1, dt.datetime(1969, 12, 31, 23, 31), "a", "c"), (2, dt.datetime(1970, 1, 1, 0, 29), "b", "c")], "hit_id long, ts timestamp, counter string, client_addr string")
    assert client_sessions(rows).count() == 2
