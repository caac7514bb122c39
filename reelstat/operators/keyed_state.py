"""Key-value service semantics computed over its request logs.

The service answers three kinds of request: *set* (store a value under a key;
a request without a value is rejected), *get* (return the key's value, NULL if
it was never set) and *count* (increment a named visit counter and return the
new count).  Its logs arrive late and some records are delivered twice, so
every operator here orders by the time the service handled a request
(``ts``), never by arrival, and counts a delivered-twice record once.

Latest-value reduction is an associative ``max`` over ``struct(ts, id,
value)``, so Spark pre-aggregates it per map task and a hot key shrinks to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import falling, last_value_within_groups, number_within_groups

STATE_COLUMNS = ("kv_key", "kv_value", "write_id", "ts")


def valid_writes(writes: DataFrame) -> DataFrame:
    """Set requests the service accepts: those that carry a value (empty is a value)."""
    return writes.where(F.col("kv_value").isNotNull())


def rejected_writes(writes: DataFrame) -> DataFrame:
    """Set requests without a value, one row per ``write_id``."""
    return (
        writes.where(F.col("kv_value").isNull())
        .select("write_id", "ts", "kv_key", "content_type", "client_addr")
        .dropDuplicates(["write_id"])
    )


def latest_by_key(writes: DataFrame) -> DataFrame:
    """Per exact key, the latest valid write: greatest ``ts``, then ``write_id``.

    Keys whose writes were all rejected have no row.  Copies of a record and
    arrival order change nothing.
    """
    latest = (
        valid_writes(writes)
        .groupBy("kv_key")
        .agg(F.max(F.struct("ts", "write_id", "kv_value")).alias("w"))
    )
    return latest.select("kv_key", "w.kv_value", "w.write_id", "w.ts")


def key_lookup(reads: DataFrame, state: DataFrame) -> DataFrame:
    """One row per distinct requested key with its stored value, NULL if none."""
    keys = reads.select("kv_key").distinct()
    return keys.join(state.select("kv_key", "kv_value"), "kv_key", "left")


def kv_events(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Valid writes and reads as one event table ordered within a key by
    ``(ts, kind, event_id)``: kind 0 (write) sorts before kind 1 (read) at
    equal ``ts``, so a write counts for a read in the same instant."""
    w = valid_writes(writes).select(
        "kv_key", "ts", F.lit(0).alias("kind"), F.col("write_id").alias("event_id"), "kv_value"
    )
    r = reads.select(
        "kv_key",
        "ts",
        F.lit(1).alias("kind"),
        F.col("read_id").alias("event_id"),
        F.lit(None).cast("string").alias("kv_value"),
    )
    return w.unionByName(r)


def reads_as_of(events: DataFrame) -> DataFrame:
    """Each read event of :func:`kv_events` with the last write value before it."""
    scanned = last_value_within_groups(
        events, ["kv_key"], ["ts", "kind", "event_id"], "kv_value", "value_at", distinct=True
    )
    return scanned.where(F.col("kind") == 1).select(
        F.col("event_id").alias("read_id"), "kv_key", "ts", F.col("value_at").alias("kv_value")
    )


def value_at_read(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Replay get requests: each read's value as of its own ``ts``.

    The value is that of the latest valid write to the exact key with
    ``ts <=`` the read's ``ts`` (ties on ``ts`` go to the greater
    ``write_id``), NULL before the key's first write.  This is an as-of join,
    computed as one ordered scan over writes and reads together: each read
    takes the last write value seen so far in its key.  A read delivered twice
    gives one row.
    """
    return reads_as_of(kv_events(writes, reads))


def value_history(writes: DataFrame) -> DataFrame:
    """Every accepted value of every key with the interval it was current.

    One row per valid write (copies once): ``kv_key, write_id, kv_value,
    valid_from`` (its ``ts``) and ``valid_to`` (the ``ts`` of the key's next
    valid write in ``(ts, write_id)`` order, NULL while it is the current
    value).  A read at time t sees the row with valid_from <= t < valid_to.
    The next write is found by a reversed ordered scan, so a hot key is split
    over many tasks.
    """
    valid = valid_writes(writes).select("kv_key", "write_id", "kv_value", "ts")
    scanned = last_value_within_groups(
        valid,
        ["kv_key"],
        [F.col("ts").desc(), F.col("write_id").desc()],
        "ts",
        "valid_to",
        distinct=True,
        inclusive=False,
        cut_by=[falling(F.unix_micros("ts")), falling("write_id")],
    )
    return scanned.select("kv_key", "write_id", "kv_value", F.col("ts").alias("valid_from"), "valid_to")


def count_by_key(hits: DataFrame, key: str = "counter", id_col: str = "hit_id") -> DataFrame:
    """Hits per counter: distinct ``hit_id`` values, so copies count once.

    De-duplicating on the id first lets the final count combine map-side.
    """
    return (
        hits.select(key, id_col)
        .dropDuplicates([id_col])
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def running_count(hits: DataFrame, key: str = "counter", id_col: str = "hit_id") -> DataFrame:
    """The number each hit received from its counter: 1, 2, ... by ``(ts, id)``.

    Copies of a record count once.  The busiest counter is cut by time and
    split over many tasks.
    """
    numbered = number_within_groups(
        hits.select(id_col, key, "ts"), [key], ["ts", id_col], out_col="visit_number", distinct=True
    )
    return numbered.select(id_col, key, "ts", "visit_number")


def utc_date(ts: str) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_report(logs: dict[str, tuple[DataFrame, str, Column]]) -> DataFrame:
    """Requests, rejected ones and distinct clients per UTC day and endpoint, and per day over all endpoints ('all').

    ``logs`` has for each endpoint its log, the column that identifies a request
    and whether the service rejects it.  A request counts once, on the day it
    was made.  Requests are first counted per client, so that distinct clients
    are exact sums of rows and no task gathers them.
    """
    parts = [
        log.select(F.lit(endpoint).alias("endpoint"), F.col(id_col).alias("id"), utc_date("ts").alias("day"), "client_addr", rejected.alias("rejected")).dropDuplicates(["id"])
        for endpoint, (log, id_col, rejected) in logs.items()
    ]
    counts = [F.count("*").alias("requests"), F.count_if("rejected").alias("rejected")]
    by_client = [part.groupBy("day", "endpoint", "client_addr").agg(*counts) for part in parts]
    every = by_client[0]
    for part in by_client[1:]:
        every = every.union(part)
    # A client of several endpoints is one client of the day.
    sets = every.groupingSets([["day", "client_addr", "endpoint"], ["day", "client_addr"]], "day", "client_addr", "endpoint")
    named = sets.agg(F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected")).withColumn("endpoint", F.coalesce("endpoint", F.lit("all")))
    return named.groupBy("day", "endpoint").agg(F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected"), F.count("client_addr").alias("clients"))


def daily_totals(hits: DataFrame, key: str = "counter", id_col: str = "hit_id") -> DataFrame:
    """Hits per counter per UTC day of ``ts``: distinct ``hit_id`` values.

    The day is computed from the instant, not from the session time zone.
    """
    return (
        hits.select(key, id_col, "ts")
        .dropDuplicates([id_col])
        .groupBy(key, utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
