"""Named queries over the key-value service's request logs.

Tables in ``<tables_dir>``: ``kv_writes`` (set requests), ``kv_reads`` (get
requests) and ``counter_hits`` (visit-counter increments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import keyed_state, recommendations, sessions
from reelstat.plans import kv_state
from reelstat.session import work_location
from reelstat.sources.readers import read_table


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every key: its latest valid write."""
    return keyed_state.latest_by_key(read_table(spark, tables_dir, "kv_writes"))


def key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested key answered against the final state; unknown keys NULL."""
    state = keyed_state.latest_by_key(read_table(spark, tables_dir, "kv_writes"))
    return keyed_state.key_lookup(read_table(spark, tables_dir, "kv_reads"), state)


def read_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every get request with the value its key held at the read's time."""
    return keyed_state.value_at_read(
        read_table(spark, tables_dir, "kv_writes"), read_table(spark, tables_dir, "kv_reads")
    )


def key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted value of every key with the interval it was current."""
    return keyed_state.value_history(read_table(spark, tables_dir, "kv_writes"))


def rejected_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set requests rejected for carrying no value."""
    return keyed_state.rejected_writes(read_table(spark, tables_dir, "kv_writes"))


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number each hit received from its counter."""
    return keyed_state.running_count(read_table(spark, tables_dir, "counter_hits"))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total hits per counter."""
    return keyed_state.count_by_key(read_table(spark, tables_dir, "counter_hits"))


def counter_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per counter per UTC day."""
    return keyed_state.daily_totals(read_table(spark, tables_dir, "counter_hits"))


def rebuilt_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the state table from the whole set-request log; read it back."""
    base = work_location(spark, "kv-state")
    return kv_state.rebuild_state(
        spark, read_table(spark, tables_dir, "kv_writes"), f"{base}/state", f"{base}/rejected"
    )


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for each client that it hasn't opened yet, best first, learned from all clients' visits."""
    visits = recommendations.page_visits(read_table(spark, tables_dir, "counter_hits"))
    found = recommendations.recommend(visits, 10)
    return found.select(F.col("client").alias("client_addr"), "rank", F.col("item").alias("movie_id"), "score")


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's visits: hits less than half an hour apart, with where it entered and left."""
    return sessions.client_sessions(read_table(spark, tables_dir, "counter_hits"))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, rejected requests and distinct clients per day, for each endpoint and for all of them."""
    logs = {
        "POST /api/kv": (read_table(spark, tables_dir, "kv_writes"), "write_id", F.col("kv_value").isNull()),
        "GET /api/kv": (read_table(spark, tables_dir, "kv_reads"), "read_id", F.lit(False)),
        "GET /api/count": (read_table(spark, tables_dir, "counter_hits"), "hit_id", F.lit(False)),
    }
    return keyed_state.daily_report(logs)
