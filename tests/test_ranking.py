"""The skew-safe scans against plain window functions on deliberately skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.operators import ranking
from reelstat.operators.ranking import falling, last_value_within_groups, number_within_groups, top_k_per_group


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about two thirds of the rows; many tiny groups; ties and NULL keys.
        g = "hot" if rng.random() < 0.66 else (None if rng.random() < 0.05 else f"g{rng.randint(0, 40)}")
        score = rng.choice([None, 1.0, 2.0, 2.0, 3.5])
        value = None if rng.random() < 0.7 else f"v{i}"
        rows.append((i, g, score, value))
    return rows


def test_number_within_groups_matches_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    ours = number_within_groups(df, ["g"], order, "n", num_partitions=7, cut_by=[falling("score"), F.col("id")])
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_number_within_groups_distinct_drops_copies(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "b")]
    df = spark.createDataFrame(rows, "id int, g string")
    got = sorted(tuple(r) for r in number_within_groups(df, ["g"], ["id"], "n", num_partitions=3, distinct=True).collect())
    assert got == [(1, "a", 1), (2, "a", 2), (3, "b", 1)]


def test_last_value_matches_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string")
    order = ["id"]
    ours = last_value_within_groups(df, ["g"], order, "value", "last", num_partitions=9)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brute = df.withColumn("last", F.last("value", ignorenulls=True).over(w))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_top_k_keeps_k_per_group(spark):
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string")
    got = top_k_per_group(df, ["g"], [F.col("id").desc()], 3, "r").collect()
    groups = {r.g for r in df.collect()}
    assert len(got) == sum(min(3, sum(1 for r in df.collect() if r.g == g)) for g in groups)
    assert max(r.r for r in got) == 3


@pytest.mark.parametrize("by_score", [False, True])
def test_hot_group_is_spread_over_pieces(spark, by_score):
    df = spark.createDataFrame(_skewed_rows(6000, seed=1), "id int, g string, score double, value string")
    order, cut_by = ([F.col("score").desc(), "id"], [falling("score"), F.col("id")]) if by_score else (["id"], None)
    pieces = ranking._cut_into_pieces(df, ["g"], order, cut_by, 8).where("g = 'hot'").groupBy(ranking._PIECE).count().collect()
    # The hot group holds about two thirds of all rows; of 32 pieces it fills about 21.
    assert len(pieces) >= 15
    assert max(r["count"] for r in pieces) < sum(r["count"] for r in pieces) / 6


def test_scans_shuffle_their_rows_once_without_a_checkpoint(spark):
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string")
    for scanned in (
        number_within_groups(df, ["g"], ["id"], "n", num_partitions=5, distinct=True),
        last_value_within_groups(df, ["g"], ["id"], "value", "last", num_partitions=5, distinct=True),
    ):
        scanned.collect()
        plan = scanned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
        assert sorted("ReusedExchange" in line for line in shuffles) == [False, True]


def test_numbering_along_a_descending_order(spark):
    odd = [(n, "hot", score, None) for n, score in enumerate([float("nan"), None, float("inf"), -0.0, 0.0, float("-inf")] * 20, 5000)]
    df = spark.createDataFrame(_skewed_rows() + odd, "id int, g string, score double, value string")
    order = [F.col("score").desc(), F.col("id").desc()]
    ours = number_within_groups(df, ["g"], order, "n", num_partitions=7, cut_by=[falling("score"), falling("id")])
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(map(str, ours.collect())) == sorted(map(str, brute.collect()))
    assert number_within_groups(df.limit(0), ["g"], order).count() == 0
    small = number_within_groups(df, ["g"], order, "n")  # few rows, so one piece
    assert sorted(map(str, small.collect())) == sorted(map(str, brute.collect()))


def test_last_value_exclusive_matches_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string")
    ours = last_value_within_groups(df, ["g"], [F.col("id").desc()], "value", "prev", num_partitions=6, inclusive=False, cut_by=[falling("id")])
    w = Window.partitionBy("g").orderBy(F.col("id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    brute = df.withColumn("prev", F.last("value", ignorenulls=True).over(w))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_many_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    """However few shuffle partitions there are, a task gets a bounded number of rows, of a hot group too."""
    monkeypatch.setattr(ranking, "MOST_PIECE_ROWS", 50)
    monkeypatch.setattr(ranking, "MOST_TASK_ROWS", 100)
    df = spark.createDataFrame(_skewed_rows(), "id int, g string, score double, value string").drop("score", "value")
    numbered = number_within_groups(df, ["g"], ["id"], "n", distinct=True).persist()
    assert sorted(map(tuple, numbered.select("id", "n").collect())) == sorted(
        map(tuple, df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("id"))).collect())
    )
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 16 and max(sizes) < 500
    numbered.unpersist()
