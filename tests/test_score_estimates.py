"""Estimated scores against scores that were withheld."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.score_estimates import estimate_missing, known_score, movies

COLUMNS = "page_url string, crawled_at timestamp, rating string, director string, genres string"


def errors(listings: DataFrame) -> tuple[float, float]:
    """Mean absolute error on every tenth rated movie, of the estimates and of the mean."""
    rated = movies(listings).where("score IS NOT NULL").withColumn("held", F.pmod(F.xxhash64("page_url"), F.lit(10)) == 0)
    mean = rated.where("NOT held").agg(F.avg("score")).first()[0]
    held = rated.where("held").select("page_url", "score")
    hidden = listings.join(held.withColumn("__held", F.lit(True)).drop("score"), "page_url", "left")
    estimates = estimate_missing(hidden.withColumn("rating", F.when(F.col("__held").isNull(), F.col("rating"))).drop("__held"))
    joined = held.join(estimates, "page_url")
    found = joined.agg(F.count("*"), F.avg(F.abs(F.col("score") - F.col("estimated_rating"))), F.avg(F.abs(F.col("score") - mean))).first()
    assert found[0] == held.count() > 0
    return found[1], found[2]


def test_withheld_scores_of_the_catalog(spark, data_root):
    ours, mean = errors(spark.read.parquet(f"{data_root}/sf0.1/movie_listings.parquet"))
    assert ours <= 1.1 * mean


@pytest.mark.parametrize("by", ["director", "genres"])
def test_levels_of_directors_and_genres_are_learned(spark, by):
    draw = random.Random(5)
    level = [draw.uniform(3, 9) for _ in range(100)]
    rows = []
    for n in range(10_000):
        if by == "director":
            who, genres = n % 100, draw.choice(["drama", "comedy / drama", None])
            score = level[who] + draw.uniform(-0.3, 0.3)
        else:
            first, second = draw.sample(range(20), 2)
            who, genres, score = draw.randrange(5000), f"g{first} / g{second}", (level[first] + level[second]) / 2
        rows.append((f"page {n}", None, f"{score:.2f}", f"director {who}", genres))
    ours, mean = errors(spark.createDataFrame(rows, COLUMNS))
    assert ours <= 0.5 < mean


def test_odd_listings(spark):
    rows = [
        ("a", None, "8.0", "X", "drama"), ("a", None, None, None, None), ("b", None, "NaN", "X", ""), ("b", None, "N/A", " ", None),
        ("c", None, "2", "Y", "/"), ("d", None, None, None, None), ("d", None, None, None, None), ("e", None, "1e999", "Y", "drama"),
    ]
    listings = spark.createDataFrame(rows, COLUMNS).withColumn("names", F.lit("clash")).withColumn("score", F.lit(1))
    found = {row.page_url: row.estimated_rating for row in estimate_missing(listings).collect()}
    assert sorted(found) == ["b", "d", "e"] and all(2 <= estimate <= 8 for estimate in found.values())
    assert found["b"] > found["d"]
    assert {r.estimated_rating for r in estimate_missing(listings.where("page_url != 'c'")).collect()} == {8.0}
    assert estimate_missing(listings.where(known_score(listings).isNull())).count() == 0
