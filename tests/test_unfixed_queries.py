"""Queries whose result is not fixed, checked by the property that defines them."""

from __future__ import annotations

import glob
import json
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from reelstat.plans import catalog_queries as cq
from reelstat.plans import job_queries as jq


def test_approximate_median_is_within_its_rank_bound(spark, sf001):
    trend = {r.year: r for r in cq.year_trend_approx(spark, sf001).collect()}
    exact = {r.year: r for r in cq.year_trend(spark, sf001).collect()}
    assert trend.keys() == exact.keys()
    ratings = {}
    for r in cq.clean_catalog(spark, sf001).where(F.col("year") >= 1900).select("year", "rating").collect():
        ratings.setdefault(r.year, []).append(r.rating)
    for year, row in trend.items():
        values = sorted(ratings[year])
        n = len(values)
        assert (row.movie_count, row.avg_rating) == (exact[year].movie_count, exact[year].avg_rating)
        positions = [i + 1 for i, v in enumerate(values) if round(v, 3) == row.median_rating]
        assert positions, year
        target, slack = math.ceil(n / 2), math.ceil(n / 10000)
        assert min(abs(p - target) for p in positions) <= slack


def test_preview_rows_come_from_the_table(spark, sf001):
    preview = cq.catalog_preview(spark, sf001)
    rows = [tuple(r) for r in preview.collect()]
    table = Counter(tuple(r) for r in cq.raw_listings(spark, sf001).collect())
    assert len(rows) == 5
    assert preview.columns == cq.raw_listings(spark, sf001).columns
    for row, count in Counter(rows).items():
        assert table[row] >= count


def test_benchmark_record(spark, sf001):
    row = jq.genre_means_benchmark(spark, sf001).first()
    assert row.engine == "spark" and row.executors == 1
    assert row.time_sec > 0 and round(row.time_sec, 4) == row.time_sec
    assert row.result_rows == cq.genre_means(spark, sf001).count()


def test_benchmark_writes_its_timing_record(spark, sf001, scratch):
    from reelstat.plans import benchmark

    record = benchmark.time_genre_means(spark, os.path.join(sf001, "movie_listings.parquet"), scratch)
    files = glob.glob(os.path.join(scratch, "timing", "*.json"))
    assert len(files) == 1
    written = json.loads(open(files[0], encoding="utf-8").readline())
    assert written == record
