"""The end-to-end job: outputs equal the standalone reports; failures; reruns replace."""

from __future__ import annotations

import os

import pytest

from reelstat.operators.profiling import EmptyInputError
from reelstat.plans import catalog_job
from reelstat.plans import catalog_queries as cq
from reelstat.plans.catalog_job import run_catalog_analysis
from reelstat.sources.readers import read_catalog_csv
from tests import comparison


@pytest.fixture(scope="module")
def listings(data_root):
    return os.path.join(data_root, "sf0.01", "movie_listings.parquet")


def _report(spark, base, name, like):
    return comparison.spark_rows(read_catalog_csv(spark, os.path.join(base, name), like.schema))


def test_outputs_equal_reports(spark, data_root, listings, scratch):
    tables = os.path.join(data_root, "sf0.01")
    result = run_catalog_analysis(spark, listings, scratch)
    assert set(result.outputs) == {"cleaned_parquet", "q1_genre_summary", "q2_top_movies", "q3_year_trend",
                                   "q4_genre_top3_with_stats"}
    for name, query in (("q1_genre_summary", cq.genre_summary), ("q2_top_movies", cq.top_movies),
                        ("q3_year_trend", cq.year_trend_approx), ("q4_genre_top3_with_stats", cq.genre_top3_with_stats)):
        expected = query(spark, tables)
        assert comparison.diff(_report(spark, scratch, name, expected), comparison.spark_rows(expected), ordered=True) is None
    cleaned = spark.read.parquet(os.path.join(scratch, "cleaned_parquet"))
    assert comparison.diff(comparison.spark_rows(cleaned), comparison.spark_rows(cq.clean_catalog(spark, tables))) is None
    assert result.audit["raw_count"] - result.audit["cleaned_count"] == result.audit["removed"]
    assert len(result.numeric_summary) == 5


def test_rerun_replaces_outputs(spark, listings, scratch):
    first = run_catalog_analysis(spark, listings, scratch).outputs
    second = run_catalog_analysis(spark, listings, scratch).outputs
    assert first == second
    assert spark.read.parquet(os.path.join(scratch, "cleaned_parquet")).count() == first["cleaned_parquet"]
    csv_files = [f for f in os.listdir(os.path.join(scratch, "q1_genre_summary")) if f.endswith(".csv")]
    assert len(csv_files) == 1


def test_no_output_location_writes_nothing(spark, listings):
    result = run_catalog_analysis(spark, listings, None)
    assert result.outputs == {}
    assert result.audit["raw_count"] > 0


def test_rejects_other_dataset_types(spark, listings):
    with pytest.raises(ValueError):
        run_catalog_analysis(spark, listings, None, dataset_type="bike_share")
    run_catalog_analysis(spark, listings, None, dataset_type="MOVIE_CATALOG")


def test_fails_on_empty_input(spark, scratch):
    spark.createDataFrame([], "title string, rating string").write.parquet(f"{scratch}/e.parquet")
    with pytest.raises(EmptyInputError):
        run_catalog_analysis(spark, f"{scratch}/e.parquet", f"{scratch}/out")


def test_input_is_parsed_once(spark, scratch, monkeypatch):
    """Rows of text read while the clean catalog and its profiles are made: each one once, and one to see that there are any."""
    rows = spark.createDataFrame([(str(n), f"t{n}", "7.5" if n % 4 else "none") for n in range(400)], "movie_id string, title string, rating string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(catalog_job, "read_dataset", lambda *_: rows.mapInArrow(counted, rows.schema))
    result = catalog_job.run_catalog_analysis(spark, "input", scratch)
    assert result.audit == {"raw_count": 400, "cleaned_count": 300, "removed": 100}
    assert read.value <= 400 + 400 // rows.rdd.getNumPartitions()
