"""Timed run of the genre means, from reading raw listings to collected rows.

The clock starts after the session exists and stops when every result row
is back on the driver; the record is written as JSON next to other outputs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import cleaning, reports, schema
from reelstat.sources import sinks
from reelstat.sources.readers import read_dataset


def configured_executors(spark: SparkSession) -> int:
    """Executors the application was configured with (1 in local mode)."""
    value = spark.sparkContext.getConf().get("spark.executor.instances", None)
    if value is None or spark.sparkContext.master.startswith("local"):
        return 1
    return int(value)


def time_genre_means(spark: SparkSession, input_path: str, output_path: str | None = None) -> dict:
    """Run the genre means on ``input_path`` and return the timing record.

    The record (engine, executors, time_sec rounded to 4 decimals,
    result_rows) is also written as JSON to ``<output_path>/timing`` when an
    output location is given.
    """
    started = time.perf_counter()
    raw = read_dataset(spark, input_path)
    tags = cleaning.explode_genres(cleaning.clean(schema.standardize(raw)))
    rows = reports.genre_means(tags).collect()
    elapsed = time.perf_counter() - started
    record = {
        "engine": "spark",
        "executors": configured_executors(spark),
        "time_sec": round(elapsed, 4),
        "result_rows": len(rows),
    }
    if output_path:
        frame = record_frame(spark, record)
        frame.coalesce(1).write.mode("overwrite").json(sinks.output_path(output_path, "timing"))
    return record


def record_frame(spark: SparkSession, record: dict) -> DataFrame:
    return spark.createDataFrame(
        [(record["engine"], record["executors"], record["time_sec"], record["result_rows"])],
        "engine string, executors int, time_sec double, result_rows bigint",
    )
