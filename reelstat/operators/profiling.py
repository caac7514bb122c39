"""Data-quality profiles: missing ratios, cleaning audit, numeric summary, schema.

Each profile is a single aggregate over one scan, so profiling a table of any
size costs one pass and returns one small row set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.scalars import is_blank
from reelstat.operators.cleaning import is_usable
from reelstat.operators.schema import quoted


class EmptyInputError(ValueError):
    """A job that needs rows was given an empty input."""


def missing_ratio(df: DataFrame) -> DataFrame:
    """One row with, per column, the share of NULL or blank values (4 decimals).

    Blank means empty after trimming U+0020 spaces only; a tab counts as
    content.  An empty input gives NULL ratios.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = [
        F.round(F.avg(is_blank(quoted(name), types[name]).cast("int")), 4).alias(name)
        for name in df.columns
    ]
    return df.agg(*exprs)


def cleaning_audit(standard: DataFrame) -> DataFrame:
    """Rows before and after cleaning and how many were removed, in one pass.

    Works on the standardized catalog: cleaning only filters rows, so the
    standardized row count equals the raw row count.
    """
    return standard.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(is_usable()).alias("cleaned_count"),
    ).select(
        "raw_count",
        "cleaned_count",
        (F.col("raw_count") - F.col("cleaned_count")).alias("removed"),
    )


SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "max")


def numeric_summary(df: DataFrame, columns: Sequence[str] = ("rating", "year", "votes")) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric columns, as doubles.

    Five rows (``summary`` = count, mean, stddev, min, max) and one double
    column per input column; NULLs are ignored.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(stat).alias("summary"), *[F.col(f"{c}__{stat}").alias(c) for c in columns])
            for stat in SUMMARY_STATISTICS
        ]
    )
    return one_row.select(F.inline(rows))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, all columns, values untouched."""
    return df.limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type name, nullability."""
    rows = [
        (i, f.name, f.dataType.simpleString().lower(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
