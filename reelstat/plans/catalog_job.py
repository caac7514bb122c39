"""End-to-end catalog analysis: read, profile, standardize, clean, report, save.

Outputs under the output location (each replaced on rerun):

* ``cleaned_parquet`` - the clean catalog, Parquet;
* ``q1_genre_summary`` - per-genre count, mean and spread;
* ``q2_top_movies`` - the ten best-scored listings;
* ``q3_year_trend`` - per-year count, mean and approximate median;
* ``q4_genre_top3_with_stats`` - each genre's top three with genre statistics;

the four reports each as one headed CSV file.  The raw and standardized
missing-value profiles and the cleaning audit are observed while the clean
catalog is written, and the reports read that catalog back: so the input is
parsed once, and the report stage restarts from Parquet after a failure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.functions.scalars import is_blank
from reelstat.operators import cleaning, profiling, reports, schema
from reelstat.sources import sinks
from reelstat.sources.readers import read_catalog_csv, read_dataset

log = logging.getLogger(__name__)

DATASET_TYPE = "movie_catalog"

CLEANED = "cleaned_parquet"
Q1, Q2, Q3, Q4 = "q1_genre_summary", "q2_top_movies", "q3_year_trend", "q4_genre_top3_with_stats"


@dataclass
class CatalogAnalysis:
    """What one run computed: profiles, audit, summary and rows per output."""

    raw_missing: dict[str, float | None]
    standard_missing: dict[str, float | None]
    audit: dict[str, int]
    numeric_summary: list[dict]
    outputs: dict[str, int] = field(default_factory=dict)


class _Profile:
    """Raw and standardized missing ratios plus the cleaning audit, as aggregates over one reading of ``raw``."""

    def __init__(self, raw: DataFrame, header_overrides=None) -> None:
        types = {f.name: f.dataType for f in raw.schema.fields}
        std_types = {f.name: f.dataType for f in schema.STANDARD_SCHEMA.fields}
        self.raw_columns = {c: f"r{i}" for i, c in enumerate(raw.columns)}
        self.rows = raw.select(
            *[schema.quoted(c).alias(a) for c, a in self.raw_columns.items()],
            *[c.alias(f"s_{n}") for c, n in zip(schema.standard_columns(raw, header_overrides), schema.STANDARD_SCHEMA.names)],
        )
        missing = {a: types[c] for c, a in self.raw_columns.items()} | {f"s_{n}": kind for n, kind in std_types.items()}
        self.metrics = [
            F.count(F.lit(1)).alias("raw_count"),
            F.count_if(cleaning.is_usable("s_title", "s_rating")).alias("cleaned_count"),
            *[F.round(F.avg(is_blank(F.col(a), kind).cast("int")), 4).alias(a) for a, kind in missing.items()],
        ]

    def standard(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f"s_{n}").alias(n) for n in schema.STANDARD_SCHEMA.names])

    def read(self, found: dict) -> tuple[dict, dict, dict]:
        audit = {
            "raw_count": found["raw_count"],
            "cleaned_count": found["cleaned_count"],
            "removed": found["raw_count"] - found["cleaned_count"],
        }
        raw_missing = {c: found[a] for c, a in self.raw_columns.items()}
        return raw_missing, {n: found[f"s_{n}"] for n in schema.STANDARD_SCHEMA.names}, audit


def _write_reports(spark: SparkSession, clean_catalog: DataFrame, output_path: str | None) -> dict[str, int]:
    """Write the four reports; q4's genre statistics are read from the saved q1.

    Without an output location the reports are computed and nothing is
    written.  Returns rows written per report.
    """
    tags = cleaning.explode_genres(clean_catalog)
    summary = reports.genre_summary(tags)
    written: dict[str, int] = {}
    q1_path = sinks.write_single_csv(summary, output_path, Q1)
    if q1_path is None:
        for frame in (summary, reports.top_movies(clean_catalog, 10), reports.year_trend(clean_catalog, exact=False),
                      reports.genre_top_k_with_stats(tags, 3)):
            frame.collect()
        return written
    saved_summary = read_catalog_csv(spark, q1_path, summary.schema)
    written[Q1] = saved_summary.count()
    stats = saved_summary.select(
        "genre",
        F.col("movie_count").alias("genre_movie_count"),
        F.col("avg_rating").alias("genre_avg_rating"),
    )
    for name, frame in (
        (Q2, reports.top_movies(clean_catalog, 10)),
        (Q3, reports.year_trend(clean_catalog, exact=False)),
        (Q4, reports.genre_top_k_with_stats(tags, 3, stats=stats)),
    ):
        path = sinks.write_single_csv(frame, output_path, name)
        written[name] = read_catalog_csv(spark, path, frame.schema).count()
    return written


def run_catalog_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    dataset_type: str = DATASET_TYPE,
    schema_hint: StructType | str | None = None,
    header_overrides: dict[str, str | None] | None = None,
) -> CatalogAnalysis:
    """Run the whole analysis; see the module docstring for the outputs.

    Fails for a dataset type other than ``movie_catalog`` (any case), for an
    input without a title or score header and for an input without rows.
    Without ``output_path`` everything is computed and nothing is written.
    """
    if (dataset_type or "").lower() != DATASET_TYPE:
        raise ValueError(f"unsupported dataset type {dataset_type!r}; this job analyses {DATASET_TYPE!r}")
    raw = read_dataset(spark, input_path, schema_hint)
    profile = _Profile(raw, header_overrides)
    if raw.isEmpty():
        raise profiling.EmptyInputError(f"{input_path} has no rows")
    cached = None
    if output_path:
        observed = Observation()
        clean = cleaning.clean(profile.standard(profile.rows.observe(observed, *profile.metrics)))
        cleaned_path = sinks.write_parquet(clean, output_path, CLEANED)
        clean, found = spark.read.parquet(cleaned_path), observed.get
    else:
        cleaned_path, found = None, profile.rows.agg(*profile.metrics).first().asDict()
        clean = cached = cleaning.clean(profile.standard(profile.rows)).persist(StorageLevel.MEMORY_AND_DISK)
    raw_missing, std_missing, audit = profile.read(found)
    log.info("cleaning audit %s", audit)

    summary = [r.asDict() for r in profiling.numeric_summary(clean).collect()]
    result = CatalogAnalysis(raw_missing, std_missing, audit, summary)
    if cleaned_path is not None:
        result.outputs[CLEANED] = spark.read.parquet(cleaned_path).count()
    result.outputs.update(_write_reports(spark, clean, output_path))
    if cached is not None:
        cached.unpersist()
    return result


def outputs_frame(spark: SparkSession, result: CatalogAnalysis) -> DataFrame:
    """One row per written output: ``output_name, row_count``."""
    return spark.createDataFrame(list(result.outputs.items()), "output_name string, row_count bigint")
