"""Named queries that run the jobs that write: they save under a fresh folder
inside the session's shared work area and return what they wrote.

Tables are read from ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import merging, reports, schema
from reelstat.plans import benchmark
from reelstat.plans.catalog_job import CLEANED, Q1, outputs_frame, run_catalog_analysis
from reelstat.plans.catalog_queries import clean_listings, listing_tags
from reelstat.session import work_location
from reelstat.sources import sinks
from reelstat.sources.readers import read_catalog_csv, read_table


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def catalog_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end analysis of the crawled listings; rows written per output."""
    result = run_catalog_analysis(spark, _table(tables_dir, "movie_listings"), work_location(spark, "catalog-analysis"))
    return outputs_frame(spark, result)


def catalog_analysis_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end analysis of the partner feed; rows written per output."""
    result = run_catalog_analysis(spark, _table(tables_dir, "movie_feed"), work_location(spark, "feed-analysis"))
    return outputs_frame(spark, result)


def saved_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the clean listings as ``cleaned_parquet`` and read the folder back."""
    base = work_location(spark, "cleaned")
    path = sinks.write_parquet(clean_listings(spark, tables_dir), base, CLEANED)
    return spark.read.parquet(path)


def saved_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the genre summary as one headed CSV file and read it back typed."""
    summary = reports.genre_summary(listing_tags(spark, tables_dir))
    path = sinks.write_single_csv(summary, work_location(spark, "reports"), Q1)
    return read_catalog_csv(spark, path, summary.schema)


def genre_means_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time the genre means over the crawled listings; one timing record."""
    record = benchmark.time_genre_means(
        spark, _table(tables_dir, "movie_listings"), work_location(spark, "benchmark")
    )
    return benchmark.record_frame(spark, record)



def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge crawled listings and partner feed, save one row per movie and, apart, the listings without an id."""
    listings, feed = read_table(spark, tables_dir, "movie_listings"), read_table(spark, tables_dir, "movie_feed")
    crawled = listings.select(*schema.standard_columns(listings), F.col("crawled_at").alias("dated"))
    partner = feed.select(*schema.standard_columns(feed), F.col("updated_at").alias("dated"))
    base = work_location(spark, "merged-catalog")
    sinks.write_parquet(crawled.where(merging.trimmed_id().isNull()), base, "listings_without_id")
    path = sinks.write_parquet(merging.merge_catalogs({"listings": crawled, "feed": partner}), base, "merged_parquet")
    return spark.read.parquet(path)
