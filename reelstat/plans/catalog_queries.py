"""Named catalog queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and reads the tables it needs as
``<tables_dir>/<table>.parquet``: ``movie_listings`` (crawled pages, all
text) and ``movie_feed`` (a typed partner export).  The chain is always the
same: standardize the headers, clean, split genres, then report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import cleaning, profiling, reports, schema, score_estimates, text
from reelstat.sources.readers import read_table

LISTINGS = "movie_listings"
FEED = "movie_feed"


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


def standard_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.standardize(raw_listings(spark, tables_dir))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean(standard_listings(spark, tables_dir))


def listing_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.explode_genres(clean_listings(spark, tables_dir))


def standard_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.standardize(read_table(spark, tables_dir, FEED))


# Header mapping and standardization ------------------------------------------------


def header_mapping_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled-listings header feeds each standard field."""
    return schema.header_mapping(spark, raw_listings(spark, tables_dir))


def header_mapping_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which partner-feed header feeds each standard field (substring matches)."""
    return schema.header_mapping(spark, read_table(spark, tables_dir, FEED))


def standardize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled listings on the typed six-column standard schema."""
    return standard_listings(spark, tables_dir)


def standardize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner feed on the typed six-column standard schema."""
    return standard_feed(spark, tables_dir)


def standardize_title_and_score_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize listings cut down to title and score; count ids and NULLs.

    Generated ids are not stable across runs, so the result is counts: rows,
    distinct ids, NULL ids and NULLs of the three absent fields.
    """
    raw = raw_listings(spark, tables_dir).select("title", "rating")
    std = schema.standardize(raw)
    return std.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("movie_id").alias("distinct_movie_ids"),
        F.count_if(F.col("movie_id").isNull()).alias("null_movie_ids"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(F.col("year").isNull()).alias("null_years"),
        F.count_if(F.col("votes").isNull()).alias("null_votes"),
    )


# Cleaning and profiling -------------------------------------------------------------


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a title and a score; genres and year placeholders filled."""
    return clean_listings(spark, tables_dir)


def rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized listings that cleaning removes, unchanged."""
    return cleaning.rejected(standard_listings(spark, tables_dir))


def genre_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of every clean listing."""
    return listing_tags(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings before and after cleaning, and how many were removed."""
    return profiling.cleaning_audit(standard_listings(spark, tables_dir))


def missing_ratio_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing or blank values in every raw listings column."""
    return profiling.missing_ratio(raw_listings(spark, tables_dir))


def missing_ratio_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing or blank values in every standardized column."""
    return profiling.missing_ratio(standard_listings(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of score, year and votes of clean listings."""
    return profiling.numeric_summary(clean_listings(spark, tables_dir))


def catalog_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five raw listings with all their columns."""
    return profiling.preview(raw_listings(spark, tables_dir), 5)


def catalog_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column positions, names, types and nullability of the raw listings."""
    return profiling.describe_schema(spark, raw_listings(spark, tables_dir))


# Reports ------------------------------------------------------------------------------


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: tag rows, mean and spread of scores, best mean first."""
    return reports.genre_summary(listing_tags(spark, tables_dir))


def genre_summary_min_count(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """The genre summary restricted to genres with at least ``min_count`` tag rows."""
    return reports.genre_summary(listing_tags(spark, tables_dir), min_count=min_count)


def top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-scored clean listings."""
    return reports.top_movies(clean_listings(spark, tables_dir), 10)


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year from 1900: count, mean and exact lower median of scores."""
    return reports.year_trend(clean_listings(spark, tables_dir), exact=True)


def year_trend_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year from 1900: count, mean and approximate median of scores."""
    return reports.year_trend(clean_listings(spark, tables_dir), exact=False)


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: tag rows and mean score."""
    return reports.genre_stats(listing_tags(spark, tables_dir))


def rank_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag row ranked within its genre by score, then votes."""
    return reports.rank_in_genre(listing_tags(spark, tables_dir))


def genre_top3_with_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three listings of every genre with the genre's count and mean."""
    return reports.genre_top_k_with_stats(listing_tags(spark, tables_dir), 3)


def genre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: tag rows and unrounded mean score."""
    return reports.genre_means(listing_tags(spark, tables_dir))


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and year from 1900: tag rows and mean score."""
    return reports.genre_year_trend(listing_tags(spark, tables_dir))


def year_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three clean listings of every release year."""
    return reports.year_top_k(clean_listings(spark, tables_dir), 3)


def combined_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre summary over crawled listings and the partner feed together."""
    listing = listing_tags(spark, tables_dir)
    feed = cleaning.explode_genres(cleaning.clean(standard_feed(spark, tables_dir)))
    return reports.genre_summary(listing.unionByName(feed))


def latest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crawled movie id: its standardized latest crawl and crawl time."""
    raw = raw_listings(spark, tables_dir)
    standard = raw.select(*schema.standard_columns(raw), "crawled_at", "page_url")
    return cleaning.latest_per_movie(standard)


def _clean_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean(latest_listings(spark, tables_dir).drop("crawled_at"))


def top_movies_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-scored movies over the latest crawl of each movie id."""
    return reports.top_movies(_clean_latest(spark, tables_dir), 10)


def genre_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre summary over the latest crawl of each movie id (one crawl per movie)."""
    return reports.genre_summary(cleaning.explode_genres(_clean_latest(spark, tables_dir)))


def listing_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies both crawled and in the partner feed: latest crawled score and votes
    beside the feed's, with their differences (crawled minus feed).

    Both sides hold one row per movie id (latest crawl; feed ids are unique),
    so the join is a plain equi-join without hot keys.
    """
    listings = latest_listings(spark, tables_dir)
    feed = standard_feed(spark, tables_dir).select(
        "movie_id", F.col("rating").alias("feed_rating"), F.col("votes").alias("feed_votes")
    )
    return listings.join(feed, "movie_id").select(
        "movie_id",
        F.col("rating").alias("listing_rating"),
        "feed_rating",
        (F.col("rating") - F.col("feed_rating")).alias("rating_diff"),
        F.col("votes").alias("listing_votes"),
        "feed_votes",
        (F.col("votes") - F.col("feed_votes")).alias("votes_diff"),
        "crawled_at",
    )


def synopsis_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over the synopses of all crawled listings."""
    return text.word_counts(raw_listings(spark, tables_dir), text_col="synopsis")


# Estimates ---------------------------------------------------------------------------


def missing_score_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated score for every crawled page that has none."""
    return score_estimates.estimate_missing(raw_listings(spark, tables_dir))
