"""Cleaning of a standardized catalog and its split into tag rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.scalars import named_tag, tag_pieces

GENRE_PLACEHOLDER = "Unknown"
YEAR_PLACEHOLDER = -1


def is_usable(title: str = "title", rating: str = "rating") -> Column:
    """A row is kept when it has a title and a score that is neither NULL nor NaN."""
    return F.col(title).isNotNull() & F.col(rating).isNotNull() & ~F.isnan(F.col(rating))


def clean(standard: DataFrame) -> DataFrame:
    """Drop rows without title or score; fill genres with 'Unknown', year with -1.

    Blank titles, empty genre lists, duplicates and repeated ids stay, votes
    stay NULL where NULL and no range is enforced on the score.
    """
    return standard.where(is_usable()).select(
        "movie_id",
        "title",
        "rating",
        F.coalesce(F.col("genres"), F.lit(GENRE_PLACEHOLDER)).alias("genres"),
        F.coalesce(F.col("year"), F.lit(YEAR_PLACEHOLDER)).alias("year"),
        "votes",
    )


def rejected(standard: DataFrame) -> DataFrame:
    """The standardized rows that :func:`clean` removes, unchanged, for inspection."""
    return standard.where(~is_usable())


def explode_genres(clean_catalog: DataFrame, source: str = "genres", target: str = "genre") -> DataFrame:
    """One row per genre token of each clean row (see :func:`split_tags`)."""
    pieces = clean_catalog.withColumn(target, F.explode(tag_pieces(F.col(source))))
    return pieces.withColumn(target, named_tag(F.col(target), GENRE_PLACEHOLDER))


def latest_per_movie(standard_with_crawl: DataFrame, crawl_col: str = "crawled_at", source_col: str = "page_url") -> DataFrame:
    """One row per movie id: the standardized row of its latest crawl.

    Re-crawls repeat a movie with drifted scores and votes, and some rows are
    stored twice; counting each movie once needs its latest state.  The id is
    compared after trimming spaces; rows without an id are left out, since
    they cannot be attributed to a movie.  Among crawls of one id the latest
    ``crawl_col`` wins, then the greatest ``source_col`` and row values, so
    the choice is deterministic.  A ``max`` over a struct combines map-side,
    so a movie crawled very often costs one row per task in the shuffle.
    """
    fields = ["title", "rating", "genres", "year", "votes"]
    movie_id = F.trim(F.col("movie_id"), F.lit(" "))
    best = F.max(F.struct(F.col(crawl_col), F.col(source_col), *[F.col(f) for f in fields])).alias("latest")
    return (
        standard_with_crawl.where(movie_id.isNotNull() & (movie_id != ""))
        .groupBy(movie_id.alias("movie_id"))
        .agg(best)
        .select("movie_id", *[F.col(f"latest.{f}").alias(f) for f in fields], F.col(f"latest.{crawl_col}").alias(crawl_col))
    )
