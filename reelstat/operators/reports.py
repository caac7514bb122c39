"""Catalog reports: genre summary, top listings, year trend, per-genre rankings.

All reports are plain aggregations and windows over the clean catalog or its
tag rows (one row per genre token).  Orders are made total with tie-breakers,
so every report is reproducible; text compares in code-point order and NULL
sorts first in ascending keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import falling, number_within_groups, top_k_per_group


def _mean_parts(name: str) -> tuple[Column, Column]:
    """The mean of a score column as a whole number (double) and the exact rest (decimal).

    A double sum can land on 7.06249999... for a mean that is exactly 7.0625,
    depending on the order of summation.  So the whole parts of the scores are
    summed as doubles, which is exact, and what follows the point as decimals.
    An infinite score makes the mean infinite, NaN makes it NaN.
    """
    score, count = F.col(name), F.count(name)
    behind_point = F.nanvl(score % 1, F.lit(0.0))
    total = F.sum(score - behind_point)
    mean = F.try_divide(total, count)
    whole = mean - F.nanvl(mean % 1, F.lit(0.0))
    left = F.coalesce((total - whole * count).try_cast("decimal(22,10)"), F.lit(0).cast("decimal(22,10)"))
    return whole, F.try_divide(left + F.sum(behind_point.cast("decimal(12,10)")), count.cast("decimal(12,0)"))


def exact_mean(name: str) -> Column:
    """Mean of a score column that doesn't depend on the order of its rows; equal means are equal doubles."""
    whole, rest = _mean_parts(name)
    return whole + rest.cast("double")


def rounded_mean(name: str, digits: int = 3) -> Column:
    """Mean of a score column rounded half-up to ``digits``."""
    whole, rest = _mean_parts(name)
    return F.round(whole + F.round(rest, digits).cast("double"), digits)


def votes_or_zero() -> Column:
    return F.coalesce(F.col("votes"), F.lit(0))


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def listing_order(*tie_breakers: str) -> list[Column]:
    """Best first: score, then votes (NULL as 0), then the ascending tie-breakers."""
    return [F.col("rating").desc(), votes_or_zero().desc(), *[_asc(c) for c in tie_breakers], _asc("votes")]


def genre_summary(tags: DataFrame, min_count: int = 1) -> DataFrame:
    """Per genre: tag rows, mean score and sample stddev (3 decimals, half-up).

    ``std_rating`` is NULL for a genre with one tag row.  Only genres with at
    least ``min_count`` tag rows are kept.  Ordered by mean score, then count,
    descending, then genre.
    """
    out = tags.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        rounded_mean("rating", 3).alias("avg_rating"),
        F.round(F.stddev_samp("rating"), 3).alias("std_rating"),
    )
    if min_count > 1:
        out = out.where(F.col("movie_count") >= min_count)
    return out.orderBy(F.col("avg_rating").desc(), F.col("movie_count").desc(), _asc("genre"))


def genre_stats(tags: DataFrame) -> DataFrame:
    """Per genre: tag-row count and mean score (3 decimals, half-up)."""
    return tags.groupBy("genre").agg(
        F.count(F.lit(1)).alias("genre_movie_count"),
        rounded_mean("rating", 3).alias("genre_avg_rating"),
    )


def genre_means(tags: DataFrame) -> DataFrame:
    """Per genre: tag-row count and unrounded mean score, best mean first."""
    return (
        tags.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), exact_mean("rating").alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc(), _asc("genre"))
    )


def top_movies(clean_catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scored clean rows, most votes first among equal scores.

    Planned as a single ``TakeOrderedAndProject``: each partition keeps its
    own top ``n`` and only those reach the final merge.
    """
    return (
        clean_catalog.orderBy(*listing_order("movie_id", "title", "genres", "year"))
        .limit(n)
        .select("movie_id", "title", "rating", "year", "genres", "votes")
    )


def year_trend(clean_catalog: DataFrame, exact: bool = True, from_year: int = 1900) -> DataFrame:
    """Per release year from ``from_year``: rows, mean and median score (3 decimals).

    The median is the lower median, always an observed score.  ``exact=True``
    uses ``percentile_disc``; ``exact=False`` uses ``percentile_approx``
    (rank error at most n/10000), whose sketch merges in constant memory.
    """
    median = (
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rating)")
        if exact
        else F.percentile_approx("rating", 0.5)
    )
    return (
        clean_catalog.where(F.col("year") >= from_year)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            rounded_mean("rating", 3).alias("avg_rating"),
            F.round(median, 3).alias("median_rating"),
        )
        .orderBy("year")
    )


def genre_year_trend(tags: DataFrame, from_year: int = 1900) -> DataFrame:
    """Per (genre, year from ``from_year``): tag rows and mean score (3 decimals)."""
    return (
        tags.where(F.col("year") >= from_year)
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("movie_count"), rounded_mean("rating", 3).alias("avg_rating"))
        .orderBy(_asc("genre"), "year")
    )


RANK_TIE_BREAKERS = ("movie_id", "title", "year")


def rank_in_genre(tags: DataFrame) -> DataFrame:
    """Every tag row numbered within its genre: score, votes, then tie-breakers.

    The dominant genre is cut into pieces along that order and spread over many
    tasks instead of one.
    """
    cols = ["genre", "movie_id", "title", "rating", "year", "votes"]
    numbered = number_within_groups(
        tags.select(*cols),
        ["genre"],
        listing_order(*RANK_TIE_BREAKERS),
        out_col="rank_in_genre",
        cut_by=[falling("rating"), falling(votes_or_zero()), *map(F.col, RANK_TIE_BREAKERS)],
    )
    return numbered.select(
        "genre", F.col("rank_in_genre").cast("int").alias("rank_in_genre"), "movie_id", "title", "rating", "year", "votes"
    )


def genre_top_k_with_stats(tags: DataFrame, k: int = 3, stats: DataFrame | None = None) -> DataFrame:
    """The top ``k`` tag rows of each genre with the genre's count and mean attached.

    The statistics cover all of the genre's tag rows; pass ``stats``
    (``genre, genre_movie_count, genre_avg_rating``) when they are already
    computed, to save a pass over the tag rows.  Both inputs of the join are
    at most one row per genre (times k), whatever the data size.
    """
    top = top_k_per_group(tags, ["genre"], listing_order(*RANK_TIE_BREAKERS), k, "rank_in_genre")
    if stats is None:
        stats = genre_stats(tags)
    return (
        top.join(stats, "genre", "left")
        .select(
            "genre",
            F.col("rank_in_genre").cast("int").alias("rank_in_genre"),
            "title",
            "rating",
            "year",
            "genre_movie_count",
            "genre_avg_rating",
        )
        .orderBy(_asc("genre"), "rank_in_genre")
    )


def year_top_k(clean_catalog: DataFrame, k: int = 3, from_year: int = 1900) -> DataFrame:
    """The top ``k`` clean rows of each release year from ``from_year``."""
    top = top_k_per_group(
        clean_catalog.where(F.col("year") >= from_year),
        ["year"],
        listing_order("movie_id", "title"),
        k,
        "rank_in_year",
    )
    return top.select(
        "year", F.col("rank_in_year").cast("int").alias("rank_in_year"), "movie_id", "title", "rating", "votes"
    ).orderBy("year", "rank_in_year")
