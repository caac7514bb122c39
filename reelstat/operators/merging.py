"""Merge catalogs that know the same movies: each field takes its latest known value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from reelstat.functions.scalars import is_blank
from reelstat.operators.cleaning import GENRE_PLACEHOLDER, YEAR_PLACEHOLDER, is_usable

FIELDS = ("title", "rating", "genres", "year", "votes")


def trimmed_id() -> Column:
    """The movie id without spaces around it, NULL if nothing is left."""
    return F.nullif(F.trim("movie_id", F.lit(" ")), F.lit(""))


def merge_catalogs(sources: dict[str, DataFrame], dated_by: str = "dated") -> DataFrame:
    """One clean row per movie id of the standardized ``sources``, with a column ``in_<name>`` for each of them.

    Every field is that of its latest known value by the column ``dated_by``,
    the greatest one among equal times; NULL, NaN and blank text are unknown.
    So a source that lacks a field never hides what another one knows.  Movies
    without any title or score are dropped; unknown genres and years get the
    placeholders of a clean catalog.  Rows without an id belong to no movie and
    are left out.  Maxima combine in each task, so a movie that is crawled over
    and over costs no more than others.
    """
    named = [
        rows.select(trimmed_id().alias("movie_id"), F.col(dated_by).alias("dated"), *FIELDS, *(F.lit(name == other).alias(f"in_{other}") for other in sources))
        for name, rows in sources.items()
    ]
    every = named[0]
    for rows in named[1:]:
        every = every.union(rows)

    def latest(field: str) -> Column:
        kind = every.schema[field].dataType
        known = ~is_blank(field, kind) if isinstance(kind, StringType) else F.col(field).isNotNull()
        if isinstance(kind, DoubleType):
            known = known & ~F.isnan(field)
        return F.max(F.when(known, F.struct("dated", F.col(field).alias("value"))))["value"].alias(field)

    merged = every.where("movie_id IS NOT NULL").groupBy("movie_id").agg(*map(latest, FIELDS), *(F.bool_or(f"in_{name}").alias(f"in_{name}") for name in sources))
    return merged.where(is_usable()).fillna({"genres": GENRE_PLACEHOLDER, "year": YEAR_PLACEHOLDER})
