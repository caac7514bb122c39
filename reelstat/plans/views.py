"""The genre summary stated in SQL over named views of the clean catalog.

``movies`` is the clean catalog and ``movie_genres`` its tag rows; the views
are session temporary views, so SQL users and notebooks can query them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import cleaning
from reelstat.plans.catalog_queries import clean_listings

GENRE_SUMMARY_OVER_VIEWS = """
WITH sums AS (
  -- Whole parts of scores as doubles and what follows the point as decimals: both sums are exact.
  SELECT genre,
         COUNT(*) AS movie_count,
         SUM(rating - NANVL(rating % 1, 0D)) AS total,
         SUM(CAST(NANVL(rating % 1, 0D) AS DECIMAL(12, 10))) AS behind_point,
         ROUND(STDDEV_SAMP(rating), 3) AS std_rating
  FROM movie_genres
  GROUP BY genre
), means AS (
  SELECT *, total / movie_count - NANVL((total / movie_count) % 1, 0D) AS whole FROM sums
)
SELECT genre,
       movie_count,
       ROUND(whole + CAST(ROUND(
         (COALESCE(TRY_CAST(total - whole * movie_count AS DECIMAL(22, 10)), 0) + behind_point) / CAST(movie_count AS DECIMAL(12, 0)), 3
       ) AS DOUBLE), 3) AS avg_rating,
       std_rating
FROM means
ORDER BY avg_rating DESC, movie_count DESC, genre ASC
"""


def register_catalog_views(clean_catalog: DataFrame) -> None:
    """Register ``movies`` (clean catalog) and ``movie_genres`` (tag rows)."""
    clean_catalog.createOrReplaceTempView("movies")
    cleaning.explode_genres(clean_catalog).createOrReplaceTempView("movie_genres")


def genre_summary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views over the listings, then run the SQL genre summary."""
    register_catalog_views(clean_listings(spark, tables_dir))
    return spark.sql(GENRE_SUMMARY_OVER_VIEWS)
