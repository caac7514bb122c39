"""Estimates of the scores that listings lack, learned from those that have one.

A score is modelled as the overall mean plus what the director and each genre
add to it.  These effects are the coefficients of a linear model with an L2
penalty that is worth ``PRIOR_MOVIES`` movies of no effect: a director with two
movies moves an estimate little, one with a hundred nearly fully.  Names are
hashed to a fixed number of coefficients, so the model has the same size
whatever the catalog holds.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.scalars import lenient_double, split_tags

PRIOR_MOVIES = 2.0
COEFFICIENTS = 1 << 18


def known_score(listings: DataFrame) -> Column:
    """The score of a listing; NULL if there is none or it isn't a finite number."""
    score = lenient_double("rating", listings.schema["rating"].dataType)
    return F.when(F.abs(score) < float("inf"), score)


def movies(listings: DataFrame) -> DataFrame:
    """One row per ``page_url``: the mean of its known scores, NULL if none, and the names that may explain it.

    Director and genres are those of the latest crawl that has them.
    """

    def latest(name: str) -> Column:
        return F.max(F.when(F.trim(name) != "", F.struct("crawled_at", name)))[name]

    by_page = listings.withColumn("__score", known_score(listings)).groupBy("page_url")
    found = by_page.agg(F.avg("__score").alias("score"), latest("director").alias("director"), latest("genres").alias("genres"))
    genres = F.transform(F.array_distinct(split_tags("genres")), lambda genre: F.concat(F.lit("genre "), genre))
    director = F.array(F.concat(F.lit("director "), F.trim("director")))
    names = F.concat(F.coalesce(director, F.array()), F.coalesce(genres, F.array()))
    return found.select("page_url", "score", F.filter(names, lambda name: name.isNotNull()).alias("names"))


def estimate_missing(listings: DataFrame) -> DataFrame:
    """``page_url`` and ``estimated_rating`` of every page without a known score in any of its crawls.

    ``listings`` has the columns page_url, crawled_at, rating, director and
    genres.  Estimates lie between the least and the greatest known score.
    Pages of which neither director nor genre is known get about the mean.
    Without any known score there are no rows.
    """
    every = HashingTF(inputCol="names", outputCol="features", numFeatures=COEFFICIENTS).transform(movies(listings))
    rated = every.where("score IS NOT NULL")
    known = rated.agg(F.count("*").alias("n"), F.stddev_pop("score").alias("spread"), F.avg("score").alias("mean")).first()
    ends = listings.select(known_score(listings).alias("score")).agg(F.min("score").alias("least"), F.max("score").alias("greatest")).first()
    unrated = every.where("score IS NULL")
    if not known.n:
        return unrated.select("page_url", F.lit(0.0).alias("estimated_rating")).limit(0)
    if not known.spread:
        return unrated.select("page_url", F.lit(known.mean).alias("estimated_rating"))
    # The library divides the penalty by the spread of the scores.
    penalty = PRIOR_MOVIES / known.n * known.spread
    learner = LinearRegression(labelCol="score", predictionCol="estimate", regParam=penalty, standardization=False, solver="l-bfgs", maxIter=100)
    estimate = F.greatest(F.lit(ends.least), F.least(F.lit(ends.greatest), F.col("estimate")))
    return learner.fit(rated).transform(unrated).select("page_url", estimate.alias("estimated_rating"))
