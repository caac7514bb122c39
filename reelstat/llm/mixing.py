"""Mix sources to target weights by repeating documents.

A source's target repetition rate is its target share of the text over its
actual share.  Each document is repeated a Poisson number of times with that
mean: a hash of its key gives a uniform number, and the inverse of the Poisson
distribution turns it into a count.  A high rate is cut into equal parts, each
with a hash of its own, and their counts are added: a sum of Poisson numbers is
one again, and the chance of no copy stays a number above 0.  So the copies of a document depend on
nothing but its key, its source's rate and the seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources up to which the table of rates is sent to every task; beyond it is joined by shuffle.
BROADCAST_SOURCES = 10_000

#: The highest mean that is drawn at once.
GREATEST_MEAN = 500.0


def uniform(seed: int, key: str, part: Column) -> Column:
    """A number between 0 and 1 that depends on the key, the seed and the part of the rate alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), part), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def repetition_rates(documents: DataFrame, weights: Mapping[str | None, float] | None, temperature: float, source: str, text: str) -> DataFrame:
    """Per source: its characters and the mean number of copies that brings it to its weight.

    Without ``weights`` a source weighs its characters to the power ``temperature``.
    Sources that ``weights`` leaves out weigh nothing; sources without text are kept at rate 1.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text).cast("double")), F.lit(0.0)).alias("characters"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("characters", F.lit(temperature)))
    else:
        given = F.lit(float(weights.get(None, 0.0)))
        for name, weight in weights.items():
            if name is not None:
                given = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(given)
        sizes = sizes.withColumn("weight", F.when(F.col("characters") > 0, given).otherwise(F.lit(0.0)))
    totals = sizes.agg(F.sum("characters").alias("all_characters"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_characters"), F.col("all_weight") * F.col("characters"))
    # One row of totals beside each source.
    return sizes.join(F.broadcast(totals)).select("source", "characters", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.7,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``documents`` repeated towards the target weights and shuffled globally, with a ``copy`` number from 1.

    The expected amount of text stays that of the input.  A null source is a
    source like any other.  Rows with equal keys are repeated equally often; a
    null key hashes like any other value.  A column ``copy`` is replaced.
    """
    rates = repetition_rates(documents, weights, temperature, source, text)
    known = rates.limit(BROADCAST_SOURCES + 1).collect()
    if len(known) <= BROADCAST_SOURCES:
        rates = F.broadcast(documents.sparkSession.createDataFrame(known, rates.schema))
    # P(count <= k) for k = 0, 1, ... as far as double precision can tell from 1.
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / GREATEST_MEAN)).cast("int")
    rate = F.col("rate") / parts
    terms = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    chances = F.aggregate(
        terms,
        F.struct(F.array(F.exp(-rate)).alias("sums"), F.exp(-rate).alias("term")),
        lambda done, k: F.struct(
            F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + done["term"] * rate / k)).alias("sums"),
            (done["term"] * rate / k).alias("term"),
        ),
        lambda done: done["sums"],
    )
    table = rates.select(F.col("source").alias("__source"), chances.alias("__chances"), parts.alias("__parts"))
    drawn = F.transform(F.sequence(F.lit(0), F.col("__parts") - 1), lambda part: uniform(seed, key, part))
    copies = F.aggregate(drawn, F.lit(0), lambda done, number: done + F.size(F.filter("__chances", lambda sum_: sum_ < number)))
    kept = [F.col(c) for c in documents.columns if c != "copy"]
    return (
        documents.join(table, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("__copies", copies)
        .where("__copies > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
        .withColumn("__place", F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy")))
        .repartition("__place")
        .sortWithinPartitions("__place")
        .drop("__place")
    )
