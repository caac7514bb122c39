"""How often documents are repeated, against a plain inverse of the Poisson distribution."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from reelstat.llm import mixing

RATES = {"rare": 0.1, "some": 5.0, "many": 100.0, "most": 5000.0}


def plain_count(mean: float, number: float) -> int:
    count, term = 0, math.exp(-mean)
    below = term
    while below < number:
        count += 1
        term *= mean / count
        if term == 0:
            break
        below += term
    return count


def test_counts_at_any_rate(spark, monkeypatch):
    rates = spark.createDataFrame([(source, 1.0, rate) for source, rate in RATES.items()] + [(None, 1.0, 0.0)], "source string, characters double, rate double")
    monkeypatch.setattr(mixing, "repetition_rates", lambda *_: rates)
    documents = spark.range(150).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, RATES), F.lit(None)), (F.col("id") % 5 + 1).cast("int")).alias("source"), F.lit("text").alias("text"))
    found = Counter(row.doc_id for row in mixing.mix_sources(documents, seed=4).select("doc_id").collect())
    numbers = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda part: mixing.uniform(4, "doc_id", part))
    totals = Counter()
    for row in documents.withColumn("numbers", numbers).collect():
        rate = RATES.get(row.source, 0.0)
        parts = max(1, math.ceil(rate / mixing.GREATEST_MEAN))
        assert found[row.doc_id] == sum(plain_count(rate / parts, number) for number in row.numbers[:parts])
        totals[row.source] += found[row.doc_id]
    assert totals[None] == 0 and all(abs(totals[source] - 30 * rate) < 5 * math.sqrt(30 * rate) + 3 for source, rate in RATES.items())
