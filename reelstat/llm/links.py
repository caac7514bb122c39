"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import WorkTables


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link what a node is linked with to the least of these nodes.

    Both ways, only larger neighbours are moved, so links point from larger to
    smaller nodes; otherwise the node itself and its smaller neighbours are.
    """
    around = links.union(links.select("low", "high").toDF("high", "low")) if both_ways else links
    least = around.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    moved = around.join(least, "high")
    if both_ways:
        return moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    return moved.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.toDF("high", "low")).distinct()


def connected(links: DataFrame, tables: WorkTables) -> DataFrame:
    """Per linked node but the least of each component: ``node`` and that least one, ``root``.

    ``links`` has two columns of ids.  Nodes are linked to ever smaller ones,
    alternately from above and from below, until nothing changes; the number
    of steps grows with the logarithm of the longest chain.
    """
    ends = links.toDF("a", "b").where("a != b")
    now = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    now = tables.write(now)
    state = None
    while True:
        before, now = now, tables.write(_to_least(_to_least(now, True), False))
        tables.drop(before)
        after = now.agg(F.count("*"), F.sum("low"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == state:
            return now.toDF("node", "root")
        state = after
