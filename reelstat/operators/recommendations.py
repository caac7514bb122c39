"""Recommend what visitors with a similar taste opened, from a log of who opened what.

Clients and the items they open share a space of few axes.  A client lies at
the mean of its items, so a very active client counts no more than any other,
and an item lies where its clients do.  Repeating the two steps from a random
start, with the axes made independent again each time, finds the axes along
which visits differ most (the leading singular vectors of the visits, scaled by
activity and popularity).  Both steps are joins and grouped sums: no task meets
all items of a client in pairs, or all clients of an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.ranking import top_k_per_group
from reelstat.session import default_parallelism, work_location

AXES = 12
STEPS = 3
#: Items whose places every task holds at a time; more of them are compared block by block.
ITEMS_AT_ONCE = 500_000
#: Scores of clients and items that a task computes at a time.
SCORES_AT_ONCE = 4_000_000
#: Scores that a task computes in all, on average: well under a minute of work.
SCORES_PER_TASK = 1_000_000_000


def page_visits(hits: DataFrame, prefix: str = "page:/movie/") -> DataFrame:
    """Who opened which page: distinct ``client`` and ``item``, the ASCII digits that follow ``prefix`` in the counter's name."""
    opened = F.col("client_addr").isNotNull() & F.col("counter").startswith(prefix) & F.substring("counter", len(prefix) + 1, 1 << 30).rlike(r"^[0-9]+\z")
    return hits.where(opened).select(F.col("client_addr").alias("client"), F.substring("counter", len(prefix) + 1, 1 << 30).alias("item")).distinct()


def _independent(items: DataFrame, axes: list[str]) -> DataFrame:
    """``items`` with their axes turned and scaled so that each has length 1 and none follows from others."""
    pairs = [(i, j) for i in range(len(axes)) for j in range(i, len(axes))]
    # Hundreds of terms: as SQL text they are built far faster than as columns.
    sums = items.selectExpr(*(f"sum({axes[i]} * {axes[j]})" for i, j in pairs)).first()
    products = np.zeros((len(axes), len(axes)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    sizes, directions = np.linalg.eigh(products)
    known = sizes > 1e-12 * max(sizes.max(), 1e-300)
    turn = directions * np.where(known, 1 / np.sqrt(np.where(known, sizes, 1)), 0)
    turned = (" + ".join(f"{axis} * {turn[i, j]:.17e}" for i, axis in enumerate(axes)) + f" AS {name}" for j, name in enumerate(axes))
    return items.selectExpr("item", "visitors", *turned)


def places(visits: DataFrame, axes: int = AXES, steps: int = STEPS) -> tuple[DataFrame, DataFrame]:
    """Where clients and items lie: ``client`` and ``item`` with ``visitors``, each with columns ``a0``, ``a1``, ...

    The product of both places grows with the chance that the client opens the item.
    """
    spark, folder = visits.sparkSession, work_location(visits.sparkSession, "taste")
    names = [f"a{n}" for n in range(axes)]
    visits.write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    start = (f"xxhash64(item, {n}) / {2.0**63:.17e} AS {name}" for n, name in enumerate(names))
    items = visits.groupBy("item").agg(F.count("*").alias("visitors")).selectExpr("item", "visitors", *start)

    def clients_of(items: DataFrame) -> DataFrame:
        scaled = items.selectExpr("item", *(f"{name} / sqrt(visitors) AS {name}" for name in names))
        return visits.join(scaled, "item").groupBy("client").agg(*(F.avg(name).alias(name) for name in names))

    for step in range(steps):
        moved = visits.join(clients_of(items), "client").groupBy("item").agg(F.count("*").alias("visitors"), *(F.sum(name).alias(name) for name in names))
        # Written down, so that the next step doesn't repeat the ones before it.
        moved.selectExpr("item", "visitors", *(f"{name} / sqrt(visitors) AS {name}" for name in names)).write.parquet(f"{folder}/{step}")
        items = _independent(spark.read.parquet(f"{folder}/{step}"), names)
    return clients_of(items), items.selectExpr("item", "visitors", *(f"{name} * sqrt(visitors) AS {name}" for name in names))


def _best_unopened(spark: SparkSession, clients: DataFrame, items: DataFrame, axes: list[str], k: int) -> DataFrame:
    """``client``, ``item`` and ``score`` of the ``k`` best of ``items``, at most ITEMS_AT_ONCE, that a client hasn't opened."""
    table = items.select("item", *axes).orderBy("item").toArrow()
    names = spark.sparkContext.broadcast((table["item"].combine_chunks(), np.column_stack([table[axis].to_numpy() for axis in axes])))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, places = names.value
        rows = max(1, SCORES_AT_ONCE // max(1, len(items)))
        for batch in (whole.slice(start, rows) for whole in batches for start in range(0, whole.num_rows, rows)):
            scores = np.column_stack([batch.column(axis).to_numpy() for axis in axes]) @ places.T
            opened = batch.column("opened")
            known = pc.index_in(opened.flatten(), items)
            owner = np.repeat(np.arange(batch.num_rows), opened.value_lengths().to_numpy())
            scores[owner[known.is_valid().to_numpy(zero_copy_only=False)], known.drop_null().to_numpy()] = -np.inf
            best = np.argsort(-scores, 1, kind="stable")[:, :k] if len(items) <= k else np.argpartition(-scores, k - 1, 1)[:, :k]
            client, item = np.repeat(np.arange(batch.num_rows), best.shape[1]), best.ravel()
            fresh = np.isfinite(scores[client, item])
            client, item = client[fresh], item[fresh]
            yield pa.RecordBatch.from_arrays([batch.column("client").take(pa.array(client)), items.take(pa.array(item)), pa.array(scores[client, item])], names=["client", "item", "score"])

    return clients.mapInArrow(choose, "client string, item string, score double")


def recommend(visits: DataFrame, k: int = 10) -> DataFrame:
    """For each ``client`` the ``k`` items it is likeliest to open next: ``rank`` from 1, ``item`` and ``score``.

    ``visits`` has distinct ``client`` and ``item``, both text.  Items that the
    client opened are left out; a list is shorter than ``k`` only if there are
    no others.  Clients of whom nothing is known but popular items get these.
    """
    spark = visits.sparkSession
    clients, items = places(visits)
    axes = [name for name in clients.columns if name != "client"]
    opened = visits.groupBy("client").agg(F.collect_list("item").alias("opened"))
    folder = work_location(spark, "recommendations")
    clients.join(opened, "client").write.parquet(f"{folder}/clients")
    items.write.parquet(f"{folder}/items")
    clients, items = spark.read.parquet(f"{folder}/clients"), spark.read.parquet(f"{folder}/items")
    # Twice as many blocks as would do if all were equal, so that none is over the limit.
    blocks = 1 if (count := items.count()) <= ITEMS_AT_ONCE else -(-2 * count // ITEMS_AT_ONCE)
    # Clients take little room in files for the work that they make, so they are dealt out by that work.
    tasks = -(-clients.count() * count // (blocks * SCORES_PER_TASK))
    clients = clients.repartition(max(tasks, default_parallelism(spark)), "client")
    for block in range(blocks):
        part = _best_unopened(spark, clients, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), axes, k)
        best = part if block == 0 else best.union(part)
    return top_k_per_group(best, ["client"], [F.desc("score"), "item"], k).select("client", "rank", "item", "score")
