"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors lie in columns.  A block of candidates is compared with a query one
block of dimensions at a time; what the remaining dimensions can still add or
take away is bounded by the product of the remaining lengths (Cauchy-Schwarz).
Candidates whose upper bound is under the k-th best lower bound are dropped and
the survivors are packed together before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS_AT_ONCE = 16
#: Rows of a block of candidates and of a block of queries.
CANDIDATES = 8192
QUERIES = 1024


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of each query's ``k`` best candidates but itself, and of no others.

    ``rows`` must be sorted by ``ids``, so that the smaller id wins a tie.
    """
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(part, ((0, 0), (0, width - part.shape[1]))) for part in (queries, rows))
    columns = np.ascontiguousarray(rows.T)
    edges = [*range(0, width, DIMENSIONS_AT_ONCE), width]

    def rest(part: np.ndarray) -> np.ndarray:
        """Length of what lies beyond each edge, for each row."""
        squares = np.concatenate([np.zeros((len(part), 1)), np.cumsum(part[:, ::-1] ** 2, axis=1)], axis=1)[:, ::-1]
        return np.sqrt(squares[:, edges]).T

    row_rest, query_rest = rest(rows), rest(queries)
    opening = queries[:, : edges[1]] @ columns[: edges[1]] if len(edges) > 1 else np.zeros((len(queries), len(rows)))
    found = []
    for at, query in enumerate(queries):
        alive = np.arange(len(rows))
        score = opening[at]
        own = np.searchsorted(ids, query_ids[at])
        if own < len(ids) and ids[own] == query_ids[at]:
            alive = np.delete(alive, own)
            score = np.delete(score, own)
        for block in range(1, len(edges)):
            if len(alive) > k:
                # One part in 10^9 more than the bound, for rounding.
                margin = row_rest[block][alive] * (query_rest[block][at] * (1 + 1e-9))
                least = np.partition(score - margin, len(alive) - k)[len(alive) - k]
                kept = np.flatnonzero(score + margin >= least)
                alive, score = alive[kept], score[kept]
            if block < len(edges) - 1:
                score = score + query[edges[block] : edges[block + 1]] @ columns[edges[block] : edges[block + 1], alive]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), query_ids[at]), ids[alive][best], score[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", candidates: int = CANDIDATES, block: int = QUERIES
) -> DataFrame:
    """The ``k`` rows with the highest inner product with each row where ``queries`` holds, itself excluded.

    Returns query_id, rank, vec_id and score; ties go to the smaller id, and a
    query with fewer partners has fewer rows.  Rows whose key or vector is
    null, or whose vector has a null or non-finite component, take no part.
    A shorter vector counts as ending in zeros.  Every block of candidates
    meets every block of queries in a task of its own.  Scores are exact while
    they and their parts are whole numbers under 2^53.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    rows, asks = (max(1, -(-size // at_once)) for size, at_once in zip(sizes, (candidates, block)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own part, once for each part of the other side."""
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(both: pd.DataFrame) -> pd.DataFrame:
        asked, offered = both[both["asks"]], both[~both["asks"]].sort_values("id")
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        found = best_in_block(matrix(asked["v"]), asked["id"].to_numpy(), matrix(offered["v"]), offered["id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    def matrix(lists: pd.Series) -> np.ndarray:
        width = lists.map(len).max()
        return np.array([np.pad(one, (0, width - len(one))) for one in lists])

    offered = dealt(usable, "r", rows, "q", asks).withColumn("asks", F.lit(False))
    asked = dealt(usable.where("asks"), "q", asks, "r", rows).withColumn("asks", F.lit(True))
    pairs = offered.unionByName(asked).groupBy("q", "r").applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
