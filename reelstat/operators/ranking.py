"""Per-group ordering operators that stay balanced when one group is huge.

Spark's window functions put every row of a ``partitionBy`` group into one
task.  That is fine for top-k (Spark 3.5+ inserts a ``WindowGroupLimit`` that
keeps only k rows per group and map partition before the shuffle), but a full
numbering or a running "last value" over a group holding a third of the data
would serialize a third of the job on one core.

The two scans here first cut the order (group, position) into pieces of about
equal size, at quantiles of a small sample.  A hot group spans many pieces;
one that holds less than two cuts stays whole.  One shuffle brings the rows of a group and piece
together, where plain window functions scan them.  What crosses a cut (a row
count, a last value) comes from a table with at most two rows per cut, which
is broadcast.  The cuts are constants of the plan, so a row belongs to the same
piece however often its task is run, and nothing needs a checkpoint.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelstat.session import default_parallelism

_PIECE = "__piece"
_IS_CUT = "__is_cut"
#: Pieces per shuffle partition, so that partitions are even although pieces are dealt by hash; and sampled rows per piece.
PIECES_PER_PARTITION = 4
SAMPLES_PER_PIECE = 10
#: One task sorts this many rows in about a second; smaller pieces would cost more than they save.
LEAST_PIECE_ROWS = 250_000
#: Rows that a piece, and on average a task, has at most, however few shuffle partitions there are: a task sorts them in memory.
MOST_PIECE_ROWS = 500_000
MOST_TASK_ROWS = 1_000_000


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    Ties get distinct numbers, so make ``order_cols`` total for a stable
    result.  The ``row_number() <= k`` filter lets Spark prune each group to k
    rows per partition before shuffling (``WindowGroupLimit``), so a hot group
    costs no more than any other.
    """
    w = Window.partitionBy(*group_cols).orderBy(*[_sort_key(c) for c in order_cols])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def falling(column: Column | str) -> Column:
    """A value that rises as a number falls; NULL comes last, as in a descending order."""
    number = F.col(column) if isinstance(column, str) else column
    return F.struct(number.isNull().alias("unknown"), (~F.isnan(number)).alias("number"), F.negative(number).alias("value"))


def _cut_into_pieces(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    cut_by: Sequence[Column] | None,
    num_partitions: int | None,
    rows: int | None = None,
) -> DataFrame:
    """``df``, of ``rows`` rows if that is known, with the number of each row's piece and whether its group is cut at all.

    There are four pieces per shuffle partition, but none is planned smaller
    than ``LEAST_PIECE_ROWS`` unless ``num_partitions`` asks for it, or larger
    than ``MOST_PIECE_ROWS``.
    """
    if cut_by is None:
        cut_by = [F.col(c) for c in takewhile(lambda c: isinstance(c, str), order_cols)]
    group = F.struct(*[F.col(g).alias(f"g{n}") for n, g in enumerate(group_cols)])
    place = F.struct(group.alias("group"), *[c.alias(f"p{n}") for n, c in enumerate(cut_by)])
    pieces = PIECES_PER_PARTITION * (num_partitions or default_parallelism(df.sparkSession))
    places = df.select(place.alias("place"))
    rows = places.count() if rows is None else rows
    if not num_partitions:
        pieces = max(min(pieces, rows // LEAST_PIECE_ROWS), rows // MOST_PIECE_ROWS)
    whole = df.withColumn(_PIECE, F.lit(0)).withColumn(_IS_CUT, F.lit(False))
    if pieces < 2:
        return whole
    share = min(1.0, pieces * SAMPLES_PER_PIECE / max(rows, 1))
    sampled = F.sort_array(F.collect_list("place"))
    step = F.greatest(F.floor(F.size(sampled) / F.lit(pieces)), F.lit(1))
    at_quantiles = F.filter(sampled, lambda _, n: (n > 0) & (n % step == 0))
    sample = places.sample(share, seed=11).agg(F.to_json(at_quantiles, {"ignoreNullFields": "false"}).alias("cuts")).first()
    cuts = json.loads(sample.cuts)
    # A group between two cuts, or around one, is small enough for one task.
    often = Counter(json.dumps(cut["group"]) for cut in cuts)
    cuts = [cut for cut in cuts if often[json.dumps(cut["group"])] > 1]
    if not cuts:
        return whole
    # The optimizer parses this constant once.  A row's piece is found by halving: the number of cuts at or before it.
    known = F.from_json(F.lit(json.dumps(cuts)), ArrayType(places.schema["place"].dataType))
    first_of_group = [n for n, cut in enumerate(cuts) if n == 0 or cut["group"] != cuts[n - 1]["group"]]
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))])
    piece = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= place, at + step).otherwise(at))
    marked = df.withColumn(_IS_CUT, group.isin([F.get(known, F.lit(n))["group"] for n in first_of_group]))
    return marked.withColumn(_PIECE, F.when(F.col(_IS_CUT), piece).otherwise(0))


def _dealing(df: DataFrame, group_cols: Sequence[str], rows: int) -> list:
    """How to repartition pieces: many rows go to more partitions than the session's, so that a task's memory doesn't grow."""
    tasks = -(-rows // MOST_TASK_ROWS)
    return [*([tasks] if tasks > default_parallelism(df.sparkSession) else []), _PIECE, *group_cols]


def _join_carry(rows: DataFrame, carry: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``rows`` with the column ``__carry`` of their group and piece."""
    names = {c: f"__c_{n}" for n, c in enumerate([_PIECE, *group_cols])}
    renamed = carry.select(*[F.col(c).alias(name) for c, name in names.items()], "__carry")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()])
    return rows.join(F.broadcast(renamed), same, "left")  # at most two rows per cut


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    out_col: str = "row_number",
    num_partitions: int | None = None,
    distinct: bool = False,
    cut_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Number every row 1, 2, 3 ... within its group, in the given order.

    Equivalent to ``row_number()`` over ``partitionBy(group_cols)
    .orderBy(order_cols)`` (ties get distinct numbers, no gaps), but no group
    is ever processed by a single task.  With ``distinct=True`` identical rows
    are first reduced to one.  The number is a bigint.

    ``cut_by`` are expressions that, compared in turn, never fall along the
    order; groups are cut by them.  By default these are the names that
    ``order_cols`` begins with.  Give them if the order begins otherwise, with
    :func:`falling` for descending numbers: rows equal in all of them stay together.
    """
    count = df.count()
    rows, deal = _cut_into_pieces(df, group_cols, order_cols, cut_by, num_partitions, count), _dealing(df, group_cols, count)
    if distinct:
        # The count reads the rows' own shuffle: both use all columns, and the condition on the sum stays behind it.
        rows = rows.repartition(*deal).distinct()
    counts = rows.groupBy(_PIECE, *group_cols).agg(F.count("*").alias("__n"), F.bool_or(_IS_CUT).alias("__cut")) if distinct else (
        rows.where(_IS_CUT).groupBy(_PIECE, *group_cols).agg(F.count("*").alias("__n"), F.lit(True).alias("__cut"))
    )
    before = Window.partitionBy(*group_cols).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.where("__cut").withColumn("__carry", F.sum("__n").over(before))
    within = Window.partitionBy(_PIECE, *group_cols).orderBy(*[_sort_key(c) for c in order_cols])
    rows = rows if distinct else rows.repartition(*deal)
    joined = _join_carry(rows.withColumn("__number", F.row_number().over(within)), carry, group_cols)
    number = F.col("__number") + F.coalesce("__carry", F.lit(0))
    return joined.select(*[F.col(c) for c in df.columns], number.cast("long").alias(out_col))


def last_value_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
    distinct: bool = False,
    inclusive: bool = True,
    cut_by: Sequence[Column] | None = None,
) -> DataFrame:
    """For every row, the last non-NULL ``value_col`` at or before it in its group.

    Equivalent to ``last(value_col, ignorenulls=True)`` over ``partitionBy
    (group_cols).orderBy(order_cols)`` with a frame from the group's start to
    the current row (to the row before it with ``inclusive=False``), computed
    without sending a whole group to one task.  For ``cut_by`` see
    :func:`number_within_groups`.
    """
    count = df.count()
    rows, deal = _cut_into_pieces(df, group_cols, order_cols, cut_by, num_partitions, count), _dealing(df, group_cols, count)
    rows = rows.repartition(*deal)
    if distinct:
        rows = rows.distinct()
    within = Window.partitionBy(_PIECE, *group_cols).orderBy(*[_sort_key(c) for c in order_cols])
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    scanned = rows.withColumn("__local", F.last(value_col, ignorenulls=True).over(so_far))
    places = rows.withColumn("__number", F.when(F.col(value_col).isNotNull(), F.row_number().over(within)))
    ends = places.groupBy(_PIECE, *group_cols).agg(F.max_by(value_col, "__number").alias("__last"), F.bool_or(_IS_CUT).alias("__cut"))
    before = Window.partitionBy(*group_cols).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.where("__cut").withColumn("__carry", F.last("__last", ignorenulls=True).over(before))
    joined = _join_carry(scanned, carry, group_cols)
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("__local", "__carry").alias(out_col))
