"""Word frequencies over lines of text.

Words are maximal runs of non-white-space characters (see
:func:`reelstat.functions.split_words`).  Counting is a plain
``explode`` + ``groupBy().count()``: Spark combines counts map-side, so a very
frequent word ('the') is pre-aggregated in every task and costs one row per
task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.scalars import word_pieces
from reelstat.operators.ranking import top_k_per_group


def words(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns plus ``word``."""
    return lines.select(*keep, F.explode(word_pieces(F.col(text_col))).alias("word")).where(F.col("word") != "")


def word_counts(lines: DataFrame, text_col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct word, optionally per ``by`` group."""
    return words(lines, text_col, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("word_count"))


def search_index(lines: DataFrame, text_col: str = "value", file_col: str = "file_name", line_col: str = "line_no") -> DataFrame:
    """Which files hold each word: its occurrences there, its first line, how many files have it and its weight.

    A word weighs its occurrences times the logarithm of all files over those
    that have it; one that every file has weighs nothing.  Files without words
    count, too.
    """
    held = words(lines, text_col, [file_col, line_col]).groupBy("word", file_col).agg(F.count("*").alias("occurrences"), F.min(line_col).alias("first_line_no"))
    files = held.groupBy("word").agg(F.count("*").alias("file_count"))
    every = lines.select(file_col).distinct().count()
    weight = F.col("occurrences") * F.log(F.lit(float(every)) / F.col("file_count"))
    return held.join(files, "word").select("word", file_col, "occurrences", "first_line_no", "file_count", weight.alias("weight"))


def _frequency_order():
    return [F.col("word_count").desc(), F.col("word").asc()]


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties by word; ``rank`` 1..n first."""
    top = counts.orderBy(*_frequency_order()).limit(n)
    # n rows at most: numbering them is a single small task.
    return top.select(
        F.row_number().over(Window.orderBy(*_frequency_order())).alias("rank"),
        "word",
        "word_count",
    )


def top_words_per_group(counts: DataFrame, by: Sequence[str], n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each group, ``rank`` 1..n per group."""
    top = top_k_per_group(counts, list(by), _frequency_order(), n, "rank")
    return top.select(*by, F.col("rank").cast("int").alias("rank"), "word", "word_count").orderBy(*by, "rank")
