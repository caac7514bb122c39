"""Named word-count queries over the ``corpus_lines`` table (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import text
from reelstat.plans import keyed_tables
from reelstat.session import work_location
from reelstat.sources.readers import read_table


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all corpus lines."""
    return text.word_counts(read_table(spark, tables_dir, "corpus_lines"))


def corpus_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of the corpus."""
    return text.top_words(corpus_word_counts(spark, tables_dir), 10)


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent words of each corpus file."""
    counts = text.word_counts(read_table(spark, tables_dir, "corpus_lines"), by=["file_name"])
    return text.top_words_per_group(counts, ["file_name"], 3)


def save_search_index(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Save the search index of ``lines`` at ``path``, in place of an earlier one; the index read back.

    The table is bucketed by word, so looking up a word reads one bucket, and
    searches go on over the earlier index until the new one is complete.
    """
    keyed_tables.write_keyed_table(text.search_index(lines), path, ["word"])
    return keyed_tables.read_keyed_table(spark, path)


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the corpus's search index: per word and file its occurrences, first line and weight."""
    return save_search_index(spark, read_table(spark, tables_dir, "corpus_lines"), work_location(spark, "corpus-index"))
