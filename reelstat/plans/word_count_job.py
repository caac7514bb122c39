"""Word count over a folder of text files: the ten most frequent words.

Files are read line by line (``spark.read.text``, splittable at line
boundaries), words are counted with a map-side combine and the top ten come
from a ``TakeOrderedAndProject`` without sorting all words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import text
from reelstat.sources.readers import read_text_lines


def run_word_count(spark: SparkSession, input_path: str, top: int = 10) -> DataFrame:
    """``rank, word, word_count`` of the ``top`` most frequent words under ``input_path``."""
    lines = read_text_lines(spark, input_path)
    return text.top_words(text.word_counts(lines), top)
