"""From crawled documents to token ids: reject, deduplicate, mask, mix, encode.

Each stage takes the documents that its predecessor kept, from Parquet, and
returns documents with the same columns; the last returns token ids.  A null
text counts as empty and stays null.  Rows without an id are never taken for
copies, rows that repeat an id stay or go together, and other columns, whatever
their names, are handed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import bpe, mixing, near_duplicates, personal_data, quality
from reelstat.session import work_location


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as the labelled good ones do."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, result="__score").where("__score >= 0.5").drop("__score")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    first = near_duplicates.components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    masked = personal_data.protect(docs)
    return masked.withColumn("text", F.col("sanitised")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated towards flatter source weights, in random order."""
    mixed = mixing.mix_sources(docs.withColumnRenamed("copy", "__copy"))
    return mixed.drop("copy").withColumnRenamed("__copy", "copy").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs.select("doc_id", "source", "text"), vocabulary).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared work folder and read again."""
    folder = work_location(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
