"""The operators applied to whole tables of a folder, each with its results as digests and counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import bpe, chat, cleaning_rules, language, lexical_search, mixing, near_duplicates, periodic_runs, personal_data, repeated_passages, vector_search, web_archives
from reelstat.session import work_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """The third of all documents that no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what can be read back from its formatted text and loss mask."""
    said = chat.read_turns(F.col("formatted"))
    whole = F.array_join(F.transform(said, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = chat.learned_text(F.col("segments"))
    return chat.format_conversations(turns).select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        digest(whole).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words left after removing every 50-word passage that an earlier document has, too."""
    found = repeated_passages.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", digest(F.col("kept_text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best partners of every twentieth embedding, by inner product of whole-number components."""
    vectors = table(spark, folder, "embeddings")
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
    found = vector_search.nearest(vectors.withColumn("embedding", scaled), F.pmod("vec_id", F.lit(20)) == 0, k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated towards flatter source weights, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and the smallest id of its group of near copies."""
    return near_duplicates.components(table(spark, folder, "documents").select("doc_id", "text"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts over its words and lines, and whether it is kept after line cleaning."""
    judged = cleaning_rules.clean_lines(cleaning_rules.measure(table(spark, folder, "documents").select("doc_id", "text")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, base_failed.alias("base_failed"), (~base_failed & F.col("kept_by_lines")).alias("kept"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where."""
    found = personal_data.protect(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("pii_spans", lambda span: span["kind"].isin(*personal_data.ENTITIES))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("pii_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.ENTITIES]
    return found.select("doc_id", *counts, digest(joined(base)).alias("base_sha256"), joined(F.col("pii_spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likeliest language, learned from documents that aren't held out."""
    documents = table(spark, folder, "documents")
    model = language.fit(documents.where(~held_out()))
    return language.label_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its stretches of words that go round in a short cycle, the longest one, and what is left of the text."""
    runs = F.col("runs")
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.array_max(F.transform(runs, lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    return periodic_runs.collapse_runs(documents).withColumn("__longest", longest).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("__longest.col2")).alias("start"),
        F.col("__longest.length").alias("length"),
        (-F.col("__longest.col3")).alias("period"),
        F.floor(1000 * F.col("__longest.length") / -F.col("__longest.col3")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"),
        digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, written to a web archive and read back: its payload's size and digest, and the page that holds it if another does."""
    packages = web_archives.write_archive(table(spark, folder, "pages"), work_location(spark, "web-archive"))
    records = web_archives.read_archive(packages, with_payload=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
