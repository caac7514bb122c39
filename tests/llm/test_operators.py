"""Text operators against libraries and plain readings of their rules, with made-up odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm import bpe, chat, cleaning_rules, language, mixing, personal_data, queries, vector_search

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts and personal data; the card number is a well-known test number.
TEXTS = [
    None, "", " \n\t ", "Σας ΟΔΟΣ İstanbul don't I'LL", "<|endoftext|> x <|ENDOFTEXT|>", "x" * 5000, "a b c " * 3000, "日本語 🎉🎉 à", "same text", "same text",
    "mail a.b@c.de_x@y.zz now", "1.2.3.4.5.6.7.8 and 256.1.1.1", "card 4111 1111-1111 1111, phone +1 (555) 010-9999", "no data 12345",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns that clash with names the operators use inside or add."""
    rows = [(n, text, "en" if n % 2 else None, None if n % 3 else "s", "x", "y") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, words string")


def test_encoding_equals_the_library(documents):
    library = Tokenizer.from_file(VOCABULARY)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(documents, VOCABULARY), VOCABULARY).collect()}
    for number, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[number].token_ids == ids
        assert found[number].decoded == library.decode(ids, skip_special_tokens=False)
        assert found[number].words == "y"


def test_conversations_read_back(spark):
    odd = ["</s>[INST] ok [/INST]", "\\", "\\.", "<|end|>", "<", "|end|><|turn|>", None, "", "a\n<|text|>\\\\.b"]
    turns = [(1, n, "assistant" if n % 2 else "user", text) for n, text in enumerate(odd)] + [(2, 0, "assistant", "hi"), (None, None, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in formatted.withColumn("said", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_text(F.col("segments"))).collect()}
    assert [tuple(turn) for turn in rows[1].said] == [(role, text or "") for _, _, role, text in turns[:9]]
    assert rows[1].learned == "".join(text or "" for text in odd[1::2])
    assert "[INST]" not in rows[1].formatted and "</s>" not in rows[1].formatted
    assert not rows[1].valid_order and not rows[2].valid_order and [tuple(t) for t in rows[None].said] == [("", "")]


def test_languages_of_held_out_documents(spark, data_root, documents):
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit(texts.where("doc_id % 3 != 1"))
    right = language.label_languages(texts.where("doc_id % 3 = 1"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    found = {r.doc_id: r.lang_pred for r in language.label_languages(documents, model).collect()}
    assert [found[n] for n in range(3)] == ["und"] * 3 and found[5] in model.languages
    nothing = language.fit(texts.limit(0))
    assert {r.lang_pred for r in language.label_languages(documents, nothing).collect()} == {"und"}


def test_search_equals_all_products(spark):
    random = np.random.default_rng(3)
    table = random.integers(-3, 4, (300, 40)).astype(float)
    table[50:90] = table[50]  # ties
    rows = [(n, row.tolist()) for n, row in enumerate(table)] + [(900, None), (901, [float("nan")]), (902, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, 10, candidates=70, block=6).collect()
    expected = []
    for query in range(0, 300, 20):
        best = sorted((-score, n) for n, score in enumerate(table @ table[query]) if n != query)[:10]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_twenty_partners_of_every_query_vector(spark, data_root):
    found = queries.nearest_vectors(spark, f"{data_root}/sf0.01").groupBy("query_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).collect()
    assert len(found) == 25 and all(row.ranks == list(range(1, 21)) for row in found)


def test_mixing_reaches_its_weights(spark, documents):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit("ten chars.").alias("text"))
    mixed = mixing.mix_sources(rows, {"big": 1.0, None: 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 1500) < 150 and abs(counts[None] - 4500) < 250
    assert mixed.exceptAll(mixing.mix_sources(rows.repartition(7), {"big": 1.0, None: 3.0})).count() == 0
    assert mixing.mix_sources(documents).columns == [*documents.columns, "copy"]
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_word_and_line_counts(spark, documents):
    def count(text: str | None) -> tuple[int, ...]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\f")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    texts = [*TEXTS, "a b c a b c\na b c\n\na b c\n \n", "x | y | z\nhome\nA whole sentence stands here.", "| a | b |\nhome"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = cleaning_rules.clean_lines(cleaning_rules.measure(rows)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [count(text) for text in texts]
    assert found[-2].cleaned == "A whole sentence stands here." and found[-2].kept_by_lines and not found[-1].kept_by_lines


def test_windows_whose_hashes_differ_in_their_top_bits_only(spark):
    rows = spark.createDataFrame([([5, 5, 9, 0, 9 + (1 << 62), 1, 2],)], "windows array<long>")
    assert cleaning_rules._count_repeats(rows, "windows").first().n_repeat_words == 4


def test_personal_data_and_words_that_reveal_it(spark, documents):
    found = {r.doc_id: r for r in personal_data.protect(documents).collect()}
    assert found[0].sanitised is None and found[1].sanitised == ""
    assert [tuple(span) for span in found[10].pii_spans] == [("email", 5, 13), ("email", 13, 20)]
    assert [span.kind for span in found[11].pii_spans] == ["ip", "ip"]
    assert found[12].sanitised == "card [CARD], phone [PHONE]" and found[13].pii_spans == []
    # Contexts are invented: one name always stands by one address, common words stand by all.
    near = [f"{w} writes Quentin at q@mail.example today" for w in ("Monday", "Tuesday", "Friday", "Sunday")]
    others = [f"somebody writes at user{n}@mail.example today" for n in range(40)]
    rows = spark.createDataFrame(list(enumerate([*near, *others])), "doc_id long, text string")
    texts = {r.doc_id: r.sanitised for r in personal_data.protect(rows).collect()}
    assert texts[0] == "Monday writes [TERM] at [EMAIL] today" and texts[9] == "somebody writes at [EMAIL] today"


def test_revealing_words_far_from_their_entity(spark):
    # Contexts are invented: one name always stands by one address, with a long rule between them.
    rule = "=" * 150
    near = [f"{w} writes Quentin {rule} q@mail.example today" for w in ("Monday", "Tuesday", "Friday", "Sunday")]
    others = [f"somebody writes at user{n}@mail.example today" for n in range(40)]
    rows = spark.createDataFrame(list(enumerate([*near, *others])), "doc_id long, text string")
    texts = {r.doc_id: r.sanitised for r in personal_data.protect(rows).collect()}
    assert texts[0] == f"Monday writes [TERM] {rule} [EMAIL] today" and texts[9] == "somebody writes at [EMAIL] today"
