"""Every stage of the corpus pipeline over made-up odd documents, and over none."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, content string, copy int, label int"
LONG = "one two three four five six seven eight nine ten " * 4
# Invented address.
TEXTS = {1: LONG, 2: LONG, 3: None, 4: "", 5: "write to ann@mail.example now", 6: "x" * 50_000, None: LONG}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(key, text, None, None if key == 5 else "web", None, "clash", "clash", 7, None) for key, text in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0]], COLUMNS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage(spark, data_root, documents, name, stage):
    tables = os.path.join(data_root, "sf0.01")
    assert stage(spark, documents.limit(0), tables).collect() == []
    result = stage(spark, documents, tables)
    rows = result.collect()
    if name != "byte-pair encoding":
        assert result.columns == documents.columns
        assert all(row.id == row.content == "clash" and row.copy == 7 for row in rows)
    texts = [(row.doc_id, row.text) for row in rows] if "text" in result.columns else None
    if name == "n-gram Jaccard join":
        assert sorted(texts, key=str) == sorted([*((key, text) for key, text in TEXTS.items() if key != 2), (1, LONG)], key=str)
    elif name == "personal data":
        assert dict(texts) == TEXTS | {5: "write to [EMAIL] now"} and len(texts) == 8
    elif name == "byte-pair encoding":
        assert len(rows) == 8 and all((row.token_ids == []) == (not TEXTS[row.doc_id]) for row in rows)
    else:
        assert set(texts) <= set(TEXTS.items())
