"""Removal of repeated passages against a plain reading of the rule."""

from __future__ import annotations

import random
import re

import pytest

from reelstat.llm import repeated_passages


def by_reading(texts: dict[int, str | None], window: int = 50) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple] = set()
    result = {}
    for key in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        windows = list(zip(*[words[start:] for start in range(window)]))
        covered = {at + place for at, own in enumerate(windows) if own in seen for place in range(window)}
        seen.update(windows)
        result[key] = (len(words), len(covered), " ".join(word for at, word in enumerate(words) if at not in covered))
    return result


def found(df) -> dict[int, tuple[int, int, str]]:
    return {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in repeated_passages.remove_repeated(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_reading(spark, data_root, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert found(documents) == by_reading({row.doc_id: row.text for row in documents.collect()})


@pytest.mark.parametrize("stretches", [0, 200])
def test_overlapping_passages(spark, monkeypatch, stretches):
    """Made-up texts cut from one sequence at random places, through automata and through window hashes."""
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)
    pick = random.Random(stretches)
    source = [f"w{pick.randrange(300)}" for _ in range(2000)]
    texts: dict[int, str | None] = {500: None, 501: "", 502: " \n ", 503: "a " * 300, 504: "a " * 60, 505: "a " * 50, 506: "a " * 49}
    for key in range(150):
        parts = []
        for _ in range(pick.randrange(1, 4)):
            start = pick.randrange(1900)
            parts += source[start : start + pick.randrange(30, 120)] + [f"own{key}"] * pick.randrange(2)
        texts[key] = pick.choice([" ", "\n", "\t "]).join(parts)
    documents = spark.createDataFrame([(k, "id", v, "x") for k, v in texts.items()], "doc_id long, id string, text string, n_words string")
    assert found(documents) == by_reading(texts)


@pytest.mark.parametrize("stretches", [0, 200])
def test_passage_several_times_in_a_later_document(spark, monkeypatch, stretches):
    """Made-up texts: the later document repeats a block that holds the earlier one's passage."""
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)
    passage, before, after, other = ([f"{name}{n}" for n in range(60)] for name in ("p", "b", "a", "o"))
    texts = {3: " ".join(other + passage + other[::-1]), 5: " ".join((before + passage + after) * 3)}
    expected = by_reading(texts)
    assert expected[5][1] == 180
    assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}
