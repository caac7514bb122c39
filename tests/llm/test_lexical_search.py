"""Ranked search against a plain reading of its scores, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from reelstat.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(documents, items, k):
    found = [(number, Counter(terms(text))) for number, text in documents]
    total, length = sum(bool(own) for _, own in found), sum(own.total() for _, own in found)
    held = Counter(term for _, own in found for term in own)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for number, own in found:
            size = 10 + 90 * own.total() * total // max(1, length)
            parts = (math.floor(1000 * math.log((2 * total + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * size)) for term in wanted if term in own)
            if (score := sum(parts)) > 0:
                scores.append((-score, number is None, number))
        for rank, (score, _, number) in enumerate(sorted(scores, key=lambda one: (*one[:2], one[2] or 0))[:k], 1):
            yield item, rank, number, -score


@pytest.mark.parametrize("known", [lexical_search.KNOWN_TERMS, 5])
def test_equals_plain_search(spark, monkeypatch, known):
    monkeypatch.setattr(lexical_search, "KNOWN_TERMS", known)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 7)
    chance = random.Random(3)
    vocabulary = [f"{chance.choice(['w', 'W', 'é', 'É', '日'])}{n}" for n in range(150)]
    text = lambda most: chance.choice([" ", "-", "_\n"]).join(chance.choices(vocabulary, [1 / (n + 1) for n in range(150)], k=chance.randrange(most)))
    documents = [(n, text(60)) for n in range(500)] + [(None, "w1 W0 w3"), (501, None), (502, ""), (503, "?!"), (504, "w0 " * 5000), (505, "same w2"), (505, "same w2")]
    documents += [(n, "copies of é7 w9 W9 日3") for n in range(600, 640)]
    items = [(n, text(30)) for n in range(30)] + [(40, "same W2 copies"), (40, "same W2 copies"), (41, None), (42, "unheard"), (None, "copies")]
    rows = spark.createDataFrame([(*row, "clash") for row in documents], "doc_id long, text string, term string").repartition(5)
    found = lexical_search.search(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(documents, items, 10), key=str)


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([(1, "a b")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert lexical_search.search(documents.limit(0), items).collect() == []
    assert lexical_search.search(documents, items.limit(0)).collect() == []
    assert [tuple(row) for row in lexical_search.search(documents, items).collect()] == list(plain_search([(1, "a b")], [(1, "a b")], 10))
