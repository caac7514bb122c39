"""Runs of repeating words against a plain reading of their definition, over made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from reelstat.llm.periodic_runs import collapse_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_runs(words: list[str], least_words: int, least_rounds: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_rounds * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    chance = random.Random(7)
    texts = [None, "", " \n\t", "na", "na " * 6, "na\x0bna\nna na  na na", "Na na " * 9, "a b " * 3000 + "c", " x " * 8, "same", "same"]
    for _ in range(300):
        words = [chance.choice("abcd") for _ in range(chance.randrange(30))]
        cycle = [chance.choice("ab") for _ in range(chance.randint(1, 5))]
        texts.append(" ".join(words[:9] + cycle * chance.randrange(9) + cycle[:1] + words[9:]))
    return texts


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_their_definition(spark, least):
    texts = made_up_texts()
    rows = [(n if n else None, text, "clash", 5) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = collapse_runs(documents, *least)
    assert sorted(found.columns) == ["collapsed_text", "doc_id", "runs", "start", "text"]
    for row in found.collect():
        words = WORD.findall(texts[row.doc_id or 0] or "")
        expected = plain_runs(words, *least)
        assert [tuple(run) for run in row.runs] == expected
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(word for at, word in enumerate(words) if at not in dropped)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
