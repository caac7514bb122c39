"""Similarity joins against all pairs, on the sample documents and on made-up edge cases."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from reelstat.llm import links, near_duplicates
from reelstat.session import WorkTables


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*[words[start:] for start in range(5)]))


def by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {key: shingles(text) for key, text in texts.items()}
    root = {key: key for key in texts}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(texts)
    holders: dict[tuple, list[int]] = {}
    for key in keys:
        for other in sorted({other for shingle in sets[key] for other in holders.get(shingle, ())}):
            both = len(sets[key] & sets[other])
            if 100 * both >= 80 * (len(sets[key]) + len(sets[other]) - both):
                low, high = sorted((find(key), find(other)))
                root[high] = low
        for shingle in sets[key]:
            holders.setdefault(shingle, []).append(key)
    return {key: (len(sets[key]), find(key)) for key in keys}


def found(df) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.components(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, data_root, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert found(documents) == by_brute_force({row.doc_id: row.text for row in documents.collect()})


def test_chains_of_edits_and_odd_texts(spark):
    """Each link of a chain is close to the next while its ends are far apart; the texts are made up."""
    words = [f"w{n}" for n in range(400)]
    chain = {n: " ".join([f"x{k}" for k in range(8 * n)] + words[8 * n :]) for n in range(30)}
    odd = {100: None, 101: "", 102: " \n", 103: "One two", 104: "one TWO", 105: "one", 106: "a " * 3000, 107: "a " * 7, 108: " ", 109: "  b"}
    texts = chain | odd
    documents = spark.createDataFrame([(k, "id", v, k) for k, v in texts.items()], "doc_id long, id string, text string, n long")
    result = found(documents)
    assert result == by_brute_force(texts)
    assert result[29][1] == 0 and result[104] == (1, 103) and result[100] == (0, 100)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}


def test_levels_tell_how_common_shingles_are(spark):
    """One text stands alone, one is in two documents and one in sixty-four, over several tasks."""
    texts = ["a text that stands alone", "this one stands here twice", "and this one stands everywhere", None, ""]
    rows = [(texts[0],), *[(texts[1],)] * 2, *[(texts[2],)] * 64, (None,), ("",)]
    table = near_duplicates.shingle_levels(spark.createDataFrame(rows, "text string").repartition(4))
    levels = []
    for shingles in near_duplicates.shingle_sets(pa.array(texts)):
        slots = shingles.view(np.uint64) >> np.uint64(64 - near_duplicates.LEVEL_BITS)
        levels.append([int(table[int(slot) >> 1]) >> 4 * (int(slot) & 1) & 15 for slot in slots])
    alone, twice, often, *without = levels
    assert alone == [0] and twice == [1] and often[0] > 1 and without == [[], []]


def test_levels_of_few_texts_take_little_room(spark):
    """They pass through the driver, so their size follows the texts."""
    rows = [(f"made up text number {n} of a few",) for n in range(200)]
    _, parts = near_duplicates.packed_levels(spark.createDataFrame(rows, "text string"))
    assert 0 < sum(map(len, parts.values())) < 100_000


def test_search_over_lists():
    random = np.random.default_rng(1)
    sets = [np.unique(random.integers(0, 60, size)) for size in random.integers(1, 60, 200)]
    for query in sets[:20]:
        needed = np.array([max(1, (len(one) + len(query)) * 80 // 180) for one in sets])
        expected = [n for n, one in enumerate(sets) if len(np.intersect1d(one, query)) >= needed[n]]
        assert sorted(near_duplicates.occurring(query, sets, needed)) == expected


def test_components_of_links(spark):
    """A long chain, a ring and a star."""
    pairs = [(n, n + 1) for n in range(50)] + [(100, 103), (103, 101), (101, 100)] + [(200, n) for n in range(150, 170)]
    with WorkTables(spark, "links") as tables:
        result = {row.node: row.root for row in links.connected(spark.createDataFrame(pairs, "a long, b long"), tables).collect()}
    assert result == {n: 0 for n in range(1, 51)} | {101: 100, 103: 100} | {n: 150 for n in [*range(151, 170), 200]}
