"""Find stretches of a text that go round in a short cycle of words, and keep one round of each.

All suffixes of a text are sorted, each longer common beginning than a word
being an interval of that order.  Where an interval of depth d divides, the
suffixes of its smaller part are asked whether the suffix d words further on or
back stands in the other part.  If so, d words are followed by the same d words
and then by something else: a square at the right end of a run.  Rotating it to
the left as far as words agree gives the run; squares of several periods that
make the same run are merged into one of the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelstat.llm.batches import add_columns
from reelstat.llm.text_bytes import text_bytes
from reelstat.llm.words import cut_words

#: Words of the shortest run, and how often a run must hold its period.
LEAST_WORDS = 6
LEAST_ROUNDS = 4
#: Suffixes asked at once.
ASKED_AT_ONCE = 1 << 20

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class SuffixOrder:
    """The suffixes of several texts, sorted text by text.

    ``ranks[k]`` is equal for two places of a text exactly if the 2^k words
    from there on are.  It has one entry more than there are words.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray) -> None:
        self.owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        end, total = first[1:][self.owner], len(codes)
        self.rank = np.full(total + 1, -1, np.int64)
        key = self.owner * (int(codes.max(initial=0)) + 1) + codes
        self.order = np.argsort(key, kind="stable")
        self.ranks: list[np.ndarray] = []
        slots = self._rank(np.arange(total), key[self.order])
        while len(slots):
            width = 1 << len(self.ranks)
            self.ranks.append(self.rank.astype(np.int32))
            at = self.order[slots]
            further = np.where(at + width < end[at], self.rank[np.minimum(at + width, total)] + 1, 0)
            key = self.rank[at] * (total + 1) + further
            by = np.argsort(key, kind="stable")
            self.order[slots] = at[by]
            slots = self._rank(slots, key[by])

    def _rank(self, slots: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank the suffixes at ``slots``, sorted by ``key``; the slots of those that are still equal to another."""
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        self.rank[self.order[slots]] = slots[new][np.cumsum(new) - 1]
        alone = new.copy()
        alone[:-1] &= new[1:]
        return slots[~alone]

    def agreeing(self, one: np.ndarray, other: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from two different places of a text on, or before them, are the same."""
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            shift = -length - (1 << k) if backwards else length
            same = self.ranks[k][np.maximum(one + shift, 0)] == self.ranks[k][np.maximum(other + shift, 0)]
            length += np.where(same & (one + shift >= 0) & (other + shift >= 0), 1 << k, 0)
        return length


def _parts(depths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval that each of the boundaries ``at`` divides: its first slot, and the one after its last.

    ``depths`` has how many words the suffixes on both sides of a boundary
    share.  Among equal boundaries of an interval the last one divides it first.
    """
    depth = depths[at]
    longest = int(np.diff(np.append(np.flatnonzero(depths == 0), len(depths))).max())
    least = [depths]
    while 1 << len(least) <= longest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    low, high = at.copy(), at + 1
    for k in reversed(range(len(least))):
        step, last = 1 << k, len(least[k]) - 1
        low -= np.where((low >= step) & (least[k][np.clip(low - step, 0, last)] >= depth), step, 0)
        high += np.where((high + step <= len(depths)) & (least[k][np.minimum(high, last)] > depth), step, 0)
    return low - 1, high


def _squares(suffixes: SuffixOrder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where words are followed by the same words and then by something else, and how many they are."""
    order, rank, total = suffixes.order, suffixes.rank, len(suffixes.order)
    if not suffixes.ranks:
        return
    words = suffixes.ranks[0][order]
    shared = np.flatnonzero(words[1:] == words[:-1]) + 1
    depths = np.zeros(total, np.int32)
    depths[shared] = suffixes.agreeing(order[shared - 1], order[shared])
    low, high = _parts(depths, shared)
    left = shared - low <= high - shared
    starts, sizes = np.where(left, low, shared), np.where(left, shared - low, high - shared)
    other_low, other_high = np.where(left, shared, low), np.where(left, high, shared)
    blocks = np.cumsum(sizes) // ASKED_AT_ONCE
    for block in np.split(np.arange(len(shared)), np.flatnonzero(np.diff(blocks)) + 1):
        asked = np.repeat(block, sizes[block])
        place = np.arange(len(asked)) - np.repeat(np.cumsum(sizes[block]) - sizes[block], sizes[block])
        suffix, depth = order[starts[asked] + place], depths[shared[asked]].astype(np.int64)
        for first, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            slot = rank[np.clip(partner, 0, total)]
            found = (partner >= 0) & (slot >= other_low[asked]) & (slot < other_high[asked])
            yield first[found], depth[found]


def find_runs(codes: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS) -> np.ndarray:
    """Text, start, length and period of each run, sorted; equal words have equal ``codes``, and texts begin at ``first``."""
    suffixes = SuffixOrder(codes, first)
    squares = list(_squares(suffixes))
    if not squares:
        return np.zeros((0, 4), np.int64)
    at, period = (np.concatenate(column) for column in zip(*squares))
    rotated = suffixes.agreeing(at, at + period, backwards=True)
    start, length = at - rotated, rotated + 2 * period
    long = length >= np.maximum(least_words, least_rounds * period)
    runs = np.stack([suffixes.owner[start], start - first[suffixes.owner[start]], length, period], 1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A run of period q also has the squares of 2q, 3q and so on.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    return runs[new]


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS, text: str = "text") -> DataFrame:
    """``documents`` with their ``runs`` and ``collapsed_text``, which keeps the first round of each.

    A run is a stretch of words, at least ``least_words`` and ``least_rounds``
    times its period long, that no word beside it continues.  Runs come by
    start (a word's number, from 0), then period, and may overlap.  What is
    left is joined by single spaces.  A null or blank text has no run and
    collapses to the empty text; rows stand for themselves, repeated or not.
    Columns of these names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts, found, kept = [], [], []
        for data, offsets in text_bytes(texts):
            words, first = cut_words(data, offsets)
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            runs = find_runs(codes, first, least_words, least_rounds)
            counts.append(np.bincount(runs[:, 0], minlength=len(first) - 1))
            found.append(runs[:, 1:])
            start = first[runs[:, 0]] + runs[:, 1]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + runs[:, 3], 1)
            np.add.at(change, start + runs[:, 2], -1)
            stay = np.cumsum(change) == 0
            left = np.append(0, np.cumsum(stay[:-1]))[first]
            lists = pa.LargeListArray.from_arrays(left, words.filter(pa.array(stay[:-1])))
            kept.append(pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()))
        rows = np.concatenate([*found, np.zeros((0, 3), np.int64)])
        structs = pa.StructArray.from_arrays([pa.array(column) for column in np.ascontiguousarray(rows.T)], names=RUN.names)
        ends = np.append(0, np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, structs), pa.concat_arrays([*kept, pa.array([], pa.string())])]

    return add_columns(documents, text, {"runs": ArrayType(RUN), "collapsed_text": StringType()}, lambda: compute)
