"""Remove passages that an earlier document has word for word.

A window is a run of consecutive words of fixed length.  Each window has a
signature, the least hash among the shorter runs inside it, which depends on
its words alone.  Neighbouring windows mostly share theirs and form a stretch,
and equal windows can only meet among stretches of one signature.  Stretches
that are equal word for word need no further look: all but the first are
repeated.  Different stretches of a signature are reference shards: a suffix
automaton over them knows the earliest document of each run of words, and
every stretch is streamed through it for its matching statistics.

Automata go where the documents are that can match, by signature; sending them
all to every task would grow with the square of the corpus.  Where very many
different stretches share a signature, they are cut again by longer runs, and
only windows of pieces that still differ are compared, by hash.

Of equal stretches in one document only the first is compared.  What is found
there holds for every equal window of the document, so those are looked up in
its text before words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from reelstat.llm.batches import add_columns
from reelstat.llm.text_bytes import text_bytes
from reelstat.llm.words import mixed, powers, window_hashes, word_hashes
from reelstat.session import checkpoint_location

WINDOW = 50
#: Words of the runs whose least hash is a window's signature.
RUN = 16
#: Words of the runs that cut stretches again where very many share a signature.
LONG_RUN = 40
#: Different stretches of one signature that a suffix automaton takes in.
SHARD_STRETCHES = 200
#: Documents whose ids or spans are sent to every task, at most; beyond it they are joined by shuffle.
BROADCAST_ROWS = 300_000


def signatures(words: np.ndarray, window: int, run: int) -> np.ndarray:
    """The least hash of a run in each window, by the window's first word."""
    least = window_hashes(words, run)
    covered, target = 1, window - run + 1
    while covered < target:
        step = min(covered, target - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return least


def find_stretches(texts: pa.Array, window: int, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, signature, content, first word, number of windows) of every stretch.

    ``content`` is a hash of the stretch's words.
    """
    number = 0
    for data, offsets in text_bytes(texts):
        words, first = word_hashes(data, offsets)
        signature = signatures(words, window, run)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(signature)]
        place = np.arange(len(signature))
        inside = place + window <= first[1:][owner]
        new = np.ones(len(signature), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new & inside)
        stops = np.append(np.flatnonzero(~inside | new), len(signature))
        counts = stops[np.searchsorted(stops, starts, "right")] - starts
        content = _content(words, starts, counts + window - 1)
        yield number + owner[starts], signature[starts].view(np.int64), content.view(np.int64), starts - first[owner[starts]], counts
        number += len(first) - 1


def _content(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of the ``lengths`` words from each of ``starts`` on, from sums over all words before a place."""
    up, down = powers(max(20, len(words).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))
    return mixed((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))


class SuffixAutomaton:
    """All runs of words of several sequences, each with the least owner among the sequences that have it."""

    def __init__(self, sequences: list[list[int]], owners: list[int]) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [min(owners)]
        for sequence, owner in zip(sequences, owners):
            state = 0
            for word in sequence:
                state = self._extend(state, word)
                self.owner[state] = min(self.owner[state], owner)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            if self.owner[state] < self.owner[link]:
                self.owner[link] = self.owner[state]

    def _new(self, length: int, steps: dict[int, int], link: int, owner: float) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state reached from ``state`` that holds no longer runs than those that ``state`` can make."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target], self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        target = self.steps[state].get(word)
        if target is not None:
            return self._split(state, word, target)
        new = self._new(self.length[state] + 1, {}, 0, float("inf"))
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.steps[state][word])
        return new

    def repeated(self, sequence: list[int], owner: int, window: int) -> list[int]:
        """Where windows of ``sequence`` begin that a sequence of a lesser owner has, too."""
        found, state, matched = [], 0, 0
        for at, word in enumerate(sequence):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            # Only the last ``window`` words count: go to the state of that shorter run.
            while matched >= window and self.length[self.link[state]] >= window:
                state = self.link[state]
            matched = min(matched, window)
            if matched == window and self.owner[state] < owner:
                found.append(at - window + 1)
        return found


def _fetch(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (id, signature, start, length) with the hashes of the words there, ``words``."""
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("signature", "start", "length")).alias("parts"))
    ids = wanted.select("id").distinct()
    if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        documents = documents.join(F.broadcast(ids), "id", "left_semi")
    joined = documents.join(lists, "id").select("id", F.struct("text", "parts").alias("both"))
    part = StructType([StructField("signature", LongType()), StructField("start", IntegerType()), StructField("words", ArrayType(LongType()))])

    def compute(both: pa.StructArray) -> list[pa.Array]:
        found, lists = [], iter(both.field("parts").to_pylist())
        for data, offsets in text_bytes(both.field("text")):
            words, first = word_hashes(data, offsets)
            words = words.view(np.int64)
            for start in first[:-1].tolist():
                found.append([{**one, "words": words[start + one["start"] :][: one.pop("length")]} for one in next(lists)])
        return [pa.array(found, pa.list_(pa.struct([("signature", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.int64()))])))]

    return add_columns(joined, "both", {"parts": ArrayType(part)}, lambda: compute).select("id", F.inline("parts"))


def _compare(every: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame]:
    """Stretches that a document with a lesser id has, too, and the different ones of each signature.

    Of equal stretches the latter hold only the first, with the columns
    ``carried`` and how many different ones, ``contents``, its signature has.
    """
    contents = every.groupBy("signature", "content").agg(F.min(F.struct("id", "start", "count", *carried)).alias("first"), F.max("id").alias("last"))
    shared = contents.groupBy("signature").agg(F.count("*").alias("contents"), F.min("first.id").alias("low"), F.max("last").alias("high")).where("low < high")
    known = contents.join(shared.select("signature", "contents"), "signature").checkpoint()
    copied = known.where(F.col("first.id") < F.col("last")).select("signature", "content", F.col("first.id").alias("first_id"))
    copies = every.join(copied, ["signature", "content"]).where("id > first_id").select("id", "start", "count")
    return copies, known.where("contents > 1").select("signature", "contents", "first.*")


def repeated_windows(documents: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """(id, start, count) of windows of ``documents`` (id, text) that a document with a lesser id has, too.

    Of equal windows in one document at least one is among them.
    """
    stretches = StructType([StructField("id", LongType()), *(StructField(n, LongType()) for n in ("signature", "content")), *(StructField(n, IntegerType()) for n in ("start", "count"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for number, signature, content, start, count in find_stretches(batch.column(1), window, run):
                columns = [ids[number], signature, content, start.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=stretches.names)

    every = documents.select("id", "text").mapInArrow(cut, stretches)
    copies, different = _compare(every)
    length = (F.col("count") + window - 1).alias("length")
    few = _fetch(documents, different.where(F.col("contents") <= SHARD_STRETCHES).select("id", "signature", "start", length))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, shard in rows.groupby("signature"):
            sequences, owners = [words.tolist() for words in shard["words"]], shard["id"].tolist()
            automaton = SuffixAutomaton(sequences, owners)
            for sequence, owner, start in zip(sequences, owners, shard["start"].tolist()):
                found += [(owner, start + at, 1) for at in automaton.repeated(sequence, owner, window)]
        return pd.DataFrame(found, columns=["id", "start", "count"]).astype({"id": "int64", "start": "int32", "count": "int32"})

    # Many signatures to a group, as each has few stretches.
    slots = max(1, different.count() // 5000)
    matched = few.groupBy(F.pmod(F.xxhash64("signature"), F.lit(slots))).applyInPandas(match, "id long, start int, count int")

    def recut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, start, words in zip(*(batch.column(name).to_pylist() for name in ("id", "start", "words"))):
                words = np.array(words, np.int64).view(np.uint64)
                signature = signatures(words, window, max(run, min(LONG_RUN, window)))
                starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
                counts = np.diff(np.append(starts, len(signature)))
                content = _content(words, starts, counts + window - 1)
                hashes = np.split(window_hashes(words, window).view(np.int64), starts[1:])
                columns = [np.full(len(starts), owner), signature[starts].view(np.int64), content.view(np.int64), (start + starts).astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(hashes, pa.list_(pa.int64()))], names=pieces.names)

    pieces = StructType([*stretches.fields, StructField("hashes", ArrayType(LongType()))])
    many = _fetch(documents, different.where(F.col("contents") > SHARD_STRETCHES).select("id", "signature", "start", length))
    more_copies, still_different = _compare(many.mapInArrow(recut, pieces).checkpoint(), "hashes")
    windows = still_different.select("id", "start", F.posexplode("hashes").alias("place", "hash")).select("id", (F.col("start") + F.col("place")).alias("start"), "hash")
    earliest = windows.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    alike = windows.join(earliest, "hash").where("id > low").select("id", "start", F.lit(1).alias("count"))
    return copies.union(matched).union(more_copies).union(alike)


def _equal_windows(data: bytes, spans: list[dict[str, int]], window: int) -> np.ndarray:
    """Where windows of a text begin that equal one of the windows in ``spans``, those included."""
    words, _ = word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    starts = np.arange(len(words) - window + 1)
    hashes = _content(words, starts, np.full(len(starts), window))
    found = np.zeros(len(starts), bool)
    for span in spans:
        found[span["start"] : span["start"] + span["count"]] = True
    return np.flatnonzero(found | np.isin(hashes, hashes[found]))


def remove_repeated(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the words covered by a window that also starts in a document with a lesser ``key``.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by
    one space; columns of these names are replaced.  Windows are judged on the
    input, not on what is left.  ``key`` must be a whole number, unique and not
    null.  A null text has no words; a text shorter than a window keeps all.
    """
    checkpoint_location(documents.sparkSession)
    found = repeated_windows(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), window)
    spans = found.groupBy(F.col("id").alias("__id")).agg(F.collect_set(F.struct("start", "count")).alias("__spans")).checkpoint()
    if (spans.agg(F.sum(F.size("__spans"))).first()[0] or 0) <= BROADCAST_ROWS:
        spans = F.broadcast(spans)
    joined = documents.join(spans, F.col(key) == F.col("__id"), "left").withColumn("__both", F.struct(F.col(text).alias("text"), F.col("__spans").alias("spans")))

    def compute(both: pa.StructArray) -> list[pa.Array]:
        total, removed, kept = [], [], []
        for value, spans in zip(both.field("text").to_pylist(), both.field("spans").to_pylist()):
            data = (value or "").encode()
            words = data.split()
            total.append(len(words))
            if spans:
                starts = _equal_windows(data, spans, window)
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                change[starts + window] -= 1
                words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    kinds = {"n_words": LongType(), "n_removed": LongType(), "kept_text": StringType()}
    return add_columns(joined, "__both", kinds, lambda: compute).drop("__both", "__id", "__spans")
