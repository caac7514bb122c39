"""Language labels from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its subwords (runs of three and four
bytes inside a word, word edges included) and a linear softmax layer turns that
mean into probabilities.  Both are trained together by stochastic gradient
descent.  As the layer is linear, embeddings and layer are multiplied once
after training, and a text's logits are the mean of its subwords' rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType

from reelstat.llm.batches import add_columns
from reelstat.llm.text_bytes import text_bytes

UNDETERMINED = "und"
BITS = 14
DIMENSIONS = 16
#: Labelled documents of each language that a model is fitted on, at most.
TRAINING_ROWS = 1_500
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters only separate words.
PLAIN = np.array([byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint32)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: the buckets of lower-cased texts' subwords, and where each text's begin in that list."""
    letters = PLAIN[data]
    letters[offsets[1:-1][offsets[1:-1] < len(letters)]] = 32  # no subword runs from one text into the next
    for width in (3, 4):
        count = max(0, len(letters) - width + 1)
        code = np.full(count, width, np.uint32)
        inside = np.ones(count, bool)
        for place in range(width):
            code = code * np.uint32(0x01000193) ^ letters[place : place + count]
            if 0 < place < width - 1:
                inside &= letters[place : place + count] != 32
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        places = np.flatnonzero(inside)
        yield (code >> np.uint32(32 - BITS))[places].astype(np.int64), np.searchsorted(places, offsets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Embeddings times softmax layer: a row of logits for each bucket.
    table: np.ndarray
    #: Divides the logits so that probabilities match how often the model is right.
    temperature: float
    #: Below this probability a label is better not trusted.
    least: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = 0.0, 0
        for bucket, first in subwords(data, offsets):
            sums = np.zeros((len(self.languages), len(bucket) + 1))
            for language, column in enumerate(self.table.T):
                np.cumsum(column[bucket], out=sums[language, 1:])
            total = total + (sums[:, first[1:]] - sums[:, first[:-1]]).T
            count = count + np.diff(first)
        return total / np.maximum(count, 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, languages: list[str], precision: float = 0.99, epochs: int = 3, seed: int = 0) -> LanguageModel:
    """Fit on (buckets, counts) examples; every fifth one calibrates the probabilities and the rejection."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    layer = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    order = random.permutation(len(examples))
    held, learned = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    for epoch in range(epochs):
        for at in random.permutation(learned):
            buckets, counts = examples[at]
            if len(buckets):
                shares = (counts / counts.sum())[:, None]
                mean = (embeddings[buckets] * shares).sum(0)
                error = -softmax(mean @ layer)
                error[answers[at]] += 1
                rate = 0.5 * (1 - epoch / epochs)
                step = layer @ error
                layer += rate * np.outer(mean, error)
                embeddings[buckets] += rate * len(buckets) ** 0.5 * shares * step
    table = embeddings @ layer
    logits = np.array([(table[b] * c[:, None]).sum(0) / max(1, c.sum()) for b, c in (examples[at] for at in held)]).reshape(-1, len(languages))
    truth = answers[held]
    doubts = {t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in (0.1, 0.2, 0.5, 1.0, 2.0, 5.0)}
    temperature = min(doubts, key=doubts.get)
    chances = softmax(logits / temperature)
    sure, right = chances.max(1), chances.argmax(1) == truth
    falling = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(held) + 1))
    return LanguageModel(languages, table, temperature, float(sure[falling[good[-1]]]) if len(good) else 1.0)


def fit(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on documents that have a language, at most about ``rows`` random ones of each."""
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    totals = {row[0]: row[1] for row in known.groupBy(language).count().collect()}
    if not totals:
        return LanguageModel([], np.zeros((1 << BITS, 0)), 1.0, 1.0)
    share = F.create_map(*[F.lit(x) for name, total in totals.items() for x in (name, min(1.0, rows / total) * 1_000_000)])
    sample = known.where(F.pmod(F.xxhash64(key, F.lit(29)), F.lit(1_000_000)) < share[F.col(language)]).select(
        F.col(key).alias("__key"), F.col(language).alias("__language"), F.col(text).alias("__text")
    )
    counted = add_columns(sample, "__text", {"__buckets": ArrayType(IntegerType()), "__counts": ArrayType(IntegerType())}, lambda: _histograms)
    found = counted.select("__key", "__language", "__buckets", "__counts").toArrow().sort_by("__key").to_pydict()
    languages = sorted(totals)
    examples = [(np.array(b, np.int64), np.array(c, float)) for b, c in zip(found["__buckets"], found["__counts"])]
    return train(examples, np.array([languages.index(name) for name in found["__language"]], np.int64), languages)


def _histograms(texts: pa.Array) -> list[pa.Array]:
    buckets, counts = [], []
    for data, offsets in text_bytes(pc.utf8_lower(texts)):
        found = list(subwords(data, offsets))
        for text in range(len(offsets) - 1):
            own = np.concatenate([bucket[first[text] : first[text + 1]] for bucket, first in found])
            found_here = np.unique(own, return_counts=True)
            buckets.append(found_here[0])
            counts.append(found_here[1])
    return [pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]


def label_languages(documents: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "lang_") -> DataFrame:
    """``documents`` with the likeliest language of each whole text, its probability, and whether to trust it.

    The columns are ``<prefix>pred``, ``<prefix>score`` and ``<prefix>accepted``.
    A text that is null or has no letter gets ``und`` and the score 0, as does
    every text when the model has seen no language.
    """
    names = pa.array([*model.languages, UNDETERMINED])

    def compute(texts: pa.Array) -> list[pa.Array]:
        blank = np.array([not value or not LETTER.search(value) for value in texts.to_pylist()], bool)
        if not model.languages:
            blank[:] = True
        rows = [model.logits(*run) for run in text_bytes(pc.utf8_lower(texts))] if model.languages else [np.zeros((len(texts), 1))]
        chances = softmax(np.concatenate(rows) / model.temperature)
        best = np.where(blank, len(model.languages), chances.argmax(1))
        sure = np.where(blank, 0.0, chances.max(1))
        return [names.take(pa.array(best)), pa.array(sure), pa.array(~blank & (sure >= model.least))]

    kinds = {f"{prefix}pred": StringType(), f"{prefix}score": DoubleType(), f"{prefix}accepted": BooleanType()}
    return add_columns(documents, text, kinds, lambda: compute)
