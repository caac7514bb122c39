"""Words of a batch of texts, themselves or as 64-bit hashes.  A word is a run of bytes other than ASCII white space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

FACTOR = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2^64."""
    up, down = (np.full(1 << bits, value, np.uint64) for value in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all the others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin in that list (one entry more than texts)."""
    letter = np.zeros(len(data) + 1, bool)
    letter[:-1] = ~BLANK[data]
    begins = letter[:-1].copy()
    begins[1:] &= ~letter[:-2]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    stops = ~letter[1:]
    stops[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return starts, np.flatnonzero(stops & letter[:-1]) + 1, np.searchsorted(starts, offsets)


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words as strings, and where each text's words begin in that list."""
    starts, ends, first = find_words(data, offsets)
    places = np.append(0, np.cumsum(ends - starts))
    buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[~BLANK[data]])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), first


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin in that list; ``lower`` folds A-Z first."""
    starts, ends, first = find_words(data, offsets)
    up, down = powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((BYTE_VALUES[LOWER] if lower else BYTE_VALUES)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by their first word; windows may run over texts' ends."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total = total * np.uint64(FACTOR) + words[place : place + count]
    return mixed(total)
