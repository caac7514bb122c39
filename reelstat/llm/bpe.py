"""Byte-pair encoding of text columns with a published vocabulary, and decoding.

The vocabulary is a ``tokenizers`` JSON file whose model is a BPE with an
end-of-word suffix over lower-cased words.  A word's adjacent pairs are the
leaves of a segment tree that keeps the least (rank, position) of each range,
so its root is always the next merge: the leftmost pair of the lowest rank.  A
merge changes three leaves, each updated in logarithmic time.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from reelstat.llm.batches import add_columns

#: Words whose ids a task remembers at once; beyond that it starts afresh.
REMEMBERED_WORDS = 250_000
#: Leaves of the trees that are merged together.
TREE_CELLS = 1 << 16
#: Texts encoded together.
TEXTS_AT_ONCE = 200


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class Vocabulary:
    """Encodes texts; remembers the ids of what stood between spaces in earlier ones."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        both = ids | self.special
        #: The token of each id.
        self.tokens = [""] * (max(both.values()) + 1)
        for token, number in both.items():
            self.tokens[number] = token
        suffix = model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[character] for character in byte_characters()], np.int64)
        self.last = np.array([ids[character + suffix] for character in byte_characters()], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        codes = np.array([ids[left] * len(self.tokens) + ids[right] for left, right in pairs])
        #: Mergeable pairs as sorted numbers, the rank of each, and the id that the merge of each rank makes.
        self.ranks = np.argsort(codes)
        self.codes = codes[self.ranks]
        self.results = np.array([ids[left + right] for left, right in pairs])
        self.known: dict[str | tuple[str], bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of merges where it can't be merged."""
        codes = left * len(self.tokens) + right
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where((self.codes[found] == codes) & (right >= 0) & (left >= 0), self.ranks[found], len(self.codes))

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of words of 2 to ``width`` + 1 bytes; their trees, of ``width`` leaves each, advance together."""
        symbols = np.full((len(words), width + 2), -1)
        for row, word in enumerate(words):
            symbols[row, : len(word)] = self.inner[np.frombuffer(word, np.uint8)]
            symbols[row, len(word) - 1] = self.last[word[-1]]
        # The leaf of the pair that starts at a place holds its rank, then that place: the least comes first.
        none = len(self.codes) * width
        tree = np.full((len(words), 2 * width), none)
        tree[:, width:] = self.rank(symbols[:, :width], symbols[:, 1 : width + 1]) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        after = np.tile(np.arange(1, width + 3), (len(words), 1))
        before = np.tile(np.arange(-1, width + 1), (len(words), 1))
        while len(rows := np.flatnonzero(tree[:, 1] < none)):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right = after[rows, gone]
            left = before[rows, at]
            made = self.results[rank]
            symbols[rows, at] = made
            symbols[rows, gone] = -1
            after[rows, at] = right
            before[rows, np.minimum(right, width + 1)] = at
            next_rank = self.rank(made, symbols[rows, np.minimum(right, width + 1)])
            last_rank = np.where(left >= 0, self.rank(symbols[rows, left], made), len(self.codes))
            # Three leaves change; where one is outside the tree, the changed pair's own leaf is set again.
            own = next_rank * width + at
            places = np.concatenate([np.where(gone < width, gone, at), np.where(left >= 0, left, at), at])
            values = np.concatenate([np.where(gone < width, none, own), np.where(left >= 0, last_rank * width + left, own), own])
            all_rows, nodes = np.tile(rows, 3), places + width
            tree[all_rows, nodes] = values
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[all_rows, nodes] = np.minimum(tree[all_rows, 2 * nodes], tree[all_rows, 2 * nodes + 1])
        kept = symbols >= 0
        ends = np.cumsum(kept.sum(1)) * 4
        packed = symbols[kept].astype(np.int32).tobytes()
        return [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << max(0, len(word.encode()) - 2).bit_length(), []).append(word)
        for width, same in by_width.items():
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(same), step):
                part = same[start : start + step]
                self.known.update(zip(part, self.merge([word.encode() for word in part], width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = []
        for text in texts:
            for piece in self.split_special.split(text or "") if self.split_special else [text or ""]:
                if piece not in self.special:
                    # A capital sigma becomes the ordinary small one wherever it stands in its word.
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                    split.append(piece.replace("\n", " ").split(" "))
                else:
                    split.append([(piece,)])
            split.append(None)
        known = self.known
        known.update({(token,): np.int32(number).tobytes() for token, number in self.special.items()})
        unseen = {chunk for chunks in split if chunks for chunk in chunks if chunk not in known}
        parts = {chunk: self.words.findall(chunk) for chunk in unseen}
        self.learn({word for words in parts.values() for word in words if word not in known})
        known.update({chunk: b"".join([known[word] for word in words]) for chunk, words in parts.items()})
        packed, current = [], []
        for chunks in split:
            if chunks is None:
                packed.append(b"".join(current))
                current = []
            else:
                current.extend(map(known.__getitem__, chunks))
        return packed


def read_definition(df: DataFrame, path: str):
    """The vocabulary file's content, shipped once to every executor; only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text in the column ``ids``.

    No start or end tokens are added and nothing is cut or padded.  A null or
    empty text, or one of white space only, gives an empty list.  A column that
    is already called ``ids`` is replaced.
    """
    definition = read_definition(df, vocabulary_path)

    def make():
        vocabulary = Vocabulary(definition.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            packed = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                packed += vocabulary.encode(texts.slice(start, TEXTS_AT_ONCE).to_pylist())
            offsets = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            return [pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))]

        return compute

    return add_columns(df, text, {ids: ArrayType(IntegerType())}, make)


def decode(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the tokens of each list of ids, special ones included, joined by a space.

    These vocabularies mark word ends in the tokens themselves and name no
    further decoder.  A null or empty list gives an empty text; an id that the
    vocabulary lacks is left out.
    """
    definition = read_definition(df, vocabulary_path)

    def make():
        tokens = dict(enumerate(Vocabulary(definition.value).tokens))

        def compute(lists: pa.Array) -> list[pa.Array]:
            texts = []
            for numbers in lists:
                found = map(tokens.get, numbers.values.to_numpy(zero_copy_only=False).tolist()) if numbers.is_valid else ()
                texts.append(" ".join([token for token in found if token]))
            return [pa.array(texts, pa.string())]

        return compute

    return add_columns(df, ids, {text: StringType()}, make)
