"""Find personal data, and the words that would give it away once it is masked.

E-mail and IP addresses, card and phone numbers are protected entities.  A word
reveals one if, over the whole corpus, it stands near that entity far more
often than near others: the information log2 P(entity | word) / P(entity) that
the word discloses exceeds a threshold.  Such words are removed from the
documents that mention the entity, too.

Keys, tokens and passwords follow no pattern of their own.  They are told from
words and names by how unpredictable their characters are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from reelstat.llm.batches import add_columns
from reelstat.session import checkpoint_location

#: A search may start inside a run of name characters only where the last match ended; so no run is read twice.
EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = regex.compile(r"[0-9@]")
WORD = regex.compile(r"\p{L}{3,}")
UNBROKEN = regex.compile(r"[A-Za-z0-9_]{20,}+")
DIGITS = regex.compile(r"[0-9]++")

ENTITIES = ("email", "ip", "card", "phone")
KINDS = (*ENTITIES, "secret", "term")
#: Least information per character of a secret, in bits: random hex digits have over 3, a repeated syllable has fewer.
SECRET_BITS = 3.0
#: Documents whose revealing words are sent to every task; if there are more, they are joined by shuffle.
BROADCAST_ROWS = 50_000


@dataclass(frozen=True)
class Disclosure:
    """A word reveals an entity if both conditions and the least number of distinct contexts hold."""

    reach: int = 5
    least_contexts: int = 3
    least_probability: float = 0.5
    least_bits: float = 3.0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each address and number, by kind and then by place."""
    if not HINT.search(text):
        return []
    found = []
    if "@" in text:
        found += [("email", *match.span()) for match in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *match.span()) for match in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, match[0])) <= 15]
    return found


def is_secret(token: str) -> bool:
    """Whether digits stand all over the token, at least one group per 16 characters, and its characters are hard to predict."""
    if not regex.search("[A-Za-z]", token) or 16 * len(DIGITS.findall(token)) < len(token) + 16:
        return False
    shares = [count / len(token) for count in Counter(token).values()]
    return -sum(share * log2(share) for share in shares) >= SECRET_BITS


def find_secrets(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret outside the spans ``taken``."""
    if not HINT.search(text):
        return []
    found = [match.span() for match in UNBROKEN.finditer(text) if is_secret(match[0])]
    return [("secret", start, end) for start, end in found if not any(first < end and start < last for _, first, last in taken)]


def neighbours(text: str, words: list[tuple[int, int]], start: int, end: int, reach: int) -> list[str]:
    """The lower-cased words next to a span, at most ``reach`` on each side, nearest first.

    ``words`` has start and end of every word of ``text``.  Of a word that runs
    into the span, the part outside counts if it is long enough for a word.
    """
    left, right = bisect_left(words, start, key=itemgetter(0)), bisect_right(words, end, key=itemgetter(1))
    before = [text[first : min(last, start)] for first, last in reversed(words[max(0, left - reach - 1) : left])]
    after = [text[max(first, end) : last] for first, last in words[right : right + reach + 1]]
    return [word.lower() for side in (before, after) for word in list(filter(WORD.fullmatch, side))[:reach]]


def _mentions(texts: pa.Array, reach: int) -> pa.Array:
    kind = pa.list_(pa.struct([("entity", pa.string()), ("words", pa.list_(pa.string()))]))
    rows = []
    for text in texts.to_pylist():
        text = text or ""
        found = find_entities(text)
        words = [match.span() for match in WORD.finditer(text)] if found else []
        rows.append([{"entity": text[start:end].lower(), "words": neighbours(text, words, start, end, reach)} for _, start, end in found])
    return pa.array(rows, kind)


def revealing_words(documents: DataFrame, key: str, text: str, rule: Disclosure) -> DataFrame:
    """Per document with such words: ``__key`` and the words that reveal an entity it mentions.

    Contexts that are equal word for word count once, so copies of a document
    are no evidence.  All mentions in the corpus are counted, in every document.
    """
    kind = ArrayType(StructType([StructField("entity", StringType()), StructField("words", ArrayType(StringType()))]))
    source = documents.where(F.col(text).rlike("[0-9@]")).select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    mentions = (
        add_columns(source, "__text", {"__mentions": kind}, lambda: lambda texts: [_mentions(texts, rule.reach)])
        .select("__key", F.explode("__mentions").alias("m"))
        .select("__key", "m.entity", F.array_distinct("m.words").alias("words"), F.xxhash64("m.words").alias("context"))
    )
    checkpoint_location(documents.sparkSession)
    mentions = mentions.checkpoint()
    contexts = mentions.groupBy("entity", "context").agg(F.first("words").alias("words"))
    pairs = contexts.select("entity", F.explode("words").alias("word")).groupBy("word", "entity").agg(F.count("*").alias("together"))
    words = pairs.groupBy("word").agg(F.sum("together").alias("with_word"))
    entities = contexts.groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = contexts.agg(F.count("*").alias("contexts"))
    chance = F.col("together") / F.col("with_word")
    revealing = (
        pairs.where(F.col("together") >= rule.least_contexts)
        .join(words, "word")
        .join(entities, "entity")
        .join(F.broadcast(total))  # one row
        .where((chance >= rule.least_probability) & (F.log2(chance * F.col("contexts") / F.col("with_entity")) >= rule.least_bits))
        .groupBy("entity")
        .agg(F.collect_set("word").alias("revealed_by"))
    )
    mentioned = mentions.select("__key", "entity").distinct()
    return mentioned.join(revealing, "entity").groupBy("__key").agg(F.array_distinct(F.flatten(F.collect_list("revealed_by"))).alias("__words"))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind; spans that overlap are replaced as one, named after the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def protect(documents: DataFrame, rule: Disclosure | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``pii_spans`` (kind, start, end in characters) and the text with them masked, ``sanitised``.

    Spans come by kind (email, ip, card, phone, secret, term), then by place; those of
    different kinds may overlap.  A null text has no spans and stays null, an
    empty one stays empty.  Documents with a null key keep only their own
    entities' spans.  Columns named like the results are replaced.
    """
    rule = rule or Disclosure()
    checkpoint_location(documents.sparkSession)
    words = revealing_words(documents, key, text, rule).where("__key IS NOT NULL").checkpoint()
    if words.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        words = F.broadcast(words)
    joined = documents.join(words, F.col(key) == F.col("__key"), "left").withColumn("__both", F.struct(F.col(text).alias("text"), F.col("__words").alias("words")))
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])

    def compute(both: pa.StructArray) -> list[pa.Array]:
        spans, texts = [], []
        for value, terms in zip(both.field("text").to_pylist(), both.field("words").to_pylist()):
            found = find_entities(value or "")
            found += find_secrets(value or "", found)
            if terms:
                found += _terms(value, set(terms), found)
            spans.append([dict(zip(("kind", "start", "end"), one)) for one in found])
            texts.append(masked(value, found) if found else value)
        return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.string())]

    return add_columns(joined, "__both", {"pii_spans": ArrayType(span), "sanitised": StringType()}, lambda: compute).drop("__both", "__key", "__words")


def _terms(text: str, terms: set[str], taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Occurrences of ``terms`` outside the spans ``taken``."""
    inside = [(start, end) for _, start, end in taken]
    for match in WORD.finditer(text):
        if match[0].lower() in terms and not any(start < match.end() and match.start() < end for start, end in inside):
            yield ("term", *match.span())
