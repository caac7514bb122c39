"""Rank all documents for each of many short texts by the rare words they share.

The index is cut into blocks of documents, and inside a block into one list of
places per term.  Terms belong to a few owners by how common they are.  For
each block, a bundle of items visits one owner after the other, rarest terms
first, and carries what its documents have scored so far.  Each owner adds its
terms' shares, in whole numbers, and lets go of documents that all later terms
together can't lift among the best; the last one names the best of the block.
So common terms, whose lists are long, mostly meet a few documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reelstat.llm.batches import add_columns
from reelstat.llm.text_bytes import text_bytes
from reelstat.llm.words import cut_words
from reelstat.session import work_location

#: Shares of all documents that part the terms of one owner from those of the next.
OWNERS_END = (1 / 256, 1 / 32, 1 / 4)
#: Documents of a block, and items of a bundle; a task holds one of each at a time.
BLOCK_DOCUMENTS = 8192
BUNDLE_ITEMS = 256
#: Terms of the items that every task knows, so that it lists no others; if there are more, it lists all terms.
KNOWN_TERMS = 500_000
#: A term's share is its weight times less than this, however often a document has it.
GREATEST_IMPACT = 1_000_000

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
#: Bytes as terms have them: digits, lower-case letters and all of other scripts; anything else is a space.
TERM_BYTES = np.where((_CODES >= 128) | (_CODES >= 48) & (_CODES <= 57) | (_CODES >= 97) & (_CODES <= 122), _CODES, np.where(_UPPER, _CODES + 32, 32)).astype(np.uint8)

NUMBERS = ("term_slots", "weights", "owners", "slots", "places", "scores")
POSTINGS = "block long, term string, places array<long>, times array<int>, sizes array<int>"


def _listed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct ones of sorted ``keys`` (by place) and, for each, its values."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    ends = np.append(starts, len(keys)).astype(np.int32)
    return starts, [pa.ListArray.from_arrays(ends, pa.array(column)) for column in values]


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item`` and each of its ``term``s, once."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = []
        for data, offsets in text_bytes(texts):
            terms, first = cut_words(TERM_BYTES[data], offsets)
            found.append(pa.ListArray.from_arrays(first.astype(np.int32), terms.cast(pa.string())))
        return [pa.concat_arrays([*found, pa.array([], pa.list_(pa.string()))])]

    texts = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    return add_columns(texts, "text", {"terms": ArrayType(StringType())}, lambda: compute).select("item", F.explode("terms").alias("term")).distinct()


def index(documents: DataFrame, known: list[str] | None) -> DataFrame:
    """Per block of ``documents`` (id, text) and term: ``places`` in the block, ``times`` it is there, and the documents' ``sizes`` in terms.

    The row without a term has the documents' ids in place of ``places``; they
    are sorted.  With ``known``, other terms are counted but not listed.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if known is None else pa.array(known, pa.large_string())
        number = TaskContext.get().partitionId() << 32
        for batch in (whole.slice(start, BLOCK_DOCUMENTS) for whole in batches for start in range(0, whole.num_rows, BLOCK_DOCUMENTS)):
            batch = batch.take(pc.sort_indices(batch.column(0)))
            sizes, terms, places, times = [np.zeros(0, np.int64)], [], [], []
            for data, offsets in text_bytes(batch.column(1)):
                words, first = cut_words(TERM_BYTES[data], offsets)
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                if wanted is not None:
                    listed = pc.is_in(coded.dictionary, wanted).to_numpy(zero_copy_only=False)[codes]
                    codes, owner = codes[listed], owner[listed]
                found, count = np.unique(owner * max(1, len(coded.dictionary)) + codes, return_counts=True)
                terms.append(coded.dictionary.take(pa.array(found % max(1, len(coded.dictionary)))))
                places.append(found // max(1, len(coded.dictionary)) + sum(map(len, sizes)))
                times.append(count)
                sizes.append(np.diff(first))
            sizes = np.concatenate(sizes).astype(np.int32)
            coded = pa.concat_arrays([*terms, pa.array([], pa.large_string())]).dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(codes, kind="stable")
            place = np.concatenate([*places, np.zeros(0, np.int64)])[order]
            starts, lists = _listed(codes[order], place, np.concatenate([*times, np.zeros(0, np.int64)])[order].astype(np.int32), sizes[place])
            names = coded.dictionary.take(pa.array(codes[order][starts])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), number)), names, *lists], names=["block", "term", "places", "times", "sizes"])
            whole = [pa.array([one], kind) for one, kind in ((number, pa.int64()), (None, pa.string()), (batch.column(0), pa.list_(pa.int64())), (None, pa.list_(pa.int32())), (sizes, pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays(whole, names=["block", "term", "places", "times", "sizes"])
            number += 1

    return documents.mapInArrow(make, POSTINGS)


class Scoring:
    """How much a term brings a document, and which documents of a block may still be among an item's best."""

    def __init__(self, k: int, documents: int, terms: int) -> None:
        self.k, self.documents, self.terms = k, documents, terms

    def impact(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term that a document has so many times brings it, before the term's weight."""
        times = times.astype(np.int64)
        length = 10 + 90 * sizes.astype(np.int64) * self.documents // self.terms
        return 1_000_000_000 * times // (1000 * times + 8 * length)

    def visit(self, owner: int, bundle: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item number, place and score of each document that goes on, after the terms of ``owner`` are added."""
        values = {name: bundle.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in NUMBERS}
        terms, documents = bundle.column("terms").combine_chunks().flatten(), bundle.column("documents")[0].as_py()
        impacts = {}
        for row in range(postings.num_rows):
            if (term := postings.column("term")[row].as_py()) is not None:
                places, times, sizes = (postings.column(name)[row].values.to_numpy() for name in ("places", "times", "sizes"))
                impacts[term] = places, self.impact(times, sizes)
        count = len(bundle.column("items")[0])
        carried, asked = (np.searchsorted(values[name], np.arange(count + 1)) for name in ("slots", "term_slots"))
        later = values["weights"] * (values["owners"] > owner) * GREATEST_IMPACT
        kept = []
        for slot in range(count):
            scores = np.zeros(documents, np.int64)
            before = slice(carried[slot], carried[slot + 1])
            scores[values["places"][before]] = values["scores"][before]
            for at in range(asked[slot], asked[slot + 1]):
                if values["owners"][at] == owner and (found := impacts.get(terms[at].as_py())):
                    scores[found[0]] += values["weights"][at] * found[1]
            places = np.flatnonzero(scores)
            if len(places) > self.k:
                least = np.partition(scores[places], -self.k)[-self.k]
                places = places[scores[places] + later[asked[slot] : asked[slot + 1]].sum() >= least]
            kept.append((np.full(len(places), slot), places, scores[places]))
        return tuple(np.concatenate(column) for column in zip(*kept))


def search(
    documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_key``, ``rank`` from 1, ``key`` and ``score``, a whole number above 0.

    Terms are runs of digits, letters and other characters beyond ASCII; A-Z
    count as a-z.  Rare terms weigh more, and repeats and long documents bring
    less.  Equal scores go by ascending ``key``.  Keys are whole numbers.  Each
    row of ``documents`` is a document, also with a null key (which comes last)
    or a repeated one.  Rows of ``items`` with the same key, or none, are one
    item.  Texts without a term, null ones among them, find nothing and aren't found.
    """
    spark = documents.sparkSession
    folder = work_location(spark, "lexical-search")
    item_terms(items, item_key, item_text).write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    known = [row.term for row in asked.select("term").distinct().limit(KNOWN_TERMS + 1).collect()]
    index(documents.select(F.col(key).cast("long"), text), known if len(known) <= KNOWN_TERMS else None).write.parquet(f"{folder}/index")
    postings = spark.read.parquet(f"{folder}/index")
    blocks = postings.where("term IS NULL")
    counted = blocks.select(F.explode("sizes").alias("size")).where("size > 0").agg(F.count("*"), F.sum("size")).first()
    scoring = Scoring(k, counted[0], counted[1] or 1)

    # What each term weighs, who owns it and which bundles ask for it.
    bundles = -(-asked.select("item").distinct().count() // BUNDLE_ITEMS)
    asked = asked.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(max(1, bundles))))
    held = postings.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("places")).alias("held"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * scoring.documents + 2) / (2 * F.col("held") + 1)))
    owner = sum(((F.col("held") > scoring.documents * end).cast("int") for end in OWNERS_END), F.lit(0))
    weighed = held.select("term", weight.alias("weight"), owner.alias("owner")).where("weight > 0")
    weighed.join(asked, "term").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    owned = terms.groupBy("term", "owner").agg(F.collect_set("bundle").alias("bundles"))

    of_item = terms.groupBy("bundle", "item").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("terms"))
    queries = of_item.groupBy("bundle").agg(F.collect_list(F.struct("item", "terms")).alias("items"))
    queries = queries.select(
        "bundle",
        F.col("items.item").alias("items"),
        F.flatten(F.transform("items", lambda item, slot: F.transform(item["terms"], lambda _: slot))).alias("term_slots"),
        *(F.flatten("items.terms")[field].alias(f"{field}s") for field in ("term", "weight", "owner")),
    )
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, bundles) - 1).cast("long")))
    empty = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("slots", "int"), ("places", "int"), ("scores", "long"))]
    # Read again, as Spark can't tell columns of the same reading apart.
    begun = spark.read.parquet(f"{folder}/index").where("term IS NULL")
    carried = begun.select("block", F.size("places").alias("documents"), numbers.alias("bundle")).join(queries, "bundle").select("*", *empty)

    def move_on(owner: int):
        def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
            if not bundle.num_rows:
                return bundle
            for name, column in zip(("slots", "places", "scores"), scoring.visit(owner, bundle, postings)):
                at = bundle.schema.get_field_index(name)
                kind = bundle.schema.field(at).type
                bundle = bundle.set_column(at, bundle.schema.field(at), pa.array([column], kind))
            return bundle

        return visit

    def name_best(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        result = pa.schema([("item", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        if not bundle.num_rows:
            return result.empty_table()
        slots, places, scores = scoring.visit(len(OWNERS_END), bundle, postings)
        order = np.lexsort((places, -scores, slots))
        first = np.searchsorted(slots, slots)
        order = order[np.arange(len(order)) - first < k]
        ids = postings.filter(pc.is_null(postings.column("term"))).column("places")[0].values
        items = bundle.column("items")[0].values
        return pa.Table.from_arrays([items.take(pa.array(slots[order])), ids.take(pa.array(places[order])), pa.array(scores[order])], schema=result)

    listed = ["block", "bundle", "term", "places", "times", "sizes"]
    for number in range(len(OWNERS_END) + 1):
        own = postings.join(owned.where(F.col("owner") == number), "term").withColumn("bundle", F.explode("bundles")).select(listed)
        if number < len(OWNERS_END):
            met = carried.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle"))
            carried = met.applyInArrow(move_on(number), carried.schema)
    named = own.union(blocks.withColumn("bundle", numbers).select(listed))
    best = carried.groupBy("block", "bundle").cogroup(named.groupBy("block", "bundle")).applyInArrow(name_best, "item long, id long, score long")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")
