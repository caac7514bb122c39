"""Join documents whose sets of word n-grams (shingles) have a high Jaccard similarity.

All documents order their shingles alike, frequent ones last.  Two similar
documents then share a shingle among the first few of each, and where it stands
there bounds their overlap.  These inverted lists of first shingles give
candidates, which a T-occurrence search over whole sets settles: the lists of a
document's shingles are merged while short and probed by binary search when
long, and documents that reach the required overlap are linked.

Large groups of copies don't make all pairs.  Every document is first compared
with a leader that it shares many first shingles with, if need be with a second
one; then only documents that are still apart are compared with every candidate.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from reelstat.llm.batches import ROWS_AT_ONCE, add_columns
from reelstat.llm.links import connected
from reelstat.llm.text_bytes import text_bytes
from reelstat.llm.words import mixed, window_hashes, word_hashes
from reelstat.session import WorkTables

WORDS = 5
PERCENT = 80
#: Ids of candidates sent to every task, at most; beyond it they are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Leading bits of shingles by which every task knows how common they are: 32 MB, less while packed.
LEVEL_BITS = 26
#: Candidates of unlike documents are first compared by one in so many shingles.
FIRST_LOOK = 4
#: Sets compared in one group.
SETS_AT_ONCE = 1000


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    sets = []
    for data, offsets in text_bytes(texts):
        hashes, first = word_hashes(data, offsets, lower=True)
        windows = window_hashes(hashes, words).view(np.int64)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= words:
                sets.append(np.unique(windows[start : end - words + 1]))
            elif end > start:
                sets.append(mixed(window_hashes(hashes[start:end], end - start) + np.uint64(end - start)).view(np.int64))
            else:
                sets.append(np.zeros(0, np.int64))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def packed_levels(documents: DataFrame) -> tuple[int, dict[int, bytes]]:
    """How common shingles are, counted over all documents: four bits for each beginning of a shingle.

    Level 0 means that no two documents share a shingle with that beginning;
    each further level stands for twice as many documents.  Tasks send four
    bytes for each shingle, and of one that they meet n times log2(n) more, so
    that very common ones gather nowhere.  With very many documents no
    beginning is left at level 0, which spares less work but changes no result.

    The levels come as the size of a part in bytes and the compressed parts, which
    only tasks unpack: the driver hands them on, and those of few texts take little room.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    split = min(20, max(4, (size >> 22).bit_length()))

    def pack(batches):
        for texts in (batch.column(0).slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE)):
            met = np.concatenate([*shingle_sets(texts), np.zeros(0, np.int64)]).view(np.uint64) >> np.uint64(32 - split)
            values, times = np.unique(met, return_counts=True)
            values = np.repeat(values, np.frexp(times)[1])
            parts, starts = np.unique(values >> np.uint64(32), return_index=True)
            pieces = [piece.tobytes() for piece in np.split(values.astype(np.uint32), starts[1:])][: len(parts)]
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(pieces, pa.binary())], names=["part", "found"])

    def rate(found: pa.Table) -> pa.Table:
        values, times = np.unique(np.frombuffer(b"".join(found["found"].to_pylist()), np.uint32), return_counts=True)
        slots, starts = np.unique(values >> (32 - LEVEL_BITS + split), return_index=True)
        levels = np.zeros(1 << (LEVEL_BITS - split), np.uint8)
        levels[slots] = np.minimum(np.frexp(np.maximum.reduceat(times, starts))[1] - 1, 15)
        packed = pa.compress((levels[::2] | levels[1::2] << 4).tobytes(), codec="zstd", asbytes=True)
        return pa.table({"part": found["part"][:1], "levels": pa.array([packed], pa.binary())})

    rated = documents.select("text").mapInArrow(pack, "part int, found binary").groupBy("part").applyInArrow(rate, "part int, levels binary").toArrow()
    return 1 << (LEVEL_BITS - split - 1), dict(zip(rated["part"].to_pylist(), rated["levels"].to_pylist()))


def unpacked(size: int, parts: dict[int, bytes]) -> np.ndarray:
    """The levels of :func:`packed_levels` in one array, two to a byte."""
    table = np.zeros(1 << (LEVEL_BITS - 1), np.uint8)
    for part, packed in parts.items():
        table[part * size : (part + 1) * size] = np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8)
    return table


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """How common shingles are, as one array."""
    return unpacked(*packed_levels(documents))


def first_shingles(documents: DataFrame, percent: int) -> DataFrame:
    """``id``, the size ``n`` of its set, its ``content``, equal for equal sets, and its ``first`` shingles.

    These are enough to share one with any similar document.  Those that no
    other document has come before all others; they are left out and only
    counted, in ``alone``.
    """
    table = documents.sparkSession.sparkContext.broadcast(packed_levels(documents))

    def make():
        levels = unpacked(*table.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            sizes, contents, alone, chosen = [], [], [], []
            for own in shingle_sets(texts):
                count = len(own) + (-len(own) * percent // 100) + 1 if len(own) else 0
                slots = own.view(np.uint64) >> np.uint64(64 - LEVEL_BITS)
                level = levels[slots >> np.uint64(1)] >> ((slots & np.uint64(1)) << np.uint64(2)).astype(np.uint8) & 15
                single = min(count, int(np.count_nonzero(level == 0)))
                sizes.append(len(own))
                contents.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                alone.append(single)
                chosen.append(own[np.argsort(level, kind="stable")[single:count]])
            return [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(alone, pa.int64()), _lists(chosen)]

        return compute

    columns = {"n": LongType(), "content": BinaryType(), "alone": LongType(), "first": ArrayType(LongType())}
    return add_columns(documents, "text", columns, make).drop("text")


def inverted(first: DataFrame) -> DataFrame:
    """``shingle``, ``id``, ``n`` and ``room`` (see :func:`possible`) of the first shingles that several documents may have."""
    listed = first.select("id", "n", "alone", F.posexplode("first").alias("place", "shingle"))
    return listed.select("shingle", "id", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("room"))


def possible(percent: int, room: str, size: str, other_room: str, other_size: str) -> Column:
    """Whether two documents can be similar if they share no shingle before the one at hand.

    The room of a shingle is how many of its document's shingles, itself
    included, don't come before it; the documents share no more than that.
    """
    return F.least(room, other_room) * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def occurring(query: np.ndarray, sets: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """Which of ``sets`` share at least ``needed`` shingles with ``query``.

    The inverted list of a shingle names the sets that have it.  As many of the
    longest lists as the least need allows are set aside; sets that occur often
    enough in the merged short lists are looked up in the long ones.
    """
    owners = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    shingles = np.concatenate(sets)
    places = np.minimum(np.searchsorted(query, shingles), len(query) - 1)
    shared = query[places] == shingles
    order = np.lexsort((owners[shared], places[shared]))
    lists = np.split(owners[shared][order], np.flatnonzero(np.diff(places[shared][order])) + 1)
    lists.sort(key=len)
    least = int(needed.min())
    aside = min(len(lists), max(0, least - 1))
    # Lists as short as the logarithm of the number of sets cost less to merge than to probe.
    while aside and len(lists[len(lists) - aside]) <= np.log2(len(sets) + 1):
        aside -= 1
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    found = []
    for owner, times in groupby(heapq.merge(*[one.tolist() for one in short])):
        count = sum(1 for _ in times)
        left = len(long)
        for one in long:
            if count >= needed[owner] or count + left < needed[owner]:
                break
            at = np.searchsorted(one, owner)
            count += at < len(one) and one[at] == owner
            left -= 1
        if count >= needed[owner]:
            found.append(owner)
    return np.array(found, np.int64)


def similar(pairs: DataFrame, texts: DataFrame, percent: int, share: int = 1) -> DataFrame:
    """The rows of ``pairs`` (query, other) whose texts are similar enough.

    With ``share`` only one in so many shingles is sent and compared, and pairs
    stay that would be similar enough if all the others agreed.
    """

    def sample(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch)
        return [_lists([one[one.view(np.uint64) % np.uint64(share) == 0] for one in sets]), pa.array([len(one) for one in sets], pa.int64())]

    total = pairs.count()
    ids = pairs.select(F.explode(F.array("query", "other")).alias("id")).distinct()
    if 2 * total <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = add_columns(texts.join(ids, "id", "left_semi"), "text", {"shingles": ArrayType(LongType()), "n": LongType()}, lambda: sample).drop("text")
    groups = max(1, -(-total // SETS_AT_ONCE))
    # A query with many partners meets them in several groups.
    many = pairs.groupBy("query").agg(F.ceil(F.count("*") / SETS_AT_ONCE).alias("parts"))
    dealt = pairs.join(many, "query").withColumn("part", F.pmod(F.xxhash64("other"), F.col("parts")))
    dealt = dealt.withColumn("slot", F.pmod(F.xxhash64("query", "part"), F.lit(groups)))
    offered = dealt.join(sets.select(F.col("id").alias("other"), "shingles", "n"), "other").select("slot", "query", "other", "shingles", "n")
    own = dealt.select("slot", "query").distinct().join(sets.select(F.col("id").alias("query"), "shingles", "n"), "query")
    both = offered.union(own.select("slot", "query", F.lit(None).cast("long"), "shingles", "n"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for query, group in rows.groupby("query"):
            asks = group["other"].isna()
            wanted, members = group["shingles"][asks].iloc[0], group["shingles"][~asks].tolist()
            size, sizes = group["n"][asks].iloc[0], group["n"][~asks].to_numpy()
            unseen = np.minimum(size - len(wanted), sizes - [len(one) for one in members])
            needed = -(-(size + sizes) * percent // (100 + percent)) - unseen
            hits, doubtful = needed <= 0, np.flatnonzero(needed > 0)
            if len(doubtful) and len(wanted):
                hits[doubtful[occurring(wanted, [members[at] for at in doubtful], needed[doubtful])]] = True
            links.append(pd.DataFrame({"query": query, "other": group["other"][~asks].to_numpy(np.int64)[hits]}))
        return pd.concat(links)

    return both.groupBy("slot").applyInPandas(search, "query long, other long")


def components(documents: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the least key reachable over similar documents.

    ``key`` must be a whole number; rows that repeat one are one document of
    several texts, and rows without one are left out.  A null text counts as
    empty; documents without words are similar to none.
    """
    with WorkTables(documents.sparkSession, "near-duplicates") as tables:
        texts = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
        return _components(texts, percent, tables).withColumnRenamed("id", key)


def _components(texts: DataFrame, percent: int, tables: WorkTables) -> DataFrame:
    first = tables.write(first_shingles(texts, percent))
    # Texts with the same shingles are linked right away, and only the first of them goes on.
    firsts = first.where("n > 0").groupBy("content").agg(F.min("id").alias("root"), F.max("id").alias("last")).where("root < last")
    copies = tables.write(first.select("id", "content").join(firsts, "content").where("id != root").select("root", "id"))
    repeated = F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies
    posted = tables.write(inverted(first.join(repeated, "id", "left_anti")))
    sizes = tables.write(first.select("id", "n"))
    tables.drop(first)
    ends = posted.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    lists = tables.write(posted.join(ends.select("shingle"), "shingle"))
    tables.drop(posted)

    links = None
    grouped = lists.withColumn("root", F.col("id"))
    # The leader of a list is its least id, then, for documents that are far from that one, one picked by hash.
    for order in (F.col("id"), F.xxhash64("id")):
        leaders = grouped.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "id", "n", "room", "root")).alias("leader"))
        led = grouped.join(leaders, "shingle").where((F.col("root") != F.col("leader.root")) & possible(percent, "room", "n", "leader.room", "leader.n"))
        counted = led.groupBy(F.col("id").alias("other"), F.col("leader.id").alias("query")).agg(F.count("*").alias("times"))
        best = counted.groupBy("other").agg(F.max_by("query", F.struct("times", -F.col("query"))).alias("query"))
        found = tables.write(similar(tables.write(best.select("query", "other")), texts, percent))
        links = found if links is None else links.union(found)
        roots = connected(links, tables).withColumnRenamed("node", "id")
        grouped = lists.join(roots, "id", "left").select("shingle", "id", "n", "room", F.coalesce("root", "id").alias("root"))

    # In a list, all members outside its largest group so far are compared with every member of another group.
    main = grouped.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("groups"))
    apart = tables.write(grouped.join(main.where("groups > 1"), "shingle"))
    one = apart.where("root != main").select("shingle", *(F.col(name).alias(f"query_{name}") for name in ("id", "n", "room", "root")))
    other = apart.withColumn("in_main", F.col("root") == F.col("main"))
    pairs = one.join(
        other,
        (one["shingle"] == other["shingle"])
        & (F.col("root") != F.col("query_root"))
        & (F.col("in_main") | (F.col("query_id") < F.col("id")))
        & possible(percent, "room", "n", "query_room", "query_n"),
    )
    # A pair may come from lists of different main groups, so in either order.
    found = tables.write(pairs.select(F.least("query_id", "id").alias("query"), F.greatest("query_id", "id").alias("other")).distinct())
    likely = tables.write(similar(found, texts, percent, FIRST_LOOK))
    more = tables.write(similar(likely, texts, percent))
    roots = connected(links.union(more).union(copies.select("root", "id")), tables).withColumnRenamed("node", "id")
    joined = sizes.join(roots, "id", "left")
    return tables.write(joined.select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")), kept=True)
