"""Laws the queries obey, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.operators import cleaning, keyed_state, text
from reelstat.plans import catalog_queries as cq
from reelstat.plans import service_queries as sq
from reelstat.plans import text_queries as tq
from reelstat.sources.readers import read_table


def test_genre_counts_add_up_to_tag_rows(spark, sf001):
    total = cq.genre_summary(spark, sf001).agg(F.sum("movie_count")).first()[0]
    assert total == cq.genre_tags(spark, sf001).count()


def test_every_clean_row_gives_a_tag_row(spark, sf001):
    clean = cq.clean_catalog(spark, sf001)
    tagged_rows = cq.genre_tags(spark, sf001).select("movie_id", "title", "rating", "genres", "year", "votes").distinct()
    assert clean.distinct().subtract(tagged_rows).count() == 0


def test_clean_and_rejected_make_up_the_standard_rows(spark, sf001):
    std = cq.standardize_listings(spark, sf001)
    kept = std.where(cleaning.is_usable())
    rejected = cq.rejected_listings(spark, sf001)
    assert kept.count() + rejected.count() == std.count()
    assert kept.unionAll(rejected).exceptAll(std).count() == 0
    audit = cq.cleaning_audit(spark, sf001).first()
    assert audit.removed == rejected.count()


def test_largest_rank_is_the_genre_size(spark, sf001):
    largest = {r.genre: r.m for r in cq.rank_in_genre(spark, sf001).groupBy("genre").agg(F.max("rank_in_genre").alias("m")).collect()}
    sizes = {r.genre: r.genre_movie_count for r in cq.genre_stats(spark, sf001).collect()}
    assert largest == sizes


def test_largest_visit_number_is_the_counter_total(spark, sf001):
    largest = {r.counter: r.m for r in sq.running_count(spark, sf001).groupBy("counter").agg(F.max("visit_number").alias("m")).collect()}
    totals = {r.counter: r.hits for r in sq.count_by_key(spark, sf001).collect()}
    assert largest == totals
    distinct_hits = read_table(spark, sf001, "counter_hits").select("hit_id").distinct().count()
    assert sum(totals.values()) == distinct_hits


def test_word_counts_add_up(spark, sf001):
    total = tq.corpus_word_counts(spark, sf001).agg(F.sum("word_count")).first()[0]
    words = text.words(read_table(spark, sf001, "corpus_lines")).count()
    assert total == words


def test_rejected_and_valid_writes_partition_the_log(spark, sf001):
    writes = read_table(spark, sf001, "kv_writes")
    rejected = {r.write_id for r in keyed_state.rejected_writes(writes).collect()}
    valid = {r.write_id for r in keyed_state.valid_writes(writes).select("write_id").distinct().collect()}
    assert not rejected & valid
    assert rejected | valid == {r.write_id for r in writes.select("write_id").distinct().collect()}


def test_read_after_all_writes_sees_the_final_value(spark, sf001):
    writes = read_table(spark, sf001, "kv_writes")
    last_write = writes.groupBy("kv_key").agg(F.max("ts").alias("last_ts"))
    replay = sq.read_replay(spark, sf001).join(last_write, "kv_key").where(F.col("ts") > F.col("last_ts"))
    final = {r.kv_key: r.kv_value for r in sq.key_lookup(spark, sf001).collect()}
    rows = replay.collect()
    assert rows
    for r in rows:
        assert r.kv_value == final[r.kv_key]


def test_history_intervals_chain(spark, sf001):
    history = sq.key_history(spark, sf001)
    current = history.where(F.col("valid_to").isNull())
    assert current.count() == sq.latest_by_key(spark, sf001).count()
    assert history.where(F.col("valid_to") < F.col("valid_from")).count() == 0
