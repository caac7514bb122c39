"""Physical plans: top-N without a full sort, pruned windows, pushdown, no Python."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrame

from reelstat.plans import catalog_queries as cq
from reelstat.plans import service_queries as sq
from reelstat.plans import text_queries as tq


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_top_movies_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in plan(cq.top_movies(spark, tables))


def test_top_words_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in plan(tq.corpus_top_words(spark, tables))


def test_top3_per_genre_prunes_before_the_shuffle(spark, tables):
    df = cq.genre_top3_with_stats(spark, tables)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in optimized(df)


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(cq.genre_means(spark, tables))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("director", "synopsis", "page_url", "crawled_at"):
        assert unused not in schema_line


def test_value_filter_reaches_the_scan(spark, tables):
    text = plan(sq.latest_by_key(spark, tables))
    assert "PushedFilters: [IsNotNull(kv_value)" in text


@pytest.mark.parametrize(
    "query",
    [cq.genre_summary, cq.rank_in_genre, cq.year_trend, tq.corpus_word_counts, sq.read_replay, sq.running_count,
     sq.latest_by_key],
)
def test_no_python_on_executors(spark, tables, query):
    text = plan(query(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_latest_by_key_combines_map_side(spark, tables):
    text = plan(sq.latest_by_key(spark, tables))
    assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2


def _exchanges(df: DataFrame) -> list[str]:
    import re

    return re.findall(r"Exchange (\w+)", plan(df))


def test_genre_means_shuffles_once_and_sorts_once(spark, tables):
    assert sorted(_exchanges(cq.genre_means(spark, tables))) == ["hashpartitioning", "rangepartitioning"]


def test_top_movies_needs_no_exchange(spark, tables):
    assert _exchanges(cq.top_movies(spark, tables)) == []


def test_standardize_and_clean_stay_in_the_scan_stage(spark, tables):
    for query in (cq.standardize_listings, cq.clean_catalog, cq.genre_tags):
        assert _exchanges(query(spark, tables)) == []


def test_latest_value_is_one_shuffle(spark, tables):
    assert _exchanges(sq.latest_by_key(spark, tables)) == ["hashpartitioning"]


def test_word_counts_are_one_shuffle(spark, tables):
    assert _exchanges(tq.corpus_word_counts(spark, tables)) == ["hashpartitioning"]


@pytest.mark.parametrize("query", [cq.genre_tags, tq.corpus_word_counts])
def test_tags_and_words_are_exploded_in_generated_code(spark, tables, query):
    df = query(spark, tables)
    df.collect()
    assert re.search(r"\*\(\d+\) Generate explode", plan(df))
