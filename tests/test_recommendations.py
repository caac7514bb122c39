"""Recommendations: their form on the real log, and how good they are where that can be told."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.operators import recommendations
from reelstat.plans import service_queries
from reelstat.sources.readers import read_table


def lists_of(found) -> dict[str, list[str]]:
    lists = defaultdict(list)
    for row in sorted(found.collect()):
        lists[row.client].append(row.item)
    return lists


def test_page_visits(spark):
    counters = ["page:/movie/12", "page:/movie/12", "page:/movie/", "page:/movie/12/", "page:/Movie/12", "page:/movie/12\n", "page:/movie/١", "visit_count", " page:/movie/1", "page:/movie/007"]
    hits = spark.createDataFrame([("c", counter) for counter in counters] + [(None, "page:/movie/5")], "client_addr string, counter string")
    assert sorted(map(tuple, recommendations.page_visits(hits).collect())) == [("c", "007"), ("c", "12")]


@pytest.mark.parametrize("items_at_once", [recommendations.ITEMS_AT_ONCE, 70])
def test_groups_keep_to_themselves(spark, monkeypatch, items_at_once):
    """Two groups of 100 clients, each of which opened a third to half of its own group's 100 movies."""
    monkeypatch.setattr(recommendations, "ITEMS_AT_ONCE", items_at_once)
    chance = random.Random(5)
    visits = [(f"c{c}", f"{c // 100}{m:02}") for c in range(200) for m in chance.sample(range(100), chance.randint(34, 50))]
    found = lists_of(recommendations.recommend(spark.createDataFrame(visits, "client string, item string")))
    assert len(found) == 200 and all(len(items) == 10 for items in found.values())
    own = sum(item[0] == str(int(client[1:]) // 100) for client, items in found.items() for item in items)
    assert own >= 0.9 * 2000
    assert not {(client, item) for client, items in found.items() for item in items} & set(visits)


def test_withheld_movies_are_found(spark, data_root):
    """The movie that each client opened last, left out, is recommended more often than chance would."""
    hits = read_table(spark, os.path.join(data_root, "sf0.01"), "counter_hits")
    opened = hits.where("client_addr IS NOT NULL AND counter RLIKE '^page:/movie/[0-9]+$'").groupBy(F.col("client_addr").alias("client"), F.substring("counter", 13, 99).alias("item")).agg(F.min("ts").alias("ts"))
    of_client = Window.partitionBy("client")
    ordered = opened.select("client", "item", F.row_number().over(of_client.orderBy(F.desc("ts"), "item")).alias("back"), F.count("*").over(of_client).alias("many"))
    withheld = dict(map(tuple, ordered.where("back = 1 AND many > 1").select("client", "item").collect()))
    visits = ordered.where("back > 1 OR many = 1").select("client", "item")
    found = lists_of(recommendations.recommend(visits))
    movies, many = visits.select("item").distinct().count(), visits.groupBy("client").count().collect()
    by_chance = sum(10 / (movies - count) for client, count in many if client in withheld)
    assert len(withheld) > 1000
    assert sum(item in found[client] for client, item in withheld.items()) > 3 * by_chance


def test_form_on_the_log(spark, data_root):
    tables = os.path.join(data_root, "odd")
    visits = set(map(tuple, recommendations.page_visits(read_table(spark, tables, "counter_hits")).collect()))
    found = service_queries.movie_recommendations(spark, tables)
    assert found.dtypes == [("client_addr", "string"), ("rank", "int"), ("movie_id", "string"), ("score", "double")]
    lists = defaultdict(list)
    for row in sorted(found.collect()):
        lists[row.client_addr].append(row)
    opened, movies = defaultdict(set), {movie for _, movie in visits}
    for client, movie in visits:
        opened[client].add(movie)
    assert set(lists) == {client for client, own in opened.items() if movies - own}
    for client, rows in lists.items():
        named = {row.movie_id for row in rows}
        assert [row.rank for row in rows] == list(range(1, min(10, len(movies - opened[client])) + 1))
        assert len(named) == len(rows) and named <= movies - opened[client]
        assert all(one.score >= other.score for one, other in zip(rows, rows[1:]))


def test_few_and_no_visits(spark):
    visits = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("c", "3")], "client string, item string")
    assert lists_of(recommendations.recommend(visits)).keys() == {"a", "b", "c"}
    assert set(lists_of(recommendations.recommend(visits))["b"]) == {"2", "3"}
    assert recommendations.recommend(visits.limit(0)).collect() == []


def test_clients_are_dealt_out_by_their_work(spark, monkeypatch):
    """The clients of a small file are many tasks' work if there are many items."""
    seen = []
    choose = recommendations._best_unopened
    monkeypatch.setattr(recommendations, "SCORES_PER_TASK", 100)
    monkeypatch.setattr(recommendations, "_best_unopened", lambda spark, clients, *rest: seen.append(clients.rdd.getNumPartitions()) or choose(spark, clients, *rest))
    visits = [(f"c{c}", f"{(c + m) % 60}") for c in range(60) for m in range(5)]
    found = lists_of(recommendations.recommend(spark.createDataFrame(visits, "client string, item string")))
    assert seen == [36] and all(len(items) == 10 for items in found.values())
