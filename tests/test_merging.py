"""Merging two catalogs field by field, over made-up movies."""

from __future__ import annotations

import datetime as dt

from reelstat.operators.merging import merge_catalogs

COLUMNS = "movie_id string, dated timestamp, title string, rating double, genres string, year int, votes long"


def day(number: int) -> dt.datetime:
    return dt.datetime(2026, 1, number)


def test_each_field_takes_its_latest_known_value(spark):
    crawled = [
        (" 1 ", day(3), "  ", float("nan"), None, 1999, 7),
        ("1", day(1), " Old ", 5.0, "Drama", None, None),
        ("1", day(2), "B", 6.0, "  ", None, 8),
        ("1", day(2), "b", 6.5, "", None, None),
        ("2", day(1), None, 8.0, "Drama", 2000, 1),
        ("3", day(1), "no score", float("nan"), "Drama", 2000, 1),
        ("", day(1), "no id", 8.0, None, None, None),
        (None, day(1), "no id", 8.0, None, None, None),
    ]
    partner = [("2", day(1), "known", None, None, None, None), ("4", day(1), "partner's", 1.0, None, None, None), ("1", day(4), None, 9.0, None, None, None)]
    expected = [
        ("1", "b", 9.0, "Drama", 1999, 7, True, True),
        ("2", "known", 8.0, "Drama", 2000, 1, True, True),
        ("4", "partner's", 1.0, "Unknown", -1, None, False, True),
    ]
    frame = lambda rows: spark.createDataFrame(rows, COLUMNS)
    for rows in (crawled, crawled[::-1] + crawled):
        merged = merge_catalogs({"listings": frame(rows), "feed": frame(partner)})
        assert merged.columns[-2:] == ["in_listings", "in_feed"]
        assert sorted(map(tuple, merged.collect())) == expected
    assert merge_catalogs({"only": frame([])}).collect() == []
