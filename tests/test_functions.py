from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelstat.functions import digits_to_long, is_blank, lenient_double, split_tags, split_words, year_from_text


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_lenient_double(spark):
    got = _one(spark, [" 8.5 ", "N/A", "NaN", "7.9分", "", None, "8", "+1e2", ".5", "暂无评分", "8.5d"], lenient_double)
    assert got[0] == 8.5 and got[1] is None and math.isnan(got[2]) and got[3] is None
    assert got[4:] == [None, None, 8.0, 100.0, 0.5, None, None]


def test_year_from_text(spark):
    got = _one(spark, ["1994/2004", "120199", "1895", "", "1994-09-10(CA)", "unknown", None,
                       "2010-05-01(中国大陆) / 2011-01-01"], year_from_text)
    assert got == [1994, 2019, None, None, 1994, None, None, 2010]


def test_digits_to_long(spark):
    got = _one(spark, ["-5", "9" * 20, "1,200人评价", "1.2万", "(少于10人评价)", "none", "", None], digits_to_long)
    assert got == [5, None, 1200, 12, 10, None, None, None]


def test_numeric_votes_cast_directly(spark):
    df = spark.createDataFrame([(1234.0,)], "v double")
    assert df.select(digits_to_long(F.col("v"), df.schema["v"].dataType)).first()[0] == 1234


def test_is_blank(spark):
    got = _one(spark, [None, "", "  ", "\t", "x", "　"], is_blank)
    assert got == [True, True, True, False, False, False]


@pytest.mark.parametrize(
    "text, tags",
    [
        ("a//b", ["a", "b"]),
        ("", ["Unknown"]),
        ("/", ["Unknown", "Unknown"]),
        ("Science Fiction", ["ScienceFiction"]),
        ("Drama|Drama", ["Drama", "Drama"]),
        ("动作/", ["动作", "Unknown"]),
        ("剧情 / 犯罪", ["剧情", "犯罪"]),
        ("剧情 犯罪", ["剧情犯罪"]),
        ("喜剧、剧情；Crime, War，Family;x", ["喜剧", "剧情", "Crime", "War", "Family", "x"]),
        ("a\tb\nc", ["abc"]),
    ],
)
def test_split_tags(spark, text, tags):
    assert _one(spark, [text], split_tags)[0] == tags


def test_split_words(spark):
    line = " a  A\ta, "
    # U+3000, U+00A0 and U+2009 separate words; U+200B does not.
    assert _one(spark, [line, "x　y z w", "p​q", "   ", "", None, "中文没有空格"], split_words) == [
        ["a", "A", "a,"],
        ["x", "y", "z", "w"],
        ["p​q"],
        [],
        [],
        None,
        ["中文没有空格"],
    ]
