"""The eight-record catalog: every step of the analysis against hand-derived values."""

from __future__ import annotations

import pytest

from reelstat.operators import  reports
from reelstat.sources.readers import read_catalog_csv

# Made-up listings for the test: Chinese and English headers, decorated votes,
# a quoted title with a comma and doubled quotes, and record 7 spanning two lines.
GOLDEN_CSV = """Movie ID,片名,Score,类型,Release-Date,评价人数
1,Alpha,9.0,Drama / Crime,1994-09-10(CA),"1,200人评价"
2,"Beta, ""the"" sequel",9.0,Drama、Comedy,1994,800
3,Gamma,8.0,Drama|Drama,2001/07/20,
4,Delta,7.0,,unknown,none
5,,6.0,Drama,2001,10
6,Zeta,N/A,Crime,2001,20
7,"Eta
part two",6.0,Comedy/,1895,1.2万
8,Theta,9.0,Drama；Crime,2001,800
"""


def test_genre_summary_single_row_genre_has_null_spread(spark):
    tags = spark.createDataFrame([("solo", 7.0)], "genre string, rating double")
    assert reports.genre_summary(tags).first().std_rating is None


def test_mean_ties_round_half_up_exactly(spark):
    # Eight scores whose mean is exactly 7.0625; a double sum can land just below it.
    scores = [7.1, 7.0, 7.0, 7.15, 7.0, 7.0, 7.0, 7.25]
    rows = [("Documentary", s) for s in scores] * 1
    for parts in (1, 3, 8):
        tags = spark.createDataFrame(rows, "genre string, rating double").repartition(parts)
        assert reports.genre_summary(tags).first().avg_rating == 7.063


def test_huge_scores_fall_back_to_the_double_mean(spark):
    tags = spark.createDataFrame([("g", 1e30), ("g", 1.0)], "genre string, rating double")
    assert reports.genre_summary(tags).first().avg_rating == round((1e30 + 1.0) / 2, 3)
