from __future__ import annotations

import pytest

from reelstat.operators.profiling import missing_ratio


def test_missing_ratio_of_a_header_with_a_backtick(spark):
    df = spark.createDataFrame([("x",), (" ",)], ["a`b"])
    assert missing_ratio(df).first()[0] == 0.5
