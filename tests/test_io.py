from __future__ import annotations

import datetime as dt
import os

import pytest

from reelstat.sources import sinks
from reelstat.sources.object_store import object_store_settings
from reelstat.sources.readers import (
    TIMESTAMP_FORMAT,
    format_for_path,
    inventory,
    read_catalog_csv,
    read_catalog_json,
    read_dataset,
    read_text_lines,
)

SCHEMA = "movie_id string, title string, rating string, crawled_at timestamp"
# Made-up rows with the awkward cases: quotes, commas, newlines, padding, empty and NULL text, Chinese.
ROWS = [
    ("1", 'Beta, "the" sequel', " 8.5 ", dt.datetime(2026, 1, 1, 3, 59, 1, 454123)),
    ("2", "Eta\npart two\r\nthree", "", dt.datetime(2026, 2, 1, 0, 0, 0)),
    (" 3", "  padded  ", None, dt.datetime(2026, 3, 1, 12, 30, 0, 1)),
    (None, "剧情，喜剧", "暂无评分", dt.datetime(2026, 3, 31, 23, 59, 59, 999999)),
    ("", None, "NaN", dt.datetime(2026, 1, 15)),
]


@pytest.mark.parametrize(
    "path, fmt",
    [
        ("s3a://b/x.parquet", "parquet"),
        ("/d/cleaned.parquet/part-0", "parquet"),
        ("/d/x.JSON", "json"),
        ("/d/x.jsonl", "json"),
        ("/d/x.json.gz", "json"),
        ("/d/x.json/", "json"),
        ("/d/x.csv", "csv"),
        ("/d/cleaned_parquet", "csv"),
        ("/d/x.txt", "csv"),
    ],
)
def test_format_for_path(path, fmt):
    assert format_for_path(path) == fmt


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/rows.csv"
    (
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", TIMESTAMP_FORMAT).csv(path)
    )
    back = read_catalog_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/rows.json"
    df.write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    back = read_catalog_json(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_read_dataset_and_inventory(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.parquet(f"{scratch}/a.parquet")
    df.write.json(f"{scratch}/a.JSON")
    df.write.option("header", True).option("escape", '"').csv(f"{scratch}/a.csv")
    got = {r.format: r.row_count for r in inventory(spark, [f"{scratch}/a.parquet", f"{scratch}/a.JSON", f"{scratch}/a.csv"]).collect()}
    assert got == {"parquet": 5, "json": 5, "csv": 5}
    assert read_dataset(spark, f"{scratch}/a.parquet").schema == df.schema


def test_text_lines_keep_every_character(spark, scratch):
    os.makedirs(f"{scratch}/text/sub")
    lines_a = ["first line", "", "   ", "\ttab\t", "wide　space", "carriage\rreturn", "end"]
    lines_b = ["中文没有空格"]
    with open(f"{scratch}/text/a.txt", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines_a))
    with open(f"{scratch}/text/sub/b.txt", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines_b))
    got = sorted(r.value for r in read_text_lines(spark, f"{scratch}/text").collect())
    assert got == sorted(lines_a + lines_b)


def test_single_csv_report(spark, scratch):
    df = spark.createDataFrame([("a,b", 2, 1.5, None), ('q"x', 1, 2.25, 0.5)],
                               "genre string, movie_count bigint, avg_rating double, std_rating double")
    path = sinks.write_single_csv(df.orderBy("movie_count"), scratch, "report")
    sinks.write_single_csv(df.orderBy("movie_count"), scratch, "report")
    data_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data_files) == 1
    assert open(os.path.join(path, data_files[0]), encoding="utf-8").readline().strip() == "genre,movie_count,avg_rating,std_rating"
    back = read_catalog_csv(spark, path, df.schema)
    assert [tuple(r) for r in back.collect()] == [('q"x', 1, 2.25, 0.5), ("a,b", 2, 1.5, None)]


def test_no_output_location_writes_nothing(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert sinks.write_parquet(df, None, "cleaned_parquet") is None
    assert sinks.write_single_csv(df, "", "q1") is None


def test_object_store_settings():
    # Made-up credentials for the test.
    s = object_store_settings("https://obs.example.test", "AKIDEXAMPLE", "not-a-secret", region="r1")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "https://obs.example.test"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "false"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert s["spark.hadoop.fs.s3a.endpoint.region"] == "r1"


def test_csv_columns_are_found_by_header(spark, scratch):
    with open(os.path.join(scratch, "reordered.csv"), "w") as file:
        file.write("score,extra,title\n8.5,x,Alpha\n")
    path = os.path.join(scratch, "reordered.csv")
    assert read_catalog_csv(spark, path, "title string, score double").collect() == [("Alpha", 8.5)]
    with pytest.raises(ValueError, match="votes"):
        read_catalog_csv(spark, path, "title string, votes long")
