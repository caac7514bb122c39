from __future__ import annotations

import json
import os

from reelstat import cli


def test_wordcount_and_benchmark_commands(spark, scratch, capsys):
    os.makedirs(f"{scratch}/texts")
    with open(f"{scratch}/texts/a.txt", "w", encoding="utf-8") as f:
        f.write("the cat the\nThe dog\n")
    assert cli.main(["wordcount", "--input", f"{scratch}/texts", "--top", "2"]) == 0
    rows = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert rows[0] == {"rank": 1, "word": "the", "word_count": 2}


def test_analysis_command(spark, data_root, scratch, capsys):
    listings = os.path.join(data_root, "sf0.001", "movie_listings.parquet")
    assert cli.main(["analysis", "--input", listings, "--output", f"{scratch}/out"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["outputs"]["q2_top_movies"] == 10
    assert report["audit"]["raw_count"] == report["audit"]["cleaned_count"] + report["audit"]["removed"]


def test_cli_leaves_an_active_session_running(spark, scratch):
    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.txt", "w", encoding="utf-8") as f:
        f.write("x\n")
    cli.main(["wordcount", "--input", f"{scratch}/t"])
    assert spark.range(3).count() == 3


def test_benchmark_command(spark, data_root, scratch, capsys):
    listings = os.path.join(data_root, "sf0.001", "movie_listings.parquet")
    assert cli.main(["benchmark", "--input", listings, "--output", f"{scratch}/timing"]) == 0
    record = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert record["engine"] == "spark" and record["result_rows"] > 0
    assert os.path.isdir(f"{scratch}/timing/timing")
