"""Command-line entry points, runnable with ``spark-submit`` or ``python -m reelstat``.

``analysis``   the end-to-end catalog analysis (input, output, dataset type);
``wordcount``  the ten most frequent words of a folder of text files;
``benchmark``  the timed genre means, written as a JSON timing record.

Paths may also come from the environment: ``INPUT_PATH``, ``OUTPUT_PATH`` and
``DATASET_TYPE`` for the analysis, ``WORDCOUNT_INPUT_PATH`` for the word
count.  Object-store access is configured from ``OBJECT_STORE_ENDPOINT``,
``OBJECT_STORE_ACCESS_KEY`` and ``OBJECT_STORE_SECRET_KEY`` when all three are
set (see :mod:`reelstat.sources.object_store`).
"""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys

from pyspark.sql import SparkSession

from reelstat.plans import benchmark, word_count_job
from reelstat.plans.catalog_job import DATASET_TYPE, run_catalog_analysis
from reelstat.sources.object_store import settings_from_environment


def _session(app_name: str) -> tuple[SparkSession, bool]:
    """The active session, or a new one; the flag says whether this run owns it."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active, False
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings_from_environment().items():
        builder = builder.config(key, value)
    return builder.getOrCreate(), True


def _finish(spark: SparkSession, owned: bool) -> int:
    if owned:
        spark.stop()
    return 0


def _analysis(args: argparse.Namespace) -> int:
    spark, owned = _session("reelstat-catalog-analysis")
    result = run_catalog_analysis(spark, args.input, args.output or None, args.dataset_type)
    print(json.dumps({"audit": result.audit, "outputs": result.outputs,
                      "missing_raw": result.raw_missing, "missing_standard": result.standard_missing},
                     ensure_ascii=False))
    return _finish(spark, owned)


def _wordcount(args: argparse.Namespace) -> int:
    spark, owned = _session("reelstat-word-count")
    rows = word_count_job.run_word_count(spark, args.input, args.top).collect()
    print(json.dumps([r.asDict() for r in rows], ensure_ascii=False))
    return _finish(spark, owned)


def _benchmark(args: argparse.Namespace) -> int:
    spark, owned = _session("reelstat-benchmark")
    record = benchmark.time_genre_means(spark, args.input, args.output or None)
    print(json.dumps(record, ensure_ascii=False))
    return _finish(spark, owned)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelstat", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("analysis", help="end-to-end catalog analysis")
    a.add_argument("--input", default=os.environ.get("INPUT_PATH"), required="INPUT_PATH" not in os.environ)
    a.add_argument("--output", default=os.environ.get("OUTPUT_PATH", ""))
    a.add_argument("--dataset-type", default=os.environ.get("DATASET_TYPE", DATASET_TYPE))
    a.set_defaults(run=_analysis)
    w = sub.add_parser("wordcount", help="ten most frequent words of text files")
    w.add_argument("--input", default=os.environ.get("WORDCOUNT_INPUT_PATH"),
                   required="WORDCOUNT_INPUT_PATH" not in os.environ)
    w.add_argument("--top", type=int, default=10)
    w.set_defaults(run=_wordcount)
    b = sub.add_parser("benchmark", help="timed genre means")
    b.add_argument("--input", default=os.environ.get("INPUT_PATH"), required="INPUT_PATH" not in os.environ)
    b.add_argument("--output", default=os.environ.get("OUTPUT_PATH", ""))
    b.set_defaults(run=_benchmark)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = parser().parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
