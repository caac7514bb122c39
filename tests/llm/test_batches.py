"""Columns computed an Arrow batch at a time."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelstat.llm import batches


def test_a_worker_gives_back_what_a_batch_took(monkeypatch):
    returned = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: returned.append(1)))
    table = SimpleNamespace(schema=StructType([StructField("text", StringType())]), mapInArrow=lambda run, schema: run)
    run = batches.add_columns(table, "text", {"n": LongType()}, lambda: lambda texts: [pa.array([len(t) for t in texts.to_pylist()])])
    whole = [pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"]) for texts in (["a", "bc"], [], ["def"])]
    assert [n for batch in run(iter(whole)) for n in batch.column("n").to_pylist()] == [1, 2, 3]
    assert len(returned) == 3
