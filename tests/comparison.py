"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "movie_listings", "movie_feed", "corpus_lines", "kv_writes", "kv_reads", "counter_hits",
)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def normalize(rows, digits: int = 10):
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, digits: int = 10, ordered: bool = False) -> str | None:
    """None when equal (as multisets, or in order), else a short description."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows, digits), normalize(d_rows, digits)
    if ordered:
        if a != b:
            for i, (x, y) in enumerate(zip(a, b)):
                if x != y:
                    return f"row {i} differs: spark {x} vs duckdb {y}"
            return f"row counts differ: {len(a)} vs {len(b)}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_s = list((ca - cb).elements())[:3]
        only_d = list((cb - ca).elements())[:3]
        return f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
    return None
