"""Readers for catalog files and text corpora.

Parquet is the format to use at scale: columnar, splittable, with filter and
column pushdown.  CSV exports with quoted multi-line records cannot be split
inside a file, so such input should arrive as many files; each file is then
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Timestamps are written and read with microseconds and an explicit offset, so
# a round trip through text keeps the exact instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".deflate", ".lz4", ".snappy")


def format_for_path(path: str) -> str:
    """Pick the reader from the path: 'parquet', 'json' or 'csv'.

    On the lower-cased path: Parquet if it ends in '.parquet' or contains
    '.parquet/'; otherwise JSON by the same test with '.json' (also '.jsonl'
    and '.ndjson'); otherwise CSV.  A compression suffix is ignored.
    """
    lower = path.lower().rstrip("/")
    for suffix in _COMPRESSED_SUFFIXES:
        if lower.endswith(suffix):
            lower = lower[: -len(suffix)]
    lower_dir = path.lower()
    if lower.endswith(".parquet") or ".parquet/" in lower_dir:
        return "parquet"
    for ext in (".json", ".jsonl", ".ndjson"):
        if lower.endswith(ext) or f"{ext}/" in lower_dir:
            return "json"
    return "csv"


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read headed CSV: quoted fields, doubled quotes, records spanning lines.

    Padding inside fields is kept.  With ``schema`` the columns get those
    types, are found by their header and come in the schema's order; without it every column is read as
    text, which loses nothing.  ``multi_line=False`` makes large single files
    splittable when no record spans lines.

    An unquoted empty field is NULL and a quoted one (``""``) is the empty
    string, the way Spark writes them; ``empty_as_null=True`` reads both as
    NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    if not empty_as_null:
        # A null marker that never occurs in text: only a truly empty field is NULL.
        reader = reader.option("nullValue", "\u0000")
    if schema is None:
        return reader.csv(path)
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    headers = reader.csv(path).columns
    if missing := [field.name for field in wanted if field.name not in headers]:
        raise ValueError(f"columns not in the header of {path}: {missing}; it has {headers}")
    # Spark applies a schema by position, so it gets the file's own order, and checks it in every file.
    types = {field.name: field.dataType for field in wanted}
    in_file = StructType([StructField(name, types.get(name, StringType())) for name in headers])
    return reader.schema(in_file).option("enforceSchema", False).csv(path).select(*["`" + name.replace("`", "``") + "`" for name in wanted.names])


def read_catalog_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines, one object per line; absent keys are NULL.

    With ``schema`` the columns get those types; otherwise they are inferred.
    """
    reader = spark.read.option("multiLine", False).option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str | None = None) -> DataFrame:
    """Read a catalog with the format named by ``fmt`` or chosen from ``path``."""
    fmt = fmt or format_for_path(path)
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "json":
        return read_catalog_json(spark, path, schema)
    if fmt == "csv":
        return read_catalog_csv(spark, path, schema)
    raise ValueError(f"unknown format {fmt!r}; expected parquet, json or csv")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``value``.

    Only a line feed ends a line (a trailing carriage return stays in the
    value); files are split across tasks at line boundaries.  Sub-folders
    are read too, and folder names never become columns.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", True)
        .text(path)
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def inventory(spark: SparkSession, paths: list[str]) -> DataFrame:
    """For each path: the format chosen from it and the number of rows read.

    One small count job per path; the result has one row per path.
    """
    rows = []
    for path in paths:
        fmt = format_for_path(path)
        rows.append((path, fmt, read_dataset(spark, path, fmt=fmt).count()))
    return spark.createDataFrame(rows, "path string, format string, row_count bigint")
