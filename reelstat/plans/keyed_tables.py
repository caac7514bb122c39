"""Keyed tables on plain Parquet that can be updated by key and never lose one.

A keyed table is partitioned into ``bucket=<n>`` folders by a hash of its key
(and, if wished, into days); the number of buckets is fixed when the table is
created, by default the session's shuffle partitions, so it follows how the
cluster is sized.  Writes use Spark's ``rebalance`` hint on the partition
columns: small partitions come out as about one file each, and adaptive
execution splits a partition that a hot key makes large over several tasks.

No write touches a file that readers use.  It puts the partitions it changes
into a ``version=...`` folder of its own, beside the old ones, and then switches
the table in one step: the next numbered file in ``_versions`` says which folder
holds each partition.  A job that stops before that leaves the table as it was,
one that stops later has done its work.  An upsert reads only the partitions
that its updates touch, and applying the same updates twice gives the same
table, which is what makes streaming micro-batches safe to replay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.session import default_parallelism

BUCKET = "bucket"
DAY = "day"
DEFAULT_BUCKETS = None
VERSION = "version"
#: What Spark calls the partition of rows without a value in the column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Version folders that this process wrote; it removes them once they are out of use, and no others.
_written: set[str] = set()


class BucketMismatch(ValueError):
    """An upsert asked for a bucket count other than the table's."""


class ConcurrentWrite(RuntimeError):
    """Two jobs changed a table at once; the second one's changes aren't in it."""


def bucket_of(key_cols: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key_cols]), F.lit(buckets)).cast("int")


def day_of(ts: Column | str) -> Column:
    """UTC day number of a timestamp (days since 1970-01-01), whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def _partitioned(df: DataFrame, bucket_cols: Sequence[str], buckets: int, day_col: str | None) -> DataFrame:
    out = df.withColumn(BUCKET, bucket_of(bucket_cols, buckets))
    if day_col:
        out = out.withColumn(DAY, day_of(day_col))
    return out


@dataclass(frozen=True)
class Contents:
    """What a table consists of: its columns, and the version that holds each partition."""

    number: int
    buckets: int
    columns: dict
    parts: dict[str, str]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _contents(spark: SparkSession, path: str) -> Contents | None:
    """The table's current contents, None if there is no table."""
    fs, pattern = _fs_path(spark, f"{path.rstrip('/')}/_versions/*.json")
    found = fs.globStatus(pattern)
    if not found:
        return None
    latest = fs.open(max((status.getPath() for status in found), key=lambda file: file.getName()))
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(latest, "UTF-8")
    latest.close()
    return Contents(**json.loads(text))


def _switch(spark: SparkSession, path: str, contents: Contents) -> None:
    """Make ``contents`` the current ones, by a rename, so that no reader sees half of them."""
    folder = f"{path.rstrip('/')}/_versions"
    fs, draft = _fs_path(spark, f"{folder}/{uuid.uuid4().hex}.draft")
    _, final = _fs_path(spark, f"{folder}/{contents.number:012d}.json")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(asdict(contents)).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise ConcurrentWrite(f"another job has changed {path} meanwhile")


def _write_version(rows: DataFrame, path: str, part_cols: Sequence[str]) -> dict[str, str]:
    """Write ``rows`` beside what the table holds; the partitions written and their version."""
    spark, version = rows.sparkSession, f"v{uuid.uuid4().hex}"
    folder = f"{path.rstrip('/')}/{VERSION}={version}"
    rows.hint("rebalance", *part_cols).write.partitionBy(*part_cols).parquet(folder)
    _written.add(folder)
    fs, pattern = _fs_path(spark, folder + "".join(f"/{column}=*" for column in part_cols))
    found = (status.getPath().toString() for status in fs.globStatus(pattern) or [])
    return {part.split(f"/{VERSION}={version}/", 1)[1]: version for part in found}


def _replace(spark: SparkSession, path: str, before: Contents | None, buckets: int, schema: StructType, parts: dict[str, str]) -> None:
    """Switch to ``parts``; then remove versions of this process that neither these nor the ones before use."""
    _switch(spark, path, Contents(before.number + 1 if before else 1, buckets, schema.jsonValue(), parts))
    used = {*parts.values(), *(before.parts.values() if before else ())}
    prefix = f"{path.rstrip('/')}/{VERSION}="
    for folder in [one for one in _written if one.startswith(prefix) and one[len(prefix) :] not in used]:
        fs, unused = _fs_path(spark, folder)
        fs.delete(unused, True)
        _written.discard(folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _contents(spark, path) is not None


def table_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count recorded with the table, None if there is no table."""
    contents = _contents(spark, path)
    return contents and contents.buckets


def _read(spark: SparkSession, path: str, only: set[str] | None = None) -> DataFrame:
    """The table with its partition columns; if ``only`` names partitions, no others."""
    contents = _contents(spark, path)
    if contents is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    schema, base = StructType.fromJson(contents.columns), path.rstrip("/")
    parts = {part: version for part, version in contents.parts.items() if only is None or part in only}
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{base}/{VERSION}={version}/{part}" for part, version in parts.items()]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(schema.names)


def _resolve_buckets(spark: SparkSession, path: str, contents: Contents | None, requested: int | None) -> int:
    if contents is None:
        return requested or default_parallelism(spark)
    if requested is not None and requested != contents.buckets:
        raise BucketMismatch(f"{path} has {contents.buckets} buckets, not {requested}")
    return contents.buckets


def _newest_per_key(rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"__v_{c}") for c in value_cols]))
    picked = rows.groupBy(*key_cols).agg(best.alias("__best"))
    out = [F.col(k) for k in key_cols]
    for c in order_cols:
        out.append(F.col(f"__best.{c}").alias(c))
    for c in value_cols:
        if c not in order_cols:
            out.append(F.col(f"__best.__v_{c}").alias(c))
    return picked.select(*out)


def write_keyed_table(df: DataFrame, path: str, key_cols: Sequence[str], buckets: int | None = DEFAULT_BUCKETS) -> None:
    """Write ``df`` (one row per key) as a keyed table, replacing the whole table."""
    spark = df.sparkSession
    buckets = buckets or default_parallelism(spark)
    dealt = df.withColumn(BUCKET, bucket_of(key_cols, buckets))
    _replace(spark, path, _contents(spark, path), buckets, dealt.schema, _write_version(dealt, path, [BUCKET]))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows without the partition columns."""
    return _read(spark, path).drop(BUCKET, DAY)


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows with their ``bucket`` (and ``day``) columns, for pruning."""
    return _read(spark, path)


def append_batch(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    bucket_cols: Sequence[str],
    day_col: str,
    batch_id: int,
    buckets: int | None = DEFAULT_BUCKETS,
) -> int:
    """Append one micro-batch to a log partitioned by (bucket, day, batch_id).

    Writing the same batch again replaces its own partitions, so a replayed
    batch is not logged twice.  Returns the log's bucket count.
    """
    before = _contents(spark, path)
    buckets = _resolve_buckets(spark, path, before, buckets)
    dealt = _partitioned(rows, bucket_cols, buckets, day_col).withColumn("batch_id", F.lit(batch_id))
    kept = {part: version for part, version in (before.parts if before else {}).items() if not part.endswith(f"/batch_id={batch_id}")}
    _replace(spark, path, before, buckets, dealt.schema, kept | _write_version(dealt, path, [BUCKET, DAY, "batch_id"]))
    return buckets


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    buckets: int | None = DEFAULT_BUCKETS,
    bucket_cols: Sequence[str] | None = None,
    day_col: str | None = None,
) -> None:
    """Merge ``updates`` into the keyed table at ``path`` (created if absent).

    With ``order_cols`` a key keeps whichever row, stored or updated, is
    greatest in those columns (so a late, older update changes nothing);
    without, an update replaces the stored row.  Several updates of one key
    in ``updates`` are reduced the same way (without ``order_cols`` they must
    be one per key).  ``buckets`` only matters when the table is created.

    Rows are bucketed by ``bucket_cols`` (default: the key), which must be
    fixed for a key; with ``day_col`` the table is further partitioned by the
    UTC day of that timestamp column, so an upsert rewrites only the
    (bucket, day) partitions its rows fall in.
    """
    bucket_cols = list(bucket_cols or key_cols)
    part_cols = [BUCKET, DAY] if day_col else [BUCKET]
    before = _contents(spark, path)
    buckets = _resolve_buckets(spark, path, before, buckets)
    columns = [c for c in updates.columns]
    value_cols = [c for c in columns if c not in key_cols]
    fresh = updates.select(*columns, F.lit(1).alias("__src"))
    merge_order = list(order_cols) if order_cols else ["__src"]
    if before:
        touched = _partitioned(fresh, bucket_cols, buckets, day_col).select(*part_cols).distinct()
        stored = _read(spark, path).join(touched, part_cols, "left_semi").select(*columns, F.lit(0).alias("__src"))
        candidates = stored.unionByName(fresh)
    else:
        candidates = fresh
    merged = _newest_per_key(candidates, key_cols, merge_order, value_cols + (["__src"] if order_cols else []))
    merged = _partitioned(merged.select(*columns), bucket_cols, buckets, day_col)
    written = _write_version(merged, path, part_cols)
    _replace(spark, path, before, buckets, merged.schema, (before.parts if before else {}) | written)


def replace_rows(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    kept: Callable[[DataFrame], DataFrame],
    bucket_cols: Sequence[str],
    buckets: int | None = DEFAULT_BUCKETS,
    day_col: str | None = None,
) -> None:
    """Write ``updates`` into the keyed table at ``path`` (created if absent), in place of the rows they outdate.

    Of the stored rows in the partitions that get updates, ``kept`` picks those
    that stay.  For updates that replace whole ranges of rows this is cheaper
    than :func:`upsert`, which looks up every key.  ``updates`` are read twice
    and must be one per key; ``bucket_cols`` and ``day_col`` are those of :func:`upsert`.
    """
    part_cols = [BUCKET, DAY] if day_col else [BUCKET]
    before = _contents(spark, path)
    buckets = _resolve_buckets(spark, path, before, buckets)
    rows = _partitioned(updates, bucket_cols, buckets, day_col)
    schema = rows.schema
    if before:
        # The table's contents list its partitions, too, so these are never many.
        folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in part_cols])
        touched = {row.folder for row in rows.select(*part_cols).distinct().select(folder.alias("folder")).collect()}
        if touched & before.parts.keys():
            rows = rows.unionByName(kept(_read(spark, path, touched)).select(*rows.columns))
    written = _write_version(rows, path, part_cols)
    _replace(spark, path, before, buckets, schema, (before.parts if before else {}) | written)
