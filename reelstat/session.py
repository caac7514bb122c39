"""Session-level locations: the shared checkpoint folder and job work folders.

Jobs that must cut lineage (to pin a range partitioning, or to survive the loss
of executors) checkpoint into the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, since there the driver's disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session has no shared checkpoint folder configured."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_location(spark: SparkSession) -> str:
    """The session's checkpoint folder, activating ``spark.checkpoint.dir``.

    Raises :class:`MissingCheckpointDir` on a cluster where neither the
    context nor the configuration names one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstat-checkpoint-"))
    else:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3A, ...)"
        )
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    base = checkpoint_location(spark).rstrip("/")
    return f"{base}/reelstat-work/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


class WorkTables:
    """Tables that a job of many steps writes down between them, in the shared work area.

    As a context it has Spark remove each step's shuffle files when the step is
    done, since later steps start from the tables.  Tables are removed as soon
    as they are dropped, at the latest when the context ends, but for those kept.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder = spark, work_location(spark, name)
        self.written: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> WorkTables:
        self.before = self.spark.conf.get(self.CLEANUP, None)
        self.spark.conf.set(self.CLEANUP, "true")
        return self

    def __exit__(self, *_: object) -> None:
        if self.before is None:
            self.spark.conf.unset(self.CLEANUP)
        else:
            self.spark.conf.set(self.CLEANUP, self.before)
        for table, _ in list(self.written):
            self.drop(table)

    def write(self, rows: DataFrame, kept: bool = False) -> DataFrame:
        """``rows`` written down and read back; a table that is ``kept`` outlives the context."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        if not kept:
            self.written.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that no later step reads."""
        for one, location in self.written:
            if one is table:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.written = [(one, location) for one, location in self.written if one is not table]
