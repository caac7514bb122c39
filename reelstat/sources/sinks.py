"""Writers for the clean catalog (Parquet) and for reports (one CSV file)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstat.sources.readers import TIMESTAMP_FORMAT


def output_path(base: str | None, name: str) -> str | None:
    """``<base>/<name>``, or None when no output location is given."""
    if not base:
        return None
    return base.rstrip("/") + "/" + name


def write_parquet(df: DataFrame, base: str | None, name: str) -> str | None:
    """Write ``df`` as the Parquet folder ``<base>/<name>``, replacing it.

    Returns the folder, or None (and writes nothing) without ``base``.
    """
    path = output_path(base, name)
    if path is not None:
        df.write.mode("overwrite").parquet(path)
    return path


def write_single_csv(df: DataFrame, base: str | None, name: str) -> str | None:
    """Write a small report as one headed CSV file in ``<base>/<name>``.

    Fields that need it are quoted with doubled quotes, padding is kept and an
    empty string is written quoted so that it stays distinct from NULL.  The
    report is gathered into one task (``coalesce(1)`` keeps a sorted report's
    order), so use it for reports, not for tables.
    """
    path = output_path(base, name)
    if path is not None:
        (
            df.coalesce(1)
            .write.mode("overwrite")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    return path
