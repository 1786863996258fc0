"""Writers: delimited text reports, keyed tables and published snapshots.

Delimited text is written with ``write.text`` over one ``concat_ws`` column:
no header, no quoting, nulls as empty fields, one file per partition unless
a single file is asked for.

Keyed tables that must be updated in place (upserts, streaming results) are
kept as numbered snapshots ``<table>/v=<n>.<attempt>``.  A snapshot is written
in full by one Spark job, and Spark's file committer leaves ``_SUCCESS`` only
once the job commits, so readers take the highest committed snapshot and never
see a half-written one.  Running step ``n`` again writes a new attempt and
never touches a committed one; a failed step leaves the table as it was.

A large table of which each step changes a part publishes only that part.  Its
rows are then those of the newest snapshot that has their key
(:func:`read_latest`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _text(col: str, dtype: str) -> Column:
    c = F.col(col)
    if dtype.startswith("array"):
        c = F.concat_ws(",", c.cast("array<string>"))
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` column per row: the fields as text joined by ``sep``."""
    fields = [_text(name, dtype) for name, dtype in df.dtypes]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    single_file: bool = False,
    order_by: list | None = None,
) -> None:
    """Write ``df`` as delimited text lines under ``path``, which must not exist yet.

    With ``order_by`` the lines are globally sorted: a range-partitioned sort
    keeps part files in order, or one sorted file with ``single_file``.  Rows
    are computed in parallel and only then sent to the task that writes one.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    lines = delimited_lines(out, sep)
    lines.write.text(path)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_table(df: DataFrame, path: str, key: list[str] | None = None) -> None:
    """Write a new Parquet table; with ``key``, rows are hash-clustered and sorted by it.

    Clustering by key puts each key's rows in one file and sorting gives the
    files tight min/max statistics, so lookups by key skip most row groups.
    """
    out = df.repartition(*key).sortWithinPartitions(*key) if key else df
    out.write.parquet(path)


# --- numbered snapshots -----------------------------------------------------


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    fs, root, _ = _jvm_fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def attempts(spark: SparkSession, table: str, committed: bool = True) -> list[tuple[int, int]]:
    """(version, attempt) of the snapshots below ``table``, ascending."""
    named = [re.fullmatch(r"v=(\d+)\.(\d+)", name) for name in subfolders(spark, table)]
    found = sorted((int(m.group(1)), int(m.group(2))) for m in named if m)
    return [v for v in found if not committed or path_exists(spark, f"{snapshot_path(table, *v)}/_SUCCESS")]


def snapshot_path(table: str, version: int, attempt: int = 0) -> str:
    return f"{table.rstrip('/')}/v={version}.{attempt}"


def latest_snapshot(
    spark: SparkSession, table: str, before: int | None = None
) -> tuple[int, int] | None:
    """(version, attempt) of the newest committed snapshot, or None."""
    found = [v for v in attempts(spark, table) if before is None or v[0] < before]
    return found[-1] if found else None


def read_snapshot(
    spark: SparkSession, table: str, schema, before: int | None = None
) -> DataFrame:
    """The latest committed snapshot (optionally older than ``before``), or empty."""
    found = latest_snapshot(spark, table, before)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(table, *found))


def next_attempt(spark: SparkSession, table: str, version: int) -> str:
    """Unused folder for a new attempt at snapshot ``version``."""
    earlier = [a for v, a in attempts(spark, table, committed=False) if v == version]
    return snapshot_path(table, version, 1 + max(earlier, default=-1))


def publish_snapshot(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as a new attempt at snapshot ``version``; it counts once it commits."""
    df.write.parquet(next_attempt(df.sparkSession, table, version))


def read_parts(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all committed snapshots, with the ``version`` that brought them; one attempt of each counts."""
    newest = {v: a for v, a in attempts(spark, table) if before is None or v < before}
    if not newest:
        return spark.createDataFrame([], f"{schema}, version bigint")
    version = F.regexp_extract("_metadata.file_path", r"/v=(\d+)\.\d+/[^/]*$", 1).cast("bigint")
    return spark.read.schema(schema).parquet(
        *[snapshot_path(table, *found) for found in newest.items()]).select("*", version.alias("version"))


def read_latest(spark: SparkSession, table: str, schema: str, key: str, before: int | None = None) -> DataFrame:
    """For every value of ``key``, the rows of the newest snapshot that has it."""
    newest = F.max("version").over(Window.partitionBy(*key.split()))
    return read_parts(spark, table, schema, before).withColumn("newest", newest).where(
        "version = newest").drop("version", "newest")
