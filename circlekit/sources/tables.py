"""Load the raw tables from a folder of Parquet files with declared schemas.

A folder holds one ``<name>.parquet`` per table.  Reading with the declared
schema (instead of the file footer's) keeps the job's types fixed even if a
writer upstream changes them, and Parquet still gets filter pushdown and
column pruning from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circlekit.sources import schemas
from circlekit.sources.sinks import is_folder


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def stream_files(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    """``source`` folder and ``files`` pattern that stream one raw table.

    A table is a folder of part files or a single file; a stream reads folders
    only, so a single file is picked from its parent by name.
    """
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return {"source": path, "files": "*"}
    return {"source": base_dir, "files": path.rsplit("/", 1)[1]}


def friend_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "friend_lists")


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "profiles")


def businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "businesses")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "reviews")


def reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "reviewers")
