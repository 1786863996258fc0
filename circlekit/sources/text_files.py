"""The five raw text files: splitting, checking and typing their lines.

Lines come as a DataFrame with ``file`` (friends, profiles, businesses,
reviews or reviewers) and ``line``.  A line that cannot be used gets a reason
and is set aside; the others become the raw tables of
:mod:`circlekit.sources.schemas`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlekit.functions.cleaning import DECIMAL_TOKEN, star_value
from circlekit.sources import schemas

#: Per file: separator pattern, fields that are kept, fields that a line needs.
LAYOUTS = {
    "friends": ("\t+", 2, 1),
    "profiles": (",", 10, 4),
    "businesses": ("::", 3, 3),
    "reviews": ("::", 4, 4),
    "reviewers": ("::", 3, 3),
}
#: The raw table that each file fills.
TABLES = {"friends": "friend_lists", **{name: name for name in LAYOUTS if name != "friends"}}


def read_text_files(spark: SparkSession, paths: dict[str, str | list[str]]) -> DataFrame:
    """``file`` and ``line`` of text files; ``paths`` has one or many per kind of file."""
    frames = [spark.read.text(path).select(F.lit(file).alias("file"), F.col("value").alias("line"))
              for file, path in paths.items()]
    return reduce(DataFrame.unionByName, frames)


def _fields(line: Column, separator: str, most: int) -> Column:
    """The line's fields without empty ones at the end, at most ``most``."""
    fields = F.split(line, separator)
    empty_end = F.array_position(F.transform(F.reverse(fields), lambda f: f != ""), True) - 1
    kept = F.when(empty_end < 0, 0).otherwise(F.size(fields) - empty_end)
    return F.slice(fields, F.lit(1), F.least(kept, F.lit(most)).cast("int"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason`` to every line that is not blank.

    ``reason`` is the first that applies: ``short`` (too few fields),
    ``bad_id`` (a member id that is not digits alone, or another id that is
    empty), ``bad_stars`` (no rating from 1 to 5); null for usable lines.
    """
    fields, short = F.lit(None), F.lit(False)
    for file, (separator, most, least) in LAYOUTS.items():
        this = F.col("file") == file
        fields = F.when(this, _fields(F.col("line"), separator, most)).otherwise(fields)
        short = short | (this & (F.size("fields") < least))
    file, at = F.col("file"), lambda i: F.get("fields", F.lit(i))
    bad_id = (
        F.when(file.isin("friends", "profiles"), ~at(0).rlike(DECIMAL_TOKEN))
        .when(file == "reviews", (at(1) == "") | (at(2) == ""))
        .otherwise(at(0) == "")
    )
    reason = (
        F.when(short, "short").when(bad_id, "bad_id")
        .when((file == "reviews") & star_value(at(3)).isNull(), "bad_stars")
    )
    return lines.where(F.col("line").rlike(r"\S")).withColumn("fields", fields).withColumn("reason", reason)


def typed_table(split: DataFrame, file: str) -> DataFrame:
    """The usable lines of one file as its raw table.

    Entries of a friend list that are not digits alone are left out.  Member
    ids beyond 64 bits become null and are left out as well.
    """
    schema = schemas.TABLES[TABLES[file]]
    columns = [F.get("fields", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    table = split.where((F.col("file") == file) & F.col("reason").isNull()).select(*columns)
    if file == "friends":
        ids = F.filter(F.split("friends", ","), lambda t: t.rlike(DECIMAL_TOKEN))
        table = table.withColumn("friends", F.concat_ws(",", ids))
    return table.where(F.col(schema[0].name).isNotNull())


def store_text_files(lines: DataFrame, folder: str) -> None:
    """Write the five raw tables and a ``quarantine`` table of rejected lines to ``folder``."""
    split = split_lines(lines)
    for file, table in TABLES.items():
        typed_table(split, file).write.parquet(f"{folder}/{table}.parquet")
    split.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/quarantine.parquet")
