"""Helpers that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlekit.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for narrow tables that several later steps read.  The files are in
    ``spark.checkpoint.dir``, so losing an executor loses nothing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4_000_000):
    """Yield Arrow tables cut from ``batches`` with about ``limit`` bytes of ``text`` each.

    A single longer text forms a slice of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = pc.fill_null(pc.binary_length(table[text]), 0).to_numpy()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield table.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < table.num_rows:
            yield table.slice(start)


def number_rows(
    rows: DataFrame, group: str, order: str, name: str, rows_per_part: int = 50_000
) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    A group can hold most of the table, so no task numbers a whole group: its
    rows are split by a hash of ``order`` into parts of about
    ``rows_per_part``, the parts are counted, and each part's rows are
    numbered from where the parts before it end.  ``rows`` is evaluated
    twice, the first time for the two named columns only.
    """
    part, before = f"__{name}_part", f"__{name}_before"
    ids = rows.select(group, order)
    parts = max(1, math.ceil(ids.count() / rows_per_part))
    split = F.pmod(F.xxhash64(order), F.lit(parts)).cast("int")
    counts = ids.groupBy(group, split.alias(part)).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("__group"), F.col(part).alias("__part"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before),
    )
    placed = rows.withColumn(part, split)
    placed = placed.join(
        starts, placed[group].eqNullSafe(starts["__group"]) & (placed[part] == starts["__part"])
    )
    within = Window.partitionBy(group, part).orderBy(order)
    return placed.withColumn(
        name, (F.col(before) + F.row_number().over(within) - 1).cast("bigint")
    ).drop(part, before, "__group", "__part")
