"""Exact duplicates, with frequent texts taken out before the shuffle.

A text repeated millions of times would send all its rows to one task.  A
Misra-Gries pass over the digests therefore finds every digest that may hold
more than a small share of the rows (Spark's ``freqItems`` is that counter
algorithm and misses none above its support).  Their exact counts and winning
ids, at most 1 / support rows, are broadcast, and all but the winning row of
such a text are settled where they are read.  What remains is grouped by an
ordinary shuffle on the digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.llm.common import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # In a text without multi-byte characters lower() touches A-Z only, and is
    # much faster than translate().
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def frequent_digests(digests: DataFrame, support: float) -> DataFrame:
    """Digest, row count and largest id of every digest above ``support``.

    ``digests`` has ``digest`` and ``id``.  The counters can also name some
    rarer digests; counts are exact, so keeping them is harmless.  At most
    1 / ``support`` rows.
    """
    names = digests.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest")
    )
    return (
        digests.join(F.broadcast(names), "digest")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("hot_size"), F.max("id").alias("hot_id"))
    )


def _settle(rows: DataFrame, winners: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """(rows beaten by a broadcast winner, all other rows with their group's facts)."""
    known = rows.join(F.broadcast(winners), "digest", "left")
    beaten = F.col("hot_size").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("hot_id"))
    group = Window.partitionBy("digest")
    rest = (
        known.where(~beaten)
        .withColumn("keep_id", F.max(id_col).over(group))
        .withColumn("group_size", F.coalesce("hot_size", F.count(F.lit(1)).over(group)))
        .withColumn("place", F.row_number().over(group.orderBy(F.col(id_col).desc_nulls_last())))
    )
    return known.where(beaten), rest


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row.  Texts are equal when identical
    after lower-casing A-Z; null counts as empty.  The largest id stays; if
    rows repeat an id as well as the text, exactly one of them is kept.  A
    null id loses to any other.  An empty table gives no rows; other columns
    are ignored, whatever their names.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.sha2(normalized(F.col(text_col)), 256).alias("digest")
        )
    )
    beaten, rest = _settle(digests, frequent_digests(digests, support), "id")
    return beaten.select(
        F.col("id").alias(id_col), F.col("hot_id").alias("keep_id"),
        F.col("hot_size").alias("group_size"), F.lit(False).alias("kept"),
        F.col("digest").alias("text_sha256"),
    ).unionByName(
        rest.select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            (F.col("place") == 1).alias("kept"), F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns unchanged.

    The same choice as :func:`mark_exact_copies`.  Losing copies of frequent
    texts are dropped where they are read and never shuffled.
    """
    digest = F.sha2(normalized(F.col(text_col)), 256)
    digests = materialize(docs.select(F.col(id_col).alias("id"), digest.alias("digest")))
    rows = docs.select(
        digest.alias("digest"), F.col(id_col).alias("row_id"), F.struct("*").alias("row")
    )
    _, rest = _settle(rows, frequent_digests(digests, support), "row_id")
    return rest.where("place = 1").select("row.*")
