"""Joins on keys of which some hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_uneven(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which an aggregation by ``key`` has made one row per key.

    A key can hold a large share of ``rows``.  Adaptive execution splits such a
    partition, but only if both sides are shuffled for the join, and Spark would
    leave ``facts`` where the aggregation put them.  A second, equal key makes it
    shuffle them too.
    """
    again = f"{key}_again"
    return rows.withColumn(again, F.hash(key)).join(facts.withColumn(again, F.hash(key)), [key, again]).drop(again)


#: Words of 64 bits in a bitmap of a set.
WORDS = 4


def bitmap_word(token: Column, word: int) -> Column:
    """What a token adds to a ``word`` of its set's bitmap, to be combined by exclusive or."""
    bit = F.pmod(F.xxhash64(token), F.lit(64 * WORDS)).cast("int")
    return F.when(F.floor(bit / 64) == word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)).otherwise(
        F.lit(0).cast("bigint"))


def may_overlap(a: Column, b: Column, size_a: Column, size_b: Column, threshold: float) -> Column:
    """False only for sets whose Jaccard similarity is below ``threshold``, told from their bitmaps.

    Each bit in which the bitmaps differ stands for at least one token that only one of the
    sets has (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems 2020).
    """
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(WORDS)), F.lit(0))
    return differing <= (size_a + size_b) * ((1 - threshold) / (1 + threshold)) + 1e-9


def pairs_within(rows: DataFrame, group: str, item: str, a: str, b: str, block: int = 500) -> DataFrame:
    """All pairs ``a`` < ``b`` of items that share a ``group``, one row per group.

    ``rows`` holds each (group, item) once.  The items of a large group are
    dealt over blocks of about ``block``, and blocks are joined with blocks, so
    its pairs are spread over many tasks and none holds more than two blocks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own, met = F.pmod(F.xxhash64(item), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = rows.join(sizes, group).select(
        F.col(group).alias("shared_group"), F.col(item).alias("item"), own.alias("own"), F.explode(met).alias("met")
    )
    # Both sides of the join are dealt alike, so Spark shuffles them once.  The
    # number of partitions is stated because adaptive execution would merge them
    # by their size, which says little about the number of pairs.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = lambda name, block: dealt.select(
        "shared_group", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
        F.col("own").alias(block), F.col("item").alias(name)).repartition(tasks, "shared_group", "low", "high")
    return (
        side(a, "block_a").join(side(b, "block_b"), ["shared_group", "low", "high"])
        .where((F.col(a) < F.col(b)) & ((F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b"))))
        .select("shared_group", a, b)
    )
