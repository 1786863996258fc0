"""The prefix trie of conversations: which of them begin alike, and what sharing saves.

A node stands for the first ``d`` turns that some conversations have in common.
The trie is found by truncation peeling.  From its deepest turn on, every
conversation is cut back by one turn at a time; each cut leaves a shorter
conversation, which carries what was peeled off below it, and equal ones are
merged into one node.

Merging level by level would take a Spark job for every turn of the longest
conversation.  All levels are merged in one grouping instead, because what is
peeled adds up: a node counts for the smallest of its conversations, its
owner, and for no other.  Whoever owns a node also owns all that follow in the
same conversation, so one number, the first depth owned, says what a
conversation brings along when it is cut back to any depth.

Turns travel as hashes and word counts, never as text.  No step holds a whole
conversation or all conversations of a node: long ones are numbered and added
up in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.llm.common import materialize
from circlekit.llm.mixing import count_words

#: Turns of a conversation that one task adds up at a time.
PART = 4096
#: Range of conversation ids that are joined into one text before a node's ids are hashed.
ID_RANGE = 4096
NODE = ["depth", "key_a", "key_b"]


def digest_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, a hash of role and text in two halves, and ``words`` of every turn.

    Null roles and texts count as empty.  Turns without a conversation belong to
    none and are left out.
    """
    said = [F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))]
    return conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("hash_a"), F.xxhash64(F.lit(2), *said).alias("hash_b"),
        count_words(F.col(text_col)).alias("words"),
    )


def _running(rows: DataFrame, order: list[str], sums: dict[str, tuple[Column, bool]]) -> DataFrame:
    """Add running totals along every conversation, up to the row itself, and ``all_...`` totals over it.

    ``sums`` maps a new name to an expression and whether it is combined by exclusive
    or instead of addition.  A column ``part`` cuts conversations into pieces in
    order; a task adds up pieces, and then only their totals are added per conversation.
    """
    def total(value: Column, by_xor: bool) -> Column:
        return F.bit_xor(value) if by_xor else F.sum(value)

    rows = rows.select("*", *[value.alias(f"value_{name}") for name, (value, _) in sums.items()])
    pieces = rows.groupBy("conv_id", "part").agg(
        *[total(F.col(f"value_{name}"), by_xor).alias(name) for name, (_, by_xor) in sums.items()])
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "conv_id", "part",
        *[F.coalesce(total(F.col(name), by_xor).over(earlier), F.lit(0)).alias(f"before_{name}")
          for name, (_, by_xor) in sums.items()],
        *[total(F.col(name), by_xor).over(conversation).alias(f"all_{name}") for name, (_, by_xor) in sums.items()],
    )
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    def running(name: str, by_xor: bool) -> Column:
        here, before = total(F.col(f"value_{name}"), by_xor).over(within), F.col(f"before_{name}")
        return (here.bitwiseXOR(before) if by_xor else here + before).alias(name)

    kept = [name for name in rows.columns if not name.startswith("value_") and name != "part"]
    return rows.join(pieces, ["conv_id", "part"]).select(
        *kept, *[running(name, by_xor) for name, (_, by_xor) in sums.items()], *[f"all_{name}" for name in sums])


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``position``, from 1 in order of ``turn`` with nulls first, and ``length``, the conversation's turns.

    ``turns`` comes from :func:`digest_turns`.  Turns with equal numbers are ordered by
    their hash, so repeated rows follow each other.
    """
    order = ["turn", "hash_a", "hash_b"]
    spread = turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id())
    numbered = _running(materialize(spread), order, {"position": (F.lit(1), False)})
    return numbered.drop("turn").withColumnRenamed("all_position", "length")


def _join_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Ids are sorted and joined in ranges first.  The hash then reads a node's
    ranges one after the other and keeps none of them.
    """
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(name).to_pylist() for name in [*NODE, "ids"])):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield to_batch(done)
        if node:
            yield to_batch([(*node, state.hexdigest())])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("depth", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("ends", pa.string())])
    by_node = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return by_node.select(*NODE, "ids").mapInArrow(digest, "depth bigint, key_a bigint, key_b bigint, ends string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, one row each.

    ``turns`` has ``conv_id``, ``position`` (from 1 without gaps), ``hash_a``,
    ``hash_b`` and ``words``, as :func:`number_turns` returns them.
    ``conversations`` names all of them in ``conv_id``, once each, also those without
    turns; by default it is those that ``turns`` has.

    * ``conv_id``: the smallest conversation that begins with the node's turns.
    * ``depth``: the number of turns; the root has 0 and all conversations.
    * ``parent_conv_id``: ``conv_id`` of the node one turn shorter; null for the root.
    * ``n_convs``, ``n_children``: conversations that begin so, and different next turns.
    * ``n_leaves``: nodes without children in the subtree, the node itself included.
    * ``saved_tokens``: words that need no second reading if every node of the
      subtree is read once: those of its last turn, for all its conversations but one.
    * ``ends_sha256``: hash of the ids of conversations that end here, ascending,
      joined by commas.

    Without conversations there are no nodes.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    roots = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), *[
        F.lit(0).cast("bigint").alias(name) for name in ("own_a", "own_b", "words")])
    # A node's key combines hashes of its turns, each of them with its place.
    rows = turns.select(
        "conv_id", F.col("position").cast("bigint").alias("depth"),
        *[F.xxhash64(F.lit(half), "position", "hash_a", "hash_b").alias(f"own_{half}") for half in "ab"], "words",
    ).unionByName(roots).withColumn("part", F.floor(F.col("depth") / PART))
    cuts = _running(rows, ["depth"], {
        "key_a": (F.col("own_a"), True), "key_b": (F.col("own_b"), True), "read": (F.col("words"), False),
        "count": (F.lit(1), False),
    })
    cuts = materialize(cuts.select(
        "conv_id", *NODE, (F.col("read") - F.col("words")).alias("above"), F.col("all_read").alias("all_words"),
        (F.col("all_count") - 1).alias("length"),
        F.col("key_a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
    ))
    merged = cuts.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.max("length").alias("deepest"),
        *[F.max(name).alias(name) for name in ("above", "parent_a", "parent_b")])
    owned = merged.groupBy("owner").agg(
        F.min(F.struct("depth", "above", "parent_a", "parent_b")).alias("first"),
        F.max((F.col("deepest") == F.col("depth")).cast("int")).alias("leaves"),
    ).select("owner", "leaves", "first.*")
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                            F.col("key_b").alias("parent_b"), F.col("owner").alias("parent"))
    owned = owned.join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        F.col("owner").alias("conv_id"), F.col("depth").alias("owns_from"), F.col("above").alias("shared"),
        "leaves", "parent")
    owns_from = F.coalesce("owns_from", F.col("length") + 1)
    owner = owns_from <= F.col("depth")
    nodes = cuts.join(owned, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(owner & (F.col("depth") > 0), F.when(owns_from < F.col("depth"), F.col("conv_id"))
                     .otherwise(F.col("parent")))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if((owns_from <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        F.sum(F.when(owner, 0).otherwise(F.coalesce("shared", "all_words") - F.col("above"))).alias("saved_tokens"),
    )
    ends = _join_ids(cuts.where("depth = length").select("conv_id", *NODE))
    return nodes.join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
