"""Mixing sources to target weights without sorting any documents.

Every document has a hash.  Per source, the words of all documents are summed
by hash bucket; the running sum shows the bucket in which the source's budget
ends, and only that bucket is split further, until the budget ends at a single
document.  Selecting documents is then a comparison of their hash with a
threshold.  These thresholds are nested: those of a larger budget lie behind those
of a smaller one.  The words still missing in front of a long document are offered, in
the same way, to the shorter documents behind it; these few can make room for
the long one when the budget grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.llm.common import materialize

HASH_BITS = 48
LEVEL_BITS = 12
SALTS = 64


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def weighted_targets(sizes: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``.

    The sources, by code point and null last, weigh ``weights`` in turn, over
    and over, and share the words of all of them.  No target exceeds
    ``most_repeats`` times its source's size; what that frees goes to the
    others by weight.  Works on one row per source, in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))
    everything = Window.partitionBy()
    # Sources reach their cap in the order of cap / weight.  The level is the
    # number of words per unit of weight once the sources before are capped.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    capped, weight = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("cap", "weight"))
    return (
        ranked.withColumn("cap", F.col("source_size") * F.lit(most_repeats))
        .withColumn("level", (F.sum("source_size").over(everything) - capped)
                    / (F.sum("weight").over(everything) - weight))
        .withColumn("target", F.least(F.col("cap").cast("double"),
                                      F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _with_facts(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Documents with the facts of their source; ``facts`` calls the source ``s``.

    One source can hold much of the table, so its documents are dealt over
    ``SALTS`` keys and its facts, a single row, are repeated for each.
    """
    facts = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod("h", F.lit(SALTS)).cast("int")
    return docs.join(facts, F.col("source").eqNullSafe(F.col("s")) & (salt == F.col("salt"))).drop("salt")


def _budget_ends(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget ends among the documents offered to it.

    ``budgets`` has ``source``, ``budget``, ``first`` and ``longest``:
    documents with a hash from ``first`` on and at most ``longest`` words are
    offered, in hash order.  Adds ``last`` (those below it fit), ``left``
    (words then missing) and ``next_size`` (words of the document that did not
    fit; null if all fitted).
    """
    state = budgets.select(
        "*", F.col("first").alias("low"), F.lit(1 << HASH_BITS).alias("high"),
        F.col("budget").alias("left"), F.lit(None).cast("bigint").alias("next_size"),
        F.lit(True).alias("open"),
    )
    for low_bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        searched = state.where("open").select(
            F.col("source").alias("s"), "low", "high", "longest", F.col("left").alias("budget_left"))
        running = Window.partitionBy("source").orderBy("bucket")
        ends = (
            _with_facts(docs, searched)
            .where("h >= low and h < high and size <= longest")
            .groupBy("source", F.shiftright("h", low_bits).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("h").alias("least"), F.max("h").alias("most"),
                 F.max("budget_left").alias("budget_left"))
            .withColumn("sum", F.sum("words").over(running))
            .groupBy(F.col("source").alias("s"))
            .agg(F.max("sum").alias("offered"),
                 F.min(F.when(F.col("sum") > F.col("budget_left"),
                              F.struct("bucket", "least", "most", "words", "sum"))).alias("end"))
        )
        step = state.join(ends, F.col("open") & F.col("source").eqNullSafe(F.col("s")), "left")
        ended, single = F.col("end").isNotNull(), F.col("end.least") == F.col("end.most")
        state = materialize(step.select(
            *budgets.columns,
            F.when(ended, F.col("end.least")).when(F.col("open"), F.col("high"))
            .otherwise(F.col("low")).alias("low"),
            F.when(ended, F.col("end.most") + 1).otherwise(F.col("high")).alias("high"),
            (F.col("left") - F.when(ended, F.col("end.sum") - F.col("end.words"))
             .otherwise(F.coalesce("offered", F.lit(0)))).alias("left"),
            F.when(single, F.col("end.words")).otherwise(F.col("next_size")).alias("next_size"),
            F.coalesce(~single, F.lit(False)).alias("open"),
        ))
        if state.where("open").isEmpty():
            break
    return state.withColumnRenamed("low", "last").drop("high", "open")


def select_words(
    docs: DataFrame, targets: DataFrame, closeness: float = 0.002, most_rounds: int = 6
) -> DataFrame:
    """How often each document is taken to come near its source's target.

    ``docs`` has ``id``, ``source``, ``size`` and ``h`` (a hash of
    ``HASH_BITS`` bits) and is read several times; ``targets`` comes from
    :func:`weighted_targets`.  Every document is taken target // source_size
    times, and the hash decides which are taken once more.  Rounds for shorter
    documents end when every source is within ``closeness`` of its target; after
    ``most_rounds`` of them the remaining distance stands.  Adds
    ``source_size``, ``target``, ``times`` and ``missing``, the words that the source
    falls short of its target in the end (less than 0: those beyond it).
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = materialize(
        targets.withColumn("whole", F.coalesce(whole, F.lit(0)))
        .withColumn("budget", F.round(F.col("target") - F.col("whole") * F.col("source_size"))
                    .cast("bigint"))
    )
    open_ = targets.where("budget > 0").select(
        "source", "target", "budget", F.lit(0).cast("bigint").alias("first"),
        F.lit((1 << 62)).alias("longest"))
    taken = []
    for round_ in range(most_rounds):
        ends = _budget_ends(docs, open_)
        # The document at which the budget ends is taken if that comes nearer.
        over = F.col("next_size") - F.col("left")
        take_it = F.col("next_size").isNotNull() & (over < F.col("left")) & (
            (over <= F.col("target") * closeness) | F.lit(round_ == most_rounds - 1))
        taken.append(ends.select(
            "source", "first", "longest", (F.col("last") + take_it.cast("int")).alias("last"),
            F.lit(round_).alias("round"), F.when(take_it, -over).otherwise(F.col("left")).alias("missing")))
        open_ = ends.where(~take_it & F.col("next_size").isNotNull()
                           & (F.col("left") > F.col("target") * closeness)).select(
            "source", "target", F.col("left").alias("budget"), (F.col("last") + 1).alias("first"),
            F.col("left").alias("longest"))
        if open_.isEmpty():
            break
    rules = taken[0]
    for more in taken[1:]:
        rules = rules.unionByName(more)
    rules = rules.groupBy("source").agg(
        F.collect_list(F.struct("first", "last", "longest")).alias("rules"), F.max_by("missing", "round").alias("missing"))
    facts = targets.join(rules.withColumnRenamed("source", "r"),
                         F.col("source").eqNullSafe(F.col("r")), "left").drop("r", "budget")
    facts = facts.withColumnRenamed("source", "s")
    once_more = F.exists("rules", lambda r: (F.col("h") >= r["first"]) & (F.col("h") < r["last"])
                         & (F.col("size") <= r["longest"]))
    return _with_facts(docs, facts).select(
        *docs.columns, "source_size", "target",
        (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("bigint").alias("times"),
        F.coalesce("missing", F.lit(0)).alias("missing"),
    )


def mix_sources(
    docs: DataFrame, weights: list[float], most_repeats: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Decide how often each document enters a mix of the given source weights.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (the source's), ``times`` and ``missing`` (words that the source's documents taken
    fall short of the target), one row per document.  Null texts have size
    0; null is a source of its own; documents that share an id are taken or
    left together.  An empty table gives no rows.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - HASH_BITS).alias("h"),
    ))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return select_words(sized, weighted_targets(sizes, weights, most_repeats)).drop("h")
