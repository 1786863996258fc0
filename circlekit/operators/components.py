"""Connected components of any graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlekit.operators.pairs import join_uneven
from circlekit.session import checkpoint_dir, stored


def _star(pairs: DataFrame) -> DataFrame:
    """Every node of ``pairs`` (node, other) with the least of itself and its others."""
    return pairs.groupBy("node").agg(F.least(F.min("node"), F.min("other")).alias("least"))


def component_ids(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least node id) of every node in an edge table.

    Alternates two steps, each a grouping and a join on one node: link larger
    neighbours to the least neighbour, then smaller neighbours and the node
    itself to the least (Kiveris et al., "Connected components in MapReduce and
    beyond", SoCC 2014).  The number of rounds grows with the logarithm of the
    graph's diameter, and the table never grows beyond its first size.  Runs
    until nothing changes.  Edges with a null end are ignored; a node whose
    only edge leads to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    loops = nodes.where("node = other").select("node", F.col("node").alias("component"))
    # Each edge is held once, from the larger to the smaller node.
    links = stored(nodes.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            join_uneven(both, _star(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        small = (
            join_uneven(large, _star(large), "node")
            .select(F.explode(F.array(F.struct(F.col("node").alias("node"), F.col("least").alias("other")),
                                      F.struct(F.col("other").alias("node"), F.col("least").alias("other")))
                              ).alias("edge"))
            .select("edge.*").where("node <> other").distinct()
        )
        links = stored(small)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            break
        state = now
    found = links.select("node", F.col("other").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component")
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
