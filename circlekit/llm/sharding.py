"""Placing rows on a tree of regions, racks and shards by weighted hash draws.

At each level every child draws a number from a hash of the row's key and the
child's name, scaled by the child's weight, and the least draw wins; a child
is thus chosen in proportion to its weight.  A draw depends on nothing but
that child, so when weights change, rows move only into subtrees that gained
weight or out of subtrees that lost it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


@dataclass(frozen=True)
class Topology:
    """A tree of shards.  Names and shard numbers are unique across the tree."""

    tree: Tree

    @staticmethod
    def even(regions: int, racks: int, shards: int) -> Topology:
        """``regions`` regions of ``racks`` racks of ``shards`` shards, all of weight 1."""
        number = iter(range(regions * racks * shards))
        return Topology({
            f"region{r}": {f"rack{r}.{k}": {next(number): 1.0 for _ in range(shards)}
                           for k in range(racks)}
            for r in range(regions)
        })

    def with_shard_in_new_region(self, weight: float = 1.0) -> Topology:
        """One more shard, in a region of its own.

        No existing subtree changes weight, so rows move to the new shard only.
        """
        shard = 1 + max(s for racks in self.tree.values() for row in racks.values() for s in row)
        name = len(self.tree)
        return Topology(self.tree | {f"region{name}": {f"rack{name}.0": {shard: weight}}})


def _least_draw(key: str, weights: dict) -> Column:
    """The child of ``weights`` with the least draw for the row's ``key``."""
    draws = []
    for child, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(str(child))), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(uniform) / float(weight)).alias("draw"),
                              F.lit(child).alias("child")))
    return (draws[0] if len(draws) == 1 else F.least(*draws))["child"]


def _descend(chosen: str, options: dict[str, Column]) -> Column:
    column = F.lit(None)
    for name, pick in options.items():
        column = F.when(F.col(chosen) == name, pick).otherwise(column)
    return column


def place(rows: DataFrame, key: str, topology: Topology, name: str = "shard") -> DataFrame:
    """Add the shard number of each row in column ``name``.

    Rows with equal keys share a shard; null keys count as one key.  The
    result depends on the key and the topology alone, so reruns agree.
    """
    region, rack = f"__{name}_region", f"__{name}_rack"
    load = {r: {k: sum(row.values()) for k, row in racks.items()}
            for r, racks in topology.tree.items()}
    return (
        rows.withColumn(region, _least_draw(key, {r: sum(k.values()) for r, k in load.items()}))
        .withColumn(rack, _descend(region, {r: _least_draw(key, k) for r, k in load.items()}))
        .withColumn(name, _descend(rack, {k: _least_draw(key, row)
                                          for racks in topology.tree.values()
                                          for k, row in racks.items()}).cast("int"))
        .drop(region, rack)
    )


def write_shards(placed: DataFrame, path: str, shard: str = "shard") -> None:
    """Write the rows as Parquet, one folder per shard below ``path``."""
    placed.write.partitionBy(shard).parquet(path)
