"""Clusters of integer vectors around their means, with exact results.

Every round assigns each vector to its nearest centroid and moves the centroids
to the means of their vectors (Lloyd's algorithm).  Most vectors keep their
centroid after the first rounds, and bounds prove it without comparing them
with all centroids:

* ``upper`` is at least a vector's distance to its own centroid, and ``lower``
  at most its distance to any other.  While ``upper < lower`` nothing changes.
* When centroids move, ``lower`` has to give way.  By the triangle inequality the
  full length of a centroid's move would always do.  But all vectors of a cluster
  lie in a sphere, and seen from the moved centroid that sphere covers a limited
  angle.  In the plane through the sphere's centre and both ends of the move, this
  angle tells how much nearer the centroid can have come to any of them, which is
  mostly far less (compare Rysavy and Hamerly, "Geometric methods to accelerate
  k-means algorithms", SDM 2016).
* Vectors that the bounds leave open are compared with all centroids exactly.

Vectors never leave their partition.  Only vectors that changed their cluster
are added up, as corrections to the sums of the two clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType, StructField, StructType

from circlekit.llm.common import materialize

#: Share by which bounds are widened, far above the rounding errors in them.
SLACK = 1e-7


@dataclass
class Clusters:
    """``members`` has ``id``, ``cluster`` and ``distance`` (squared); ``centroids`` one row per cluster."""

    members: DataFrame
    centroids: np.ndarray


@dataclass
class Move:
    """What a move of the centroids does to the bounds of each cluster's vectors."""

    raise_upper: np.ndarray
    loosen_lower: np.ndarray


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, as integers."""
    peak = max(abs(int(f(a, initial=0))) for a in (vectors, centroids) for f in (np.min, np.max))
    largest = 4 * vectors.shape[1] * peak**2
    if largest >= 1 << 63:
        raise ValueError(f"vector component {peak} is too large for exact distances in 64 bits")
    # Both types give the same integers; products of small ones are much faster as floats.
    kind = np.float64 if largest < 1 << 52 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest centroid, distance to it, distance to the next one); of equal ones the first is nearest."""
    squared = squared_distances(vectors, centroids)
    rows = np.arange(len(vectors))
    nearest = squared.argmin(1)
    upper = np.sqrt(squared[rows, nearest])
    others = squared.astype(np.float64)
    others[rows, nearest] = np.inf
    return nearest, upper, np.sqrt(others.min(1))


def own_squared_distances(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to its own centroid."""
    apart = vectors.astype(np.int64) - centroids[cluster]
    return (apart * apart).sum(1)


def bound_move(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> Move:
    """Bounds on how distances change when centroids go from ``before`` to ``after``.

    ``radius[i]`` is the radius of a sphere around ``before[i]`` that holds all
    vectors of cluster ``i``.  A vector gets nearer to a moving point by the cosine
    of the angle between the move and the direction to the vector.  That angle only
    grows during the move, so its least value at the start bounds the whole move.
    """
    step = (after - before).astype(np.float64)
    length = np.linalg.norm(step, axis=1)
    towards = before[:, None, :].astype(np.float64) - before[None, :, :]
    apart = np.linalg.norm(towards, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.einsum("ijd,jd->ij", towards, step) / (apart * length)
        sphere = np.arcsin(np.minimum(radius[:, None] * (1 + SLACK) / apart, 1))
    angle = np.arccos(np.clip(cosine, -1, 1)) - sphere
    # A centroid inside the sphere can come nearer to some vector by its full move.
    outside = np.nan_to_num(apart, nan=0) > radius[:, None] * (1 + SLACK)
    nearer = np.where(outside & (length > 0), length * np.cos(np.maximum(angle, 0)), length)
    np.fill_diagonal(nearer, -np.inf)
    return Move(length, nearer.max(1))


def reassign(
    vectors: np.ndarray, centroids: np.ndarray, move: Move,
    cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New (cluster, upper, lower) after a move; only what the bounds leave open is scanned."""

    def unsure(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        return ~(upper * (1 + SLACK) + SLACK < lower * (1 - SLACK))

    upper, lower = upper + move.raise_upper[cluster], lower - move.loosen_lower[cluster]
    cluster = cluster.copy()
    check = np.flatnonzero(unsure(upper, lower))
    upper[check] = np.sqrt(own_squared_distances(vectors[check], centroids, cluster[check]))
    check = check[unsure(upper[check], lower[check])]
    cluster[check], upper[check], lower[check] = scan(vectors[check], centroids)
    return cluster, upper, lower


def _map_vectors(df: DataFrame, fields: dict[str, DataType], compute: Callable) -> DataFrame:
    """``fields`` of every row, computed from a batch's vectors and its other columns."""
    schema = pa.schema([(name, to_arrow_type(kind)) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                held = {name: batch.column(name) for name in batch.schema.names}
                vectors = held["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                state = {n: held[n].to_numpy(zero_copy_only=False) for n in held if n not in ("id", "vector")}
                held |= {name: pa.array(values) for name, values in compute(vectors, **state).items()}
                yield pa.RecordBatch.from_arrays([held[f.name].cast(f.type) for f in schema], schema=schema)

    return df.mapInArrow(run, StructType([StructField(name, kind) for name, kind in fields.items()]))


def _corrections(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(change of every cluster's number of vectors, change of its sum), from vectors that changed cluster."""
    count, size = centroids.shape
    moved = state.where("cluster != previous").select(
        "vector", F.inline(F.array(
            F.struct(F.col("cluster").alias("at"), F.lit(1).alias("sign")),
            F.struct(F.col("previous").alias("at"), F.lit(-1).alias("sign")),
        )),
    ).where("at >= 0")
    sums = [F.sum(F.col("sign") * F.col("vector")[i].cast("bigint")).alias(f"s{i}") for i in range(size)]
    numbers, totals = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
    for at, number, *total in moved.groupBy("at").agg(F.sum("sign"), *sums).collect():  # one row per cluster
        numbers[at], totals[at] = number, total
    return numbers, totals


def first_by(vectors: DataFrame, order: Column, count: int) -> np.ndarray:
    """The ``count`` vectors that come first by ``order``, to start clusters from; equal ones by their components."""
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> Clusters:
    """Move the centroids ``start`` for some ``rounds``, then assign every vector once more.

    ``vectors`` has ``id`` and ``vector``, an array of integers that is never
    null and always as long as the centroids; more columns are ignored.  Of
    equally near centroids the first one counts.  A mean is rounded down in every
    component, and a centroid without vectors stays where it is.  Equal vectors are
    always in one cluster, ids may be null or occur twice, and an empty table gives
    no members.  Components too large for exact distances (beyond 2**27 for 64 of
    them) raise an error.
    """
    centroids = np.asarray(start, dtype=np.int64)
    rows = vectors.select("id", F.col("vector").cast("array<int>").alias("vector"))
    if not len(centroids):
        none = rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clusters(none.limit(0), centroids)
    numbers, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    state = move = None
    # Each state stems from the one before by a narrow step, so a lost partition is computed anew by itself.
    for _ in range(rounds):
        new = _assign(rows if state is None else state, centroids, move).persist()
        more, sums = _corrections(new, centroids)
        numbers, totals = numbers + more, totals + sums
        radius = np.zeros(len(centroids))
        for at, far in new.groupBy("cluster").agg(F.max("upper")).collect():  # one row per cluster
            radius[at] = far
        if state is not None:
            state.unpersist()
        state, before = new, centroids
        centroids = np.where(numbers[:, None] > 0, totals // np.maximum(numbers, 1)[:, None], centroids)
        move = bound_move(before, centroids, radius)
    last = _assign(rows if state is None else state, centroids, move)
    fields = {"id": last.schema["id"].dataType, "cluster": IntegerType(), "distance": LongType()}
    members = materialize(_map_vectors(last, fields, lambda vectors, cluster, **_: {
        "cluster": cluster, "distance": own_squared_distances(vectors, centroids, cluster)}))
    if state is not None:
        state.unpersist()
    return Clusters(members, centroids)


def _assign(state: DataFrame, centroids: np.ndarray, move: Move | None) -> DataFrame:
    """Assign every vector; without an earlier ``move`` all are scanned."""

    def compute(vectors, cluster=None, upper=None, lower=None, **_):
        if move is None:
            previous = np.full(len(vectors), -1)
            found = scan(vectors, centroids)
        else:
            previous = cluster
            found = reassign(vectors, centroids, move, cluster, upper, lower)
        return dict(zip(("previous", "cluster", "upper", "lower"), (previous, *found)))

    fields = {"id": state.schema["id"].dataType, "vector": ArrayType(IntegerType()), "previous": IntegerType(),
              "cluster": IntegerType(), "upper": DoubleType(), "lower": DoubleType()}
    return _map_vectors(state, fields, compute)
