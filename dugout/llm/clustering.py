"""Exact k-means clustering of embeddings by the Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper bound
of the distance to the first and a lower bound of that to all others. When the
centroids have moved, most bounds still tell that nothing changed. Otherwise
the search starts at the closer of the two remembered centroids and goes
through that one's neighbours, nearest first. It ends where the next neighbour
lies outside the ball that could still hold a second-nearest centroid; the ball
shrinks with every better one found. Distances are compared as whole numbers,
so a result does not depend on rounding, on partitions or on the bounds.

Vectors and their bounds are rewritten to the shared folder once a round.
Only centroids, and sums for each of them, reach the Spark driver.

Vectors of another length than asked for, null ones, and ones with null or
non-finite components take no part and have no row in the result. Repeated ids
are clustered row by row. With fewer vectors than centroids wanted, each vector
starts one; an empty table has no centroids and no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from dugout.llm.common import prepare, stored
from dugout.llm.whole_vectors import gathered, is_sound, matrix, scaled

#: Allowance for the rounding of square roots: bounds are only trusted beyond it.
SLACK = 1 + 1e-9


@dataclass
class Clusters:
    """``vectors`` holds ``id, cluster, distance`` (squared); ``centroids`` holds ``cluster, centroid, inertia``.

    ``inertia`` is the sum of all distances.
    """
    vectors: DataFrame
    centroids: DataFrame
    inertia: int


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between each row of ``a`` and of ``b``."""
    d = a - b
    return np.einsum("ij,ij->i", d, d)


class Search:
    """Centroids with their neighbours in order, and how far each moved since the last round."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        self.moved = np.zeros(len(centroids)) if before is None else np.sqrt(squared(centroids, before)) * SLACK
        apart = np.sqrt(np.stack([squared(centroids, c) for c in centroids]))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        # An equal centroid may come before the centroid itself: put each at the head of its own list.
        for c, order in enumerate(self.neighbours):
            order[:] = np.r_[c, order[order != c]]
        self.gaps = np.take_along_axis(apart, self.neighbours, axis=1)

    def assign(self, v, first, second, upper, lower) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector, with new bounds; ties go to the smaller number."""
        k = len(self.centroids)
        first, second = first.copy(), second.copy()
        upper = upper + self.moved[first]
        if k > 1:
            # Others came closer by no more than the farthest move among them.
            most, runner_up = np.sort(self.moved)[::-1][:2]
            lower = lower - np.where(first == self.moved.argmax(), runner_up, most)
            safe = np.maximum(lower, self.gaps[first, 1] / 2)
        else:
            lower, safe = lower.copy(), np.full(len(v), np.inf)
        rows = np.flatnonzero(upper * SLACK >= safe)
        near = squared(v[rows], self.centroids[first[rows]])
        upper[rows] = np.sqrt(near)
        open_ = upper[rows] * SLACK >= safe[rows]
        rows, near = rows[open_], near[open_]
        if len(rows):
            best, runner, near, far = self._search(v[rows], first[rows], second[rows], near)
            first[rows], second[rows], upper[rows], lower[rows] = best, runner, np.sqrt(near), np.sqrt(far)
        return first, second, upper, lower

    def _search(self, v, a, b, near):
        far = squared(v, self.centroids[b])
        swap = (far < near) | ((far == near) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        start, other, reach = a.copy(), b.copy(), np.sqrt(near)
        rows = np.arange(len(v))
        for rank in range(1, len(self.centroids)):
            rows = rows[self.gaps[start[rows], rank] <= (reach[rows] + np.sqrt(far[rows])) * SLACK]
            if not len(rows):
                break
            candidate = self.neighbours[start[rows], rank]
            new = candidate != other[rows]
            at, c = rows[new], candidate[new]
            d = squared(v[at], self.centroids[c])
            nearest = (d < near[at]) | ((d == near[at]) & (c < a[at]))
            closer = ~nearest & ((d < far[at]) | ((d == far[at]) & (c < b[at])))
            i, j = at[nearest], at[closer]
            b[i], far[i] = a[i], near[i]
            a[i], near[i] = c[nearest], d[nearest]
            b[j], far[j] = c[closer], d[closer]
        return a, b, near, far


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.orderBy(digest, "v").limit(k).collect()], dtype=np.int64)


def means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    sums = assigned.groupBy("first").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.get("v", F.lit(i))) for i in range(centroids.shape[1])]).alias("sums"))
    out = centroids.copy()
    for r in sums.collect():
        out[r["first"]] = [s // r["n"] for s in r["sums"]]
    return out


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2,
             id_col: str = "vec_id", vector: str = "embedding") -> Clusters:
    """``vectors`` in ``k`` clusters after so many rounds, with components taken as ``floor(scale * x)``."""
    spark = prepare(vectors.sparkSession)
    v = vectors[vector]
    kept = vectors.where((F.size(v) == length) & is_sound(v)).select(vectors[id_col].alias("id"), scaled(v, scale).alias("v"))
    centroids = starting_centroids(kept, k, seed)
    numbered = StructType([StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not len(centroids):
        none = kept.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("bigint").alias("distance"))
        return Clusters(none, spark.createDataFrame([], "cluster int, centroid array<bigint>, inertia bigint"), 0)
    bounds = [StructField("first", IntegerType()), StructField("second", IntegerType()),
              StructField("upper", DoubleType()), StructField("lower", DoubleType())]
    state = kept.select("*", F.lit(0).alias("first"), F.lit(min(1, len(centroids) - 1)).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    search = Search(centroids)

    def searched(search: Search, last: bool):
        def run(batches):
            for t in gathered(batches):
                v = matrix(t["v"])
                first, second, upper, lower = search.assign(v, *[t[f.name].to_numpy() for f in bounds])
                if last:
                    out = {"id": t["id"], "cluster": first, "distance": squared(v, search.centroids[first])}
                else:
                    out = {"id": t["id"], "v": t["v"], "first": first, "second": second, "upper": upper, "lower": lower}
                yield from pa.table(out).to_batches()
        return run

    for _ in range(rounds):
        state = stored(state.mapInArrow(searched(search, False), StructType([*kept.schema, *bounds])), "clustered")
        after = means(state, search.centroids)
        search = Search(after, search.centroids)
    found = stored(state.mapInArrow(searched(search, True), StructType([kept.schema["id"], *numbered])), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return Clusters(found, spark.createDataFrame(
        [(c, centroid.tolist(), inertia.get(c, 0)) for c, centroid in enumerate(search.centroids)],
        "cluster int, centroid array<bigint>, inertia bigint"), sum(inertia.values()))
