"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves the vectors again and again by random directions, at the
median of a sample; vectors close to a cut go to both sides. Vectors are
compared within leaves, over many trees, by their exact cosine, and linked ones
united. Equal vectors are one from the start.

A pair that shares several leaves is counted in the first of them only, which
both vectors know from the leaves they carry. So pairs are never written out:
leaves return link counts and, for the components, a spanning forest. Large
groups of nearly equal vectors share leaves in every tree; such leaves are split
into parts, and each pair of parts is compared on its own.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, as do those without a label. Vectors are compared only with equal
labels and lengths. A repeated id is returned once for each row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import components, prepare, stored

COSINE = 0.98
TREES = 10
#: Vectors the cuts are fitted on; the trees are as deep as this sample can tell, about SAMPLE_LEAF of it in a leaf.
SAMPLE = 20_000
SAMPLE_LEAF = 20
#: Vectors of a label that a leaf holds, about, while the sample can tell so many leaves apart.
LEAF = 500
#: Vectors of a leaf compared in one call; larger leaves are split into pairs of parts of about this size.
PART = 4000
#: Half the width of the strip around a cut that goes to both sides, in standard deviations.
SPILL = 0.12


class Forest:
    """Random cuts of unit vectors, fitted on a sample."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, spill: float = SPILL, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, []
        for _ in range(trees):
            directions = rng.standard_normal((depth, sample.shape[1]))
            cuts = {}
            node = np.zeros(len(sample), dtype=np.int64)
            for level in range(depth):
                # Directions differ by level and are shared by the nodes of a level; cuts are each node's own.
                at = sample @ directions[level]
                width = spill * at.std()
                order = np.lexsort((at, node))
                starts = np.flatnonzero(np.r_[True, np.diff(node[order]) != 0])
                ends = np.r_[starts[1:], len(order)]
                level_cuts = np.zeros(1 << level)
                level_cuts[node[order[starts]]] = at[order[(starts + ends) // 2]]
                cuts[level] = (level_cuts, width)
                node = node * 2 + (at > level_cuts[node])
            self.trees.append((directions, cuts))

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """For each vector, its leaves in all trees in ascending order; a leaf's number holds its tree's."""
        rows, codes = [], []
        for tree, (directions, cuts) in enumerate(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
            for level in range(self.depth):
                at = (vectors @ directions[level])[row] - cuts[level][0][node]
                left, right = at <= cuts[level][1], at > -cuts[level][1]
                row, node = np.r_[row[left], row[right]], np.r_[node[left] * 2, node[right] * 2 + 1]
            rows.append(row)
            codes.append((tree << self.depth) + node)
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return [part.tolist() for part in np.split(code[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])]


def unit(vectors, length: int | None = None) -> np.ndarray:
    """Vectors as rows of length one, filled up with zeros to ``length`` components."""
    v = [np.asarray(x, dtype=np.float64) for x in vectors]
    v = np.stack([x if length in (None, len(x)) else np.pad(x, (0, length - len(x))) for x in v])
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def linked_in_leaf(leaf: int, ids, copies, vectors, leaves, cosine: float, first: int | None = None, block: int = 1024):
    """Links first met in this leaf: copies linked to each vector, and links that span their components.

    With ``first``, only the first so many vectors are compared with the others, and not among themselves.
    Vectors are compared in square blocks, so memory stays bounded however many share a leaf.
    """
    n, v = len(ids), unit(vectors)
    most = max(map(len, leaves))
    # Leaves before this one, padded by numbers that differ between the two sides of a comparison.
    earlier = [[c for c in own if c < leaf] for own in leaves]
    padded = np.full((n, most), -1, dtype=np.int64)
    for i, own in enumerate(earlier):
        padded[i, :len(own)] = own
    counts, parent = np.zeros(n, dtype=np.int64), np.arange(n)

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    spanning = []
    end = n if first is None else first
    for x in range(0, end, block):
        for y in range(x if first is None else first, n, block):
            a, b = np.nonzero(v[x:min(x + block, end)] @ v[y:y + block].T >= cosine)
            a, b = a + x, b + y
            a, b = a[a < b], b[a < b]
            new = np.ones(len(a), dtype=bool)
            for k in range(most):
                own = padded[a, k]
                new &= ~((own[:, None] == padded[b]) & (own[:, None] >= 0)).any(axis=1) if len(a) else True
            a, b = a[new], b[new]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            for i, j in zip(a.tolist(), b.tolist()):
                i, j = root(i), root(j)
                if i != j:
                    parent[max(i, j)] = min(i, j)
                    spanning.append((ids[i], ids[j]))
    return counts, spanning


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """One row per vector: ``(id, n_links, component)``.

    ``n_links`` counts the other vectors found to be linked directly;
    ``component`` is the smallest id reachable by links, or the vector's own.
    """
    spark = prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = stored(rows.withColumn("key", F.when(sound, F.xxhash64("label", "v"))), "vectors")
    # Equal vectors become one, known by the smallest id.
    classes = stored(rows.where("key is not null").groupBy("label", "v", "key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")

    n, length = classes.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not n:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    sample = classes.where(F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < SAMPLE / n * 1_000_000).select("v").limit(2 * SAMPLE).toPandas()["v"]
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    depth = round(max(0, min(np.log2(largest / LEAF), np.log2(max(1, len(sample)) / SAMPLE_LEAF))))
    forest = Forest(unit(sample, length) if len(sample) else np.zeros((1, length)), depth, trees)
    found = stored(_links(classes, spark.sparkContext.broadcast(forest), length, cosine), "vector-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(found.where("b is not null").select("a", "b"))
    known = classes.select("id", "label", "v", "copies", "key").join(counts, F.col("id") == F.col("a"), "left").join(
        groups, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"), F.col("key").alias("_key"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.join(known, (F.col("key") == F.col("_key")) & (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component"))


def dealt(placed: DataFrame, most: int) -> DataFrame:
    """A row of ``placed`` for each comparison ``(label, length, leaf, low, high)`` that it takes part in, with its ``part``.

    Leaves of more than ``most`` vectors are split by a hash of the id. Each two
    vectors of a leaf meet in one comparison between parts, or within their own.
    """
    rows = placed.withColumns({"length": F.size("v"), "leaf": F.explode("leaves")})
    leaf = ["label", "length", "leaf"]
    # Few rows: one for each leaf that is too large.
    large = placed.select("label", F.size("v").alias("length"), F.explode("leaves").alias("leaf")).groupBy(*leaf).agg(
        F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(F.broadcast(large), leaf, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def _links(classes: DataFrame, forest, length: int, cosine: float) -> DataFrame:
    """``(a, b, n)``: link counts of vectors (``b`` null) and spanning links (``n`` zero)."""
    @F.pandas_udf("array<bigint>")
    def leaves(v: pd.Series) -> pd.Series:
        return pd.Series(forest.value.leaves(unit(v, length)), dtype=object)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        rows = rows.sort_values("part", kind="stable")
        ids, first = rows["id"].to_numpy(), None if low == high else int((rows["part"] == low).sum())
        counts, spanning = linked_in_leaf(rows["leaf"].iloc[0], ids, rows["copies"].to_numpy(), rows["v"], rows["leaves"], cosine, first)
        hit = counts > 0
        out = pd.DataFrame({"a": ids[hit], "b": None, "n": counts[hit]})
        return pd.concat([out, pd.DataFrame({"a": [a for a, _ in spanning], "b": [b for _, b in spanning], "n": 0})]).astype(
            {"a": "int64", "b": "Int64", "n": "int64"})

    placed = stored(classes.withColumn("leaves", leaves("v")), "vector-leaves")
    return dealt(placed, PART).groupBy("label", "length", "leaf", "low", "high").applyInPandas(compare, "a bigint, b bigint, n bigint")
