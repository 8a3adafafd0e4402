"""Vector code compression: each embedding as a few bytes, one for each of its parts.

Vectors are cut into equal parts, and each part position has a codebook of
typical parts, learnt by k-means. A vector is stored as the numbers of its parts'
nearest entries. Nearest entries are found on Walsh-Hadamard transforms of
the parts, filled up with zeros to a power of two. The transform keeps squared
distances up to a known factor and gathers most of a difference in the
coefficients that change sign least often. Differences are added in that order,
and an entry is given up as soon as it is farther than one already known.
All numbers are whole, so nothing is rounded and the result is that of comparing
every entry.

Vectors that are null or hold null or non-finite components have no row in the
result. Vectors are filled up with zeros to the longest one's length, and that
to a multiple of the number of parts. Repeated ids are coded row by row. With
fewer vectors than entries, each vector starts one. An empty table has no
codebooks and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import prepare, stored
from dugout.llm.whole_vectors import gathered, is_sound, matrix, scaled


@dataclass
class Codes:
    """``vectors`` holds ``id, label, code, error``; ``codebooks`` is indexed by part, entry and component."""
    vectors: DataFrame
    codebooks: np.ndarray


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row, whose length is a power of two, in natural order."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, size)


@lru_cache
def by_sign_changes(size: int) -> np.ndarray:
    """Order of the coefficients by how often their pattern changes sign."""
    return np.argsort((np.diff(hadamard(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def transformed(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those of fewest sign changes first."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    return hadamard(np.pad(x, ((0, 0), (0, size - x.shape[1]))))[:, by_sign_changes(size)]


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the number of its nearest entry (the lowest of equals) and the squared distance."""
    x, entries = transformed(x), transformed(entries)
    size = x.shape[1]
    # All entries are compared on the first coefficients, the most promising one of each row then in full.
    opening = max(1, size // 4)
    so_far = np.zeros((len(x), len(entries)), dtype=np.int64)
    for i in range(opening):
        so_far += np.square(x[:, i, None] - entries[None, :, i])
    known = np.square(x - entries[so_far.argmin(axis=1)]).sum(axis=1)
    row, entry = np.nonzero(so_far <= known[:, None])
    so_far = so_far[row, entry]
    for i in range(opening, size):
        so_far += np.square(x[row, i] - entries[entry, i])
        left = so_far <= known[row]
        row, entry, so_far = row[left], entry[left], so_far[left]
    order = np.lexsort((entry, so_far, row))
    best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return entry[best], so_far[best] // size


def coded(v: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of vectors, one column for each part, and their squared distances summed over parts."""
    found = [nearest_entries(part, book) for part, book in zip(np.split(v, len(codebooks), axis=1), codebooks)]
    return np.stack([entry for entry, _ in found], axis=1), sum(distance for _, distance in found)


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts it is nearest to, rounded down; unused ones stay."""
    parts, size, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, size), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for t in gathered(batches):
            v = matrix(t["v"])
            codes, _ = coded(v, codebooks)
            for p, part in enumerate(np.split(v, parts, axis=1)):
                n[p] += np.bincount(codes[:, p], minlength=size)
                np.add.at(total[p], codes[:, p], part)
        part, entry = np.nonzero(n)
        yield from pa.table({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": n[part, entry],
                             "sums": pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))}).to_batches()

    found = vectors.select("v").mapInArrow(sums, "part int, entry int, n bigint, sums array<bigint>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    out = codebooks.copy()
    for r in found.collect():
        out[r["part"], r["entry"]] = [s // r["n"] for s in r["sums"]]
    return out


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                 id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> Codes:
    """Codes of all ``vectors``, with components taken as ``floor(scale * x)``; at most 256 entries a codebook."""
    if not 1 <= entries <= 256:
        raise ValueError("a codebook holds between 1 and 256 entries")
    prepare(vectors.sparkSession)
    v = vectors[vector]
    kept = stored(vectors.where(is_sound(v)).select(vectors[id_col].alias("id"), vectors[label].alias("label"), scaled(v, scale).alias("v")),
                  "whole-vectors")
    longest = kept.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    kept = kept.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), parts * width - F.size("v"))))
    first = np.array([r["v"] for r in kept.orderBy("id", "v").limit(entries).collect()], dtype=np.int64).reshape(-1, parts, width)
    codebooks = first.transpose(1, 0, 2)
    code_type = "code binary, error bigint"
    if not len(first):
        return Codes(kept.selectExpr("id", "label", "CAST(NULL AS BINARY) AS code", "CAST(NULL AS BIGINT) AS error"), codebooks)
    for _ in range(rounds):
        codebooks = improved(kept, codebooks)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in gathered(batches):
            codes, error = coded(matrix(t["v"]), codebooks)
            yield from pa.table({"id": t["id"], "label": t["label"], "error": error,
                                 "code": pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())}).select(
                ["id", "label", "code", "error"]).to_batches()

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "v")
    return Codes(stored(kept.mapInArrow(final, f"{columns}, {code_type}"), "vector-codes"), codebooks)
