"""Clustering and vector codes against plain loops over all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from dugout.llm import clustering, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, first string, v int"


def plain_nearest(x, centres):
    """Number of the nearest centre and the squared distance, by Python's whole numbers."""
    found = [sum((int(a) - int(b)) ** 2 for a, b in zip(x, c)) for c in centres]
    return found.index(min(found)), min(found)


def plain_means(rows, centres, owners):
    out = []
    for c, old in enumerate(centres):
        own = [r for r, o in zip(rows, owners) if o == c]
        out.append([sum(col) // len(own) for col in zip(*own)] if own else old)
    return out


@pytest.fixture(scope="module")
def vectors():
    """Groups of vectors, exact copies, ties, and rows that cannot be compared; two columns have names used inside."""
    r = np.random.default_rng(8)
    centres = r.standard_normal((7, 16))
    rows = np.concatenate([centres[r.integers(0, 7, 300)] + 0.3 * r.standard_normal((300, 16)), np.round(r.standard_normal((40, 16)))])
    rows = np.concatenate([rows, rows[:20]]).astype(np.float32)
    odd = [None, [], [math.nan] * 16, [math.inf] + [0.0] * 15, [None] + [0.0] * 15]
    return [(i, v.tolist(), None if i % 9 == 0 else i % 4, "x", 1) for i, v in enumerate(rows)] + [
        (1000 + i, v, 1, None, None) for i, v in enumerate(odd)]


def sound(row, lengths=(16,)):
    return row[1] is not None and len(row[1]) in lengths and all(x is not None and math.isfinite(x) for x in row[1])


def floors(row, scale):
    return [math.floor(scale * x) for x in row[1]]


@pytest.mark.parametrize("k,rounds", [(9, 4), (1, 2), (2, 3)])
def test_clusters_equal_plain_k_means(spark, vectors, k, rounds):
    from hashlib import sha256
    kept = {row[0]: floors(row, 4) for row in vectors if sound(row)}
    centres = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        centres = plain_means(kept.values(), centres, [plain_nearest(x, centres)[0] for x in kept.values()])
    want = {i: plain_nearest(x, centres) for i, x in kept.items()}
    found = clustering.clusters(spark.createDataFrame(vectors, SCHEMA).repartition(3), k=k, rounds=rounds, length=16, scale=4)
    assert {r.id: (r.cluster, r.distance) for r in found.vectors.collect()} == want
    about = {r.cluster: (r.centroid, r.inertia) for r in found.centroids.collect()}
    assert about == {c: (centre, sum(d for own, d in want.values() if own == c)) for c, centre in enumerate(centres)}


def test_bounds_spare_most_comparisons():
    """Far-apart groups: once settled, no vector is searched for again."""
    r = np.random.default_rng(1)
    centres = 1000 * r.standard_normal((5, 8)).astype(np.int64)
    v = np.repeat(centres, 50, axis=0) + r.integers(-3, 4, (250, 8))
    start = np.zeros(250, dtype=np.int32), np.ones(250, dtype=np.int32), np.full(250, np.inf), np.zeros(250)
    first, second, upper, lower = clustering.Search(centres).assign(v, *start)
    assert first.tolist() == np.repeat(np.arange(5), 50).tolist()
    after = clustering.Search(centres + 1, centres)
    after._search = None  # would fail if called
    assert after.assign(v, first, second, upper, lower)[0].tolist() == first.tolist()


def test_fewer_vectors_than_centroids_and_none(spark):
    few = clustering.clusters(spark.createDataFrame([(1, [1.0], 0, "", 0), (2, [5.0], 0, "", 0), (2, [5.0], 0, "", 0)], SCHEMA), length=1, scale=1)
    assert sorted((r.id, r.distance) for r in few.vectors.collect()) == [(1, 0), (2, 0), (2, 0)] and few.centroids.count() == 3
    none = clustering.clusters(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA))
    assert none.vectors.columns == ["id", "cluster", "distance"] and none.vectors.count() == none.centroids.count() == 0


@pytest.mark.parametrize("parts,entries", [(4, 5), (3, 16), (16, 2)])
def test_codes_equal_those_of_comparing_every_entry(spark, vectors, parts, entries):
    kept = {row[0]: floors(row, 8) for row in vectors if sound(row, (0, 16))}
    width = -(-16 // parts)
    kept = {i: x + [0] * (parts * width - len(x)) for i, x in kept.items()}
    cut = {i: [x[p * width:(p + 1) * width] for p in range(parts)] for i, x in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(3):
        books = [plain_means([x[p] for x in cut.values()], book, [plain_nearest(x[p], book)[0] for x in cut.values()])
                 for p, book in enumerate(books)]
    found = vector_codes.vector_codes(spark.createDataFrame(vectors, SCHEMA).repartition(3), parts, entries, rounds=3, scale=8)
    assert found.codebooks.tolist() == books
    want = {i: [plain_nearest(part, book) for part, book in zip(x, books)] for i, x in cut.items()}
    label = {row[0]: row[2] for row in vectors}
    assert {r.id: (r.label, list(r.code), r.error) for r in found.vectors.collect()} == {
        i: (label[i], [e for e, _ in x], sum(d for _, d in x)) for i, x in want.items()}


def test_codes_of_no_vectors(spark):
    none = vector_codes.vector_codes(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA))
    assert none.vectors.columns == ["id", "label", "code", "error"] and none.vectors.count() == 0 and none.codebooks.size == 0


def test_transform_keeps_distances_and_orders_by_sign_changes():
    x = np.random.default_rng(2).integers(-99, 99, (20, 6))
    t = vector_codes.transformed(x)
    assert (np.square(t[0] - t).sum(axis=1) == 8 * np.square(x[0] - x).sum(axis=1)).all()
    patterns = vector_codes.transformed(np.eye(8, dtype=np.int64)).T
    assert [int((np.diff(p) != 0).sum()) for p in patterns] == list(range(8))
