"""Returned columns and digests of the vector and address jobs, against plain loops over a whole small table."""

from hashlib import sha256
from math import floor, isfinite

import pytest

from dugout.llm import jobs


@pytest.fixture(scope="module")
def vectors(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    return [(r.vec_id, r.label, r.embedding) for r in rows
            if r.embedding is not None and all(x is not None and isfinite(x) for x in r.embedding)]


def nearest(x, centres):
    found = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
    return found.index(min(found)), min(found)


def means(rows, centres):
    owned = [[] for _ in centres]
    for x in rows:
        owned[nearest(x, centres)[0]].append(x)
    return [[sum(col) // len(own) for col in zip(*own)] if own else old for own, old in zip(owned, centres)]


def test_clusters(spark, odd, vectors):
    v = {i: [floor(256 * x) for x in e] for i, _, e in vectors if len(e) == 64}
    centres = [v[i] for i in sorted(v, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:40]]
    for _ in range(5):
        centres = means(v.values(), centres)
    at = {i: nearest(x, centres) for i, x in v.items()}
    of = {c: sum(d for own, d in at.values() if own == c) for c in range(40)}
    want = {(i, c, d, of[c], sum(of.values()), sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, (c, d) in at.items()}
    got = jobs.centroid_clusters_job(spark, odd)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in got.collect()} == want


def test_codes(spark, odd, vectors):
    cut = {i: [[floor(4096 * x) for x in e[p:p + 8]] for p in range(0, 64, 8)] for i, _, e in vectors}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(8)]
    for _ in range(6):
        books = [means([x[p] for x in cut.values()], book) for p, book in enumerate(books)]
    at = {i: [nearest(part, book) for part, book in zip(x, books)] for i, x in cut.items()}
    errors = {i: sum(d for _, d in x) for i, x in at.items()}
    label = {i: l for i, l, _ in vectors}
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(i, bytes(e for e, _ in x).hex(), errors[i], sum(errors[j] for j in errors if label[j] == label[i]), digest) for i, x in at.items()}
    got = jobs.vector_codes_job(spark, odd)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == want


def test_url_filter(spark, odd):
    def parse(url):
        if url is None or "://" not in url:
            return "", ""
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        return "".join(c.lower() if c.isascii() else c for c in host), slash + path

    def rule(host, path):
        fits = [r for r in jobs.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.name), default=None)

    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = jobs.url_filter_job(spark, odd)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/pages.parquet").count()
    for r in rows:
        known = rule(*parse(urls[r.page_id]))
        assert (r.host, r.path, r.rule) == (*parse(urls[r.page_id]), known and known.name)
        assert r.verdict == known.verdict if known else r.verdict in ("allow", "block")
