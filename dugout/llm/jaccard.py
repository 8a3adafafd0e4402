"""Near-copies of documents by the Jaccard similarity of their word n-grams.

*Which documents meet.* The shingles with the lowest hashes stand for a document.
Two sets that are alike enough share at least ``needed`` of these, so one of the
shared ones is left when each document passes over its ``needed - 1`` most
frequent ones. Documents meet at what is left. No link is lost, and documents
that have only common passages in common do not meet: most of their low
shingles are found nowhere else.

*Which of them can be alike.* Shingles are hashed into groups, and the numbers
of shingles per group are a document's point in an R-tree. Two sets share at most the sum of the smaller
coordinates, and no more than that with the upper corner of a tree node, which
rules out most pairs and whole branches. What remains is verified on the texts.

Equal sets count as one from the start. Where many documents meet, each is first
verified against the smallest id there; only those still in different
components are searched for in the tree, and only links that join two components
are returned. What a group of copies passes on so grows with the group, not with
its pairs.

Null and empty texts have no shingles and link with nothing. Rows with a null id
link with nothing; rows equal in id are one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import components, lower_ascii, prepare, removed, sealed, stored, window_hashes, words

#: Low shingles of a document beyond those that an alike one may lack, in percent of all its shingles.
LOW_PERCENT = 30
#: Coordinates of a document's point.
COORDINATES = 256
FANOUT = 32
#: Documents compared in one tree; larger meetings are split into pairs of parts.
MEETING = 2000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
POINT = "n int, same binary, counts array<int>, needed int, low array<bigint>"


def with_shingles(df: DataFrame, text: str, size: int, out: str) -> DataFrame:
    """``df`` with distinct hashes of the windows of ``size`` words in place of a text; shorter texts are one window.

    A-Z are lower-cased. Words are a column of their own, so that a text is split once and not for every window.
    """
    df = df.withColumn("_words", words(lower_ascii(F.col(text)))).drop(text)
    return df.withColumn(out, F.array_distinct(F.when(
        F.size("_words").between(1, size - 1), F.array(F.xxhash64("_words"))).otherwise(
        window_hashes(F.col("_words"), size)))).drop("_words")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * GOLDEN
    return x ^ (x >> np.uint64(29))


def set_of(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the windows of ``size`` words, in order; fewer words are one window. ``words`` are hashes."""
    words = words.view(np.uint64)
    size = min(size, len(words))
    windows = np.full(len(words) - size + 1 if size else 0, size, dtype=np.uint64)
    for i in range(size):
        windows = mixed(windows * GOLDEN + words[i:i + len(windows)])
    return np.unique(windows)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A-Z lower-cased."""
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w))


def point_of(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group."""
    return np.bincount((mixed(shingles) % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES)


def low_shared(n: int, percent: int) -> int:
    """How many low shingles a set of ``n`` and an alike one share at least, if the other is not smaller."""
    return min(max(1, n * LOW_PERCENT // 100), -(-percent * n // 100))


def low_shingles(n: int, percent: int) -> tuple[int, int]:
    """``(length, needed)``: how many low shingles stand for a set of ``n``, and how many of them an alike set shares.

    Alike sets share all but ``(100 - percent)`` percent of either, wherever
    the hashes of these lie; the smallest of them has ``percent`` percent of ``n``.
    """
    least = -(-percent * n // 100)
    return n - least + low_shared(n, percent), low_shared(least, percent)


def points(docs: DataFrame, id_col: str, text: str, size: int, percent: int) -> DataFrame:
    """``(id, n, same, counts, needed, low)``: set size, digest of the set, point and low shingles of each document."""
    from hashlib import blake2b

    @F.pandas_udf(POINT)
    def point(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for hashes in texts:
            h = set_of(np.asarray(hashes, dtype=np.int64), size)
            length, needed = low_shingles(len(h), percent)
            rows.append((len(h), blake2b(h.tobytes(), digest_size=16).digest(),
                         point_of(h), needed, h[:length].view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "same", "counts", "needed", "low"])

    prepare(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), point(word_hashes(F.col(text))).alias("p")).select("id", "p.*")


def meeting_keys(sets: DataFrame) -> DataFrame:
    """``(id, key)``: the low shingles at which each document meets others, without its most frequent ones.

    Each is returned once, however many rows an id has. Of an id with several
    texts, no text loses more keys than it can spare.
    """
    low = sets.select("id", "needed", F.explode("low").alias("key"))
    often = low.groupBy("key").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    # Rows are smaller than the sets that tasks would collect of them before moving.
    shared = low.join(often, "key").repartition("id").groupBy("id").agg(
        F.min("needed").alias("needed"), F.array_sort(F.collect_set(F.struct("m", "key"))).alias("shared"))
    return shared.where("size(shared) >= needed").select(
        "id", F.explode(F.expr("slice(shared, 1, size(shared) - needed + 1).key")).alias("key"))


class CountTree:
    """R-tree of count vectors, packed in the order of their sizes."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort((*counts.T[:4], counts.sum(axis=1) // 8))
        self.levels = [counts[self.order]]
        self.least = [self.levels[0].sum(axis=1)]
        while len(self.levels[-1]) > FANOUT:
            starts = np.arange(0, len(self.levels[-1]), FANOUT)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))

    def alike(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Places of the points whose sets can be as similar as ``percent`` to that of ``point``."""
        n, at = int(point.sum()), np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            shared = np.minimum(self.levels[level][at], point).sum(axis=1)
            other = np.maximum(self.least[level][at], -(-percent * n // 100))
            at = at[(100 + percent) * shared >= percent * (n + other)]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1])]
        return self.order[at]


def bounded(a: str, b: str, percent: int) -> Column:
    """Whether two points, given by their count columns, can belong to similar sets."""
    def total(c):
        return F.aggregate(c, F.lit(0), lambda s, x: s + x)
    shared = total(F.zip_with(a, b, lambda x, y: F.least(x, y)))
    return (100 + percent) * shared >= percent * (total(F.col(a)) + total(F.col(b)))


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("_ta")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("_tb")), "b")
    sets = with_shingles(with_shingles(sides, "_ta", size, "x"), "_tb", size, "y")
    shared = F.size(F.array_intersect("x", "y"))
    alike = 100 * shared >= percent * (F.size("x") + F.size("y") - shared)
    return sealed(sets, "alike", alike).where("alike").select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` of every row; documents link at ``percent`` similarity or more.

    ``component`` is the smallest id reachable by links, or the row's own id.
    """
    with_low = stored(points(docs, id_col, text, size, percent), "low-shingles")
    all_points = stored(with_low.drop("needed", "low"), "points")
    full = all_points.where("n > 0 and id is not null")
    first = full.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(full.join(first, "same").where("id <> first").select("id", "first").distinct(), "copies")
    single = full.join(copies, "id", "left_anti")

    # The low shingles take most of the space, and only the keys are made of them.
    keys = stored(meeting_keys(with_low.where("n > 0 and id is not null").join(copies, "id", "left_anti")), "meeting-keys")
    removed(with_low)
    met = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").select("key", "head")
    members = stored(keys.join(met, "key"), "meetings")
    at = single.select("id", "counts")
    pairs = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(at.select(F.col("id").alias("a"), F.col("counts").alias("ca")), "a").join(
        at.select(F.col("id").alias("b"), F.col("counts").alias("cb")), "b").where(bounded("ca", "cb", percent)).select("a", "b")
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(
        members.select("id").distinct(), "id", "left_semi"), "candidate-texts")
    linked = stored(verified(pairs, texts, size, percent), "links-to-heads")

    # Whoever meets someone of another component is looked for in the tree. Where only two meet, they were compared above.
    grouped = components(linked)
    placed = members.join(grouped, F.col("id") == F.col("node"), "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d"),
                                          F.count(F.lit(1)).alias("m"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                          F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y")).where("c <> d and m > 2")
    # The same documents often meet at many keys; one of these is enough.
    open_keys = open_keys.groupBy("x", "y", "m").agg(F.min("key").alias("key")).select("key", "m")
    still_open = stored(placed.join(open_keys, "key").join(at, "id"), "open-meetings")
    more = _tree_links(still_open, texts, size, percent)
    groups = components(linked.unionByName(more).unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    return all_points.select("id", F.col("n").cast("bigint").alias("n_shingles")).join(
        groups, F.col("id") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _tree_links(rows: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join different components meeting at a key.

    The trees first name the documents that have a possible partner. Only for
    these are texts fetched, and the pairs left by the tree are verified where
    they meet. A link is returned only if it joins two components there, so a
    meeting of n documents gives fewer than n links, however alike they are.
    """
    parts = F.ceil(F.col("m") / MEETING).cast("int")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("other", F.explode(
        F.sequence(F.lit(0), parts - 1))).withColumns({"lo": F.least("part", "other"), "hi": F.greatest("part", "other")})
    meeting = ["key", "lo", "hi"]

    def partners(tree, counts, i, own):
        """Later places of the meeting that the tree leaves for place ``i``, each pair in one of the split meetings."""
        j = tree.alike(counts[i], percent)
        part = own["part"].to_numpy()
        return j[(own["id"].to_numpy()[j] > own["id"].iat[i]) & ((own["lo"].iat[0] == own["hi"].iat[0]) | (part[j] != part[i]))]

    def possible(group: pd.DataFrame) -> pd.DataFrame:
        out = [group.iloc[:0]]
        for _, own in group.groupby(meeting, sort=False):
            component = own["component"].to_numpy()
            if len(np.unique(component)) < 2:
                continue
            counts = np.stack(own["counts"].to_numpy()).astype(np.int64)
            tree, some = CountTree(counts), np.zeros(len(own), dtype=bool)
            for i in range(len(own)):
                j = partners(tree, counts, i, own)
                j = j[component[j] != component[i]]
                some[j] = True
                some[i] |= len(j) > 0
            out.append(own[some])
        return pd.concat(out)[["bucket", *meeting, "part", "id", "component"]]

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in group.groupby(meeting, sort=False):
            ids, component = own["id"].to_numpy(), own["component"].to_numpy().copy()
            sets = [set_of(np.asarray(h, dtype=np.int64), size) for h in own["hashes"]]
            counts = np.stack([point_of(h) for h in sets])
            n = np.array([len(h) for h in sets])
            # Shingles by number, so that a set is a row of marks and an overlap a sum of these.
            numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(n)[:-1])
            marks, tree = np.zeros(max(x.max() for x in numbers) + 1, dtype=np.int64), CountTree(counts)
            for i in range(len(own)):
                j = partners(tree, counts, i, own)
                j = j[component[j] != component[i]]
                if not len(j):
                    continue
                marks[numbers[i]] = 1
                shared = np.add.reduceat(marks[np.concatenate([numbers[x] for x in j])], np.r_[0, np.cumsum(n[j])[:-1]])
                marks[numbers[i]] = 0
                for x in j[100 * shared >= percent * (n[i] + n[j] - shared)]:
                    if component[x] != component[i]:
                        component[component == component[x]] = component[i]
                        found.append((ids[i], ids[x]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Small meetings share a call; a split one has calls of its own.
    calls = rows.count() // MEETING + 1
    bucket = F.when(F.col("m") <= MEETING, F.pmod("key", F.lit(calls))).otherwise(F.xxhash64(*meeting))
    open_rows = stored(rows.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(
        possible, "bucket bigint, key bigint, lo int, hi int, part int, id bigint, component bigint"), "tree-partners")
    # Texts are smaller than the hashes of their words, so they are moved first.
    found = open_rows.join(texts, "id").withColumn("hashes", word_hashes(F.col("text"))).drop("text")
    return found.groupBy("bucket").applyInPandas(links, "a bigint, b bigint").distinct()


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near-copies: of each component the smallest id stays, with all its rows."""
    found = near_copies(docs, id_col, text, size, percent)
    gone = found.where("id <> component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
