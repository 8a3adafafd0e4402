"""Removal of repeated passages by a distributed merge sort of suffixes.

A byte is removed if it lies in a string of ``LENGTH`` bytes that starts earlier
too, in a document with a smaller id or earlier in the same one.

Sorting the suffixes at every byte would move a hundred times the corpus, so
suffixes start at anchors: of every run of ``GRAM``-byte strings within
``LENGTH`` bytes the one with the smallest hash. Equal strings of ``LENGTH`` bytes
have their anchors at equal places, so none is missed, and only anchors seen
twice go on. Each task sorts its suffixes and writes runs in which a suffix
holds only what its predecessor does not (front coding). Runs are exchanged and
combined by loser trees that go on comparing where the known common prefix
ends. Suffixes that share an anchor then stand together, with the bytes before
them, and every string around the anchor that an earlier document holds is marked.

Anchors of widespread passages have more suffixes than a task should merge. These
are thinned out first: of those with equal surroundings only the earliest goes
on. What is left is told apart by more of the bytes around the anchor, for ever
shorter ranges of strings, until each group is small enough to be merged.

Null and empty texts, and texts below ``LENGTH`` bytes, lose nothing. Of equal
texts all but that with the smallest id lose everything. A null id sorts first;
rows equal in id and text are one document.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import looked_up, prepare, stored

LENGTH = 100
GRAM = 24
BEFORE = LENGTH - GRAM
#: Suffixes sorted at once by a task, and merged in one call, about.
RUN = 100_000
#: Anchors with more suffixes than this are thinned out and split before they are merged.
FREQUENT = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
CONTEXT_SCHEMA = "doc bigint, version bigint, place bigint, before int, size int, around binary"
RUN_SCHEMA = "bucket int, shared binary, sizes binary, tails binary, before binary, before_sizes binary, docs binary, versions binary, places binary"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for texts of up to ``n`` bytes."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, dtype=np.uint64)]), dtype=np.uint64) for b in (BASE, INVERSE))


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes along the last axis."""
    n = data.shape[-1]
    up, down = powers(1 << (n - 1).bit_length())
    sums = np.zeros((*data.shape[:-1], n + 1), dtype=np.uint64)
    np.cumsum(BYTE_HASH[data] * up[:n], axis=-1, dtype=np.uint64, out=sums[..., 1:])
    return mixed((sums[..., size:] - sums[..., :-size]) * down[:n - size + 1])


def sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` numbers, from running values within blocks."""
    pad = -len(x) % width
    blocks = np.concatenate([x, np.full(pad, x[-1])]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return best(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text."""
    if len(data) < LENGTH:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    h = string_hashes(data, GRAM)
    width = BEFORE + 1
    low = sliding(h, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, low, edge]), width, np.maximum) == h)
    return at, h[at]


def front_coded(bucket: int, rows: np.ndarray, suffixes, sizes, before, before_sizes, docs, versions, places) -> tuple:
    """One sorted run of suffixes, given by their rows in order."""
    s, n = suffixes[rows], sizes[rows]
    differ = np.concatenate([s[1:] != s[:-1], np.ones((len(s) - 1, 1), dtype=bool)], axis=1)
    shared = np.concatenate([[0], np.minimum(differ.argmax(axis=1), np.minimum(n[1:], n[:-1]))]).astype(np.uint8)
    cells = np.arange(LENGTH)
    tails = s[(cells >= shared[:, None]) & (cells < n[:, None])]
    b = before[rows][np.arange(BEFORE) >= BEFORE - before_sizes[rows][:, None]]
    return (bucket, *(a.tobytes() for a in (shared, n.astype(np.uint8), tails, b, before_sizes[rows].astype(np.uint8),
                                            docs[rows], versions[rows], places[rows])))


def surroundings(frames):
    """``(doc, version, places, around, before, size)`` of the anchors of texts, some at a time.

    ``around`` holds the bytes before and after each anchor, ``before`` and ``size`` say how many of them the text has.
    """
    last = None
    for frame in frames:
        for doc, version, text, places in frame.itertuples(index=False):
            # Repeated rows mostly follow each other; those that do not are left out when suffixes have met.
            if (doc, version) == last:
                continue
            last = doc, version
            data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
            places = np.asarray(places, dtype=np.int64)
            padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            for part in np.split(places, range(RUN, len(places), RUN)):
                around = padded[part[:, None] + np.arange(BEFORE + LENGTH)]
                yield doc, version, part, around, np.minimum(part, BEFORE), np.minimum(len(data) - part, LENGTH)


def contexts(frames):
    """The surroundings of anchors as rows, those of many texts at once."""
    held, n = [], 0

    def flush():
        columns = [np.concatenate(c) for c in zip(*held)]
        held.clear()
        return pd.DataFrame(dict(zip(["doc", "version", "place", "before", "size"], columns))).assign(around=[a.tobytes() for a in columns[-1]])

    for doc, version, places, around, before, size in surroundings(frames):
        held.append((np.full(len(places), doc), np.full(len(places), version), places, before, size, around))
        n += len(places)
        if n >= RUN // 10:
            yield flush()
            n = 0
    if n:
        yield flush()


def from_texts(frames):
    """Columns of suffixes at the anchors of texts; those of one anchor meet."""
    for doc, version, places, around, before, size in surroundings(frames):
        gram = string_hashes(around[:, BEFORE:BEFORE + GRAM], GRAM).ravel()
        yield around[:, BEFORE:], size, around[:, :BEFORE], before, np.full(len(places), doc), np.full(len(places), version), places, gram


def from_contexts(frames):
    """Columns of suffixes given with their surroundings; those of one ``core`` meet."""
    for f in frames:
        around = np.frombuffer(b"".join(f["around"]), dtype=np.uint8).reshape(-1, BEFORE + LENGTH)
        doc, version, place, before, size = (f[c].to_numpy().astype(np.int64) for c in ("doc", "version", "place", "before", "size"))
        yield around[:, BEFORE:], size, around[:, :BEFORE], before, doc, version, place, f["core"].to_numpy().view(np.uint64)


def sorted_runs(buckets: int, suffixes_of):
    """Function from the rows that ``suffixes_of`` reads to front-coded runs."""
    def runs(frames):
        held, n = [], 0

        def flush():
            columns = [np.concatenate(c) for c in zip(*held)]
            suffixes, hashes = columns[0], columns.pop()
            order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{LENGTH}").ravel(), kind="stable")
            bucket = (mixed(hashes) % np.uint64(buckets)).astype(np.int64)[order]
            by_bucket = order[np.argsort(bucket, kind="stable")]
            cuts = np.flatnonzero(np.diff(np.sort(bucket))) + 1
            rows = [front_coded(int(b), part, *columns) for b, part in zip(np.unique(bucket), np.split(by_bucket, cuts))]
            held.clear()
            return pd.DataFrame(rows, columns=[c.split()[0] for c in RUN_SCHEMA.split(", ")])

        for part in suffixes_of(frames):
            held.append(part)
            n += len(part[0])
            if n >= RUN:
                yield flush()
                n = 0
        if n:
            yield flush()
    return runs


def decoded(run) -> tuple[list[bytes], list[int]]:
    """Suffixes of a front-coded run, and how much each shares with its predecessor."""
    out, last, at = [], b"", 0
    for shared, size in zip(run.shared, run.sizes):
        last = last[:shared] + run.tails[at:at + size - shared]
        at += size - shared
        out.append(last)
    return out, list(run.shared)


def merged(runs: list[tuple[list[bytes], list[int]]]):
    """``(run, place, shared)`` of all suffixes in order, by a loser tree.

    Each run's next suffix carries the length of the prefix that it shares with
    the last one given out. The longer prefix wins without a look at the bytes;
    only equal ones are compared, from there on.
    """
    count = len(runs)
    now, at = [r[0][0] for r in runs], [0] * count
    known, losers = [0] * count, [-1] * count

    def play(a, b):
        x, y = now[a], now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        i = known[a]
        if i != known[b]:
            return (a, b) if i > known[b] else (b, a)
        if x == y:
            known[max(a, b)] = len(x)
            return min(a, b), max(a, b)
        end = min(len(x), len(y))
        while i < end and x[i] == y[i]:
            i += 1
        a, b = (a, b) if x[i:i + 1] < y[i:i + 1] else (b, a)
        known[b] = i
        return a, b

    def build(node):
        if node >= count:
            return node - count
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    top = build(1) if count > 1 else 0
    while now[top] is not None:
        yield top, at[top], known[top]
        texts, shared = runs[top]
        at[top] += 1
        now[top], known[top] = (texts[at[top]], shared[at[top]]) if at[top] < len(texts) else (None, 0)
        node = (top + count) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def marked(group: pd.DataFrame) -> pd.DataFrame:
    """``(doc, version, start, end)``: around each anchor, the bytes that an earlier document holds as well."""
    runs = list(group.itertuples(index=False))
    texts = [decoded(r) for r in runs]
    first = np.cumsum([0, *(len(t[0]) for t in texts)])
    order, shared = [], []
    for run, place, same in merged(texts):
        order.append(first[run] + place)
        shared.append(same)
    order = np.array(order)
    anchor = np.cumsum(np.array(shared) < GRAM)

    def column(name, kind):
        return np.concatenate([np.frombuffer(getattr(r, name), dtype=kind) for r in runs])[order]

    docs, versions, places = column("docs", np.int64), column("versions", np.int64), column("places", np.int64)
    sizes, before_sizes = column("sizes", np.uint8).astype(int), column("before_sizes", np.uint8).astype(int)
    # Only anchors with company, in the order of the documents, so that the first of equal strings stays.
    rows = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    rows = rows[np.lexsort((places[rows], versions[rows], docs[rows]))]
    if not len(rows):
        return pd.DataFrame({"doc": [], "version": [], "start": [], "end": []}, dtype="int64")
    # A repeated row brings its suffixes again. They are the same place of one document, not a repeat of it.
    rows = rows[np.r_[True, np.any([np.diff(x[rows]) != 0 for x in (docs, versions, places)], axis=0)]]
    suffix = np.array([s for t in texts for s in t[0]], dtype=f"S{LENGTH}")[order[rows]].view(np.uint8).reshape(-1, LENGTH)
    all_before = np.zeros((first[-1], BEFORE), dtype=np.uint8)
    raw_sizes = np.concatenate([np.frombuffer(r.before_sizes, dtype=np.uint8) for r in runs])
    all_before[np.arange(BEFORE) >= BEFORE - raw_sizes[:, None].astype(int)] = np.frombuffer(b"".join(r.before for r in runs), dtype=np.uint8)
    around = np.concatenate([all_before[order[rows]], suffix], axis=1)
    hashes = np.concatenate([string_hashes(part, LENGTH) for part in np.array_split(around, len(around) // 10_000 + 1)])
    own = mixed(anchor[rows].astype(np.uint64) + np.uint64(1))
    low, high = np.full(len(rows), LENGTH), np.full(len(rows), -1)
    for back in range(BEFORE + 1):
        fits = np.flatnonzero((before_sizes[rows] >= back) & (sizes[rows] >= LENGTH - back))
        key = hashes[fits, BEFORE - back] ^ own[fits]
        o = np.argsort(key, kind="stable")
        again = fits[o[1:][key[o[1:]] == key[o[:-1]]]]
        low[again], high[again] = np.minimum(low[again], back), back
    hit = np.flatnonzero(high >= 0)
    at = places[rows][hit]
    return pd.DataFrame({"doc": docs[rows][hit], "version": versions[rows][hit], "start": at - high[hit], "end": at - low[hit] + LENGTH})


def thinned(suffixes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Splits the suffixes of frequent anchors into groups small enough to be merged.

    Returns the ``(doc, version, start, end)`` already known to be repeated, and
    the suffixes to merge, with the ``core`` that those of a group share.

    A string of ``LENGTH`` bytes starts up to ``BEFORE`` bytes before its anchor. For a
    range of such starts, all strings hold the same core around the anchor, and
    none goes beyond some extent. Suffixes of different cores have no string in
    common. Where a core is still frequent, suffixes equal over the extent repeat
    the earliest of them, and only that one is looked at again for each half of
    the range. At a range of one start, core and extent are one, so no group is left.
    """
    gone, left = [], []
    level = suffixes.withColumns({"low": F.lit(0), "high": F.lit(BEFORE)})
    while True:
        # The range of starts, cut where the text begins or ends.
        level = level.withColumns({"nearest": F.greatest("low", LENGTH - F.col("size")), "farthest": F.least("high", "before")}).where(
            "nearest <= farthest")

        def piece(back, end):
            return F.substring("around", BEFORE + 1 - back, back + LENGTH - end)

        level = stored(level.withColumns({
            "core": F.xxhash64("low", "high", piece(F.col("low"), F.col("high"))),
            "extent": F.xxhash64("low", "high", "nearest", "farthest", piece(F.col("farthest"), F.col("nearest")))}), "frequent-suffixes")
        groups = stored(level.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "suffix-groups")
        few = groups.where(F.col("n") <= FREQUENT)
        left.append(looked_up(level, few, "core").select("doc", "version", "place", "before", "size", "around", "core"))
        often = groups.where(F.col("n") > FREQUENT).select("core")
        if often.isEmpty():
            break
        # Each of these cores has many suffixes, so the cores are few.
        many = level.join(F.broadcast(often), "core", "left_semi")
        earliest = stored(many.groupBy("extent").agg(F.min(F.struct(
            "doc", "version", "place", "before", "size", "around", "low", "high")).alias("first")), "earliest-suffixes")
        stays = earliest.select("extent", "first.doc", "first.version", "first.place")
        gone.append(many.join(stays, ["extent", "doc", "version", "place"], "left_anti").select(
            "doc", "version", (F.col("place") - F.col("farthest")).alias("start"), (F.col("place") - F.col("nearest") + LENGTH).alias("end")))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        level = earliest.select("first.*").select("doc", "version", "place", "before", "size", "around", F.inline(halves))
    return gone, reduce(DataFrame.unionByName, left)


def merged_spans(suffixes: DataFrame, suffixes_of, n: int) -> DataFrame:
    """``(doc, version, start, end)`` of what is repeated around ``n`` suffixes, sorted in runs and merged."""
    return suffixes.mapInPandas(sorted_runs(n // RUN + 1, suffixes_of), RUN_SCHEMA).groupBy("bucket").applyInPandas(
        lambda g: marked(g.drop(columns="bucket")), "doc bigint, version bigint, start bigint, end bigint")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, version, spans)`` of the documents that lose bytes: separate spans in order, ends exclusive.

    ``version`` is the hash of the text that the spans belong to; a null id is
    the smallest number.
    """
    @F.pandas_udf("array<struct<h:bigint,place:int>>")
    def found(texts: pd.Series) -> pd.Series:
        def one(t):
            at, h = anchors(np.frombuffer(t.encode("utf-8", "replace"), dtype=np.uint8))
            return [{"h": x, "place": p} for x, p in zip(h.view(np.int64).tolist(), at.tolist())]
        return texts.map(one)

    prepare(docs.sparkSession)
    rows = docs.where(F.octet_length(text) >= LENGTH).select(
        F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("bigint").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    digests = stored(rows.select("doc", "version", F.unhex(F.md5("text")).alias("same"), F.octet_length("text").cast("bigint").alias("size")), "digests")
    first = stored(digests.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n")).where(
        "first < last"), "first-copies")
    copies = stored(looked_up(digests, first, "same").where("doc > first").select("doc", "version", "size").distinct(), "text-copies")
    single = rows.join(copies, ["doc", "version"], "left_anti")

    every = stored(single.select("doc", "version", F.inline(found("text"))), "anchors")
    repeated = stored(digests.groupBy("doc", "version").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc", "version"), "repeated-rows")
    if not repeated.isEmpty():
        # Only repeated rows have the same anchor more than once.
        twice = every.join(repeated, ["doc", "version"], "left_semi").distinct()
        every = stored(every.join(repeated, ["doc", "version"], "left_anti").unionByName(twice), "single-anchors")
    counts = stored(every.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchor-counts")
    frequent = F.col("n") > FREQUENT
    again = stored(looked_up(every, counts, "h").groupBy("doc", "version").agg(
        F.collect_list(F.when(~frequent, F.col("place"))).alias("places"), F.collect_list(F.when(frequent, F.col("place"))).alias("often")),
        "anchors-again")

    def texts_with(places: str) -> DataFrame:
        return rows.join(again.where(F.size(places) > 0), ["doc", "version"]).select("doc", "version", "text", places)

    spans = merged_spans(texts_with("places"), from_texts, again.agg(F.sum(F.size("places"))).first()[0] or 0)
    if not counts.where(frequent).isEmpty():
        gone, left = thinned(texts_with("often").mapInPandas(contexts, CONTEXT_SCHEMA))
        left = stored(left, "thinned-suffixes")
        spans = reduce(DataFrame.unionByName, [spans, merged_spans(left, from_contexts, left.count()), *gone])
    spans = spans.unionByName(copies.select("doc", "version", F.lit(0).cast("bigint").alias("start"), F.col("size").alias("end")))

    @F.pandas_udf("array<struct<start:bigint,end:bigint>>")
    def joined(groups: pd.Series) -> pd.Series:
        def one(group):
            out = []
            for s, e in sorted((x["start"], x["end"]) for x in group):
                if out and s <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], e)
                else:
                    out.append({"start": s, "end": e})
            return out
        return groups.map(one)

    return spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("s")).select(
        "doc", "version", joined("s").alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_spans`` (removed, null if none) and ``_left`` (the remaining bytes, joined)."""
    spans = stored(repeated_spans(docs, id_col, text), "repeated-spans").select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    out = docs.join(spans, (F.coalesce(docs[id_col], F.lit(-(1 << 63))) == F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_version")), "left")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # What lies between one span and the next, the first and last cut by the text's own ends.
    kept = F.transform(F.sequence(F.lit(0), F.size("_spans")), lambda i: F.struct(
        F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0)).alias("s"),
        F.coalesce(F.get("_spans", i)["start"], F.octet_length(text)).alias("e")))
    parts = F.transform(kept, lambda k: F.hex(F.substring(data, (k["s"] + 1).cast("int"), (k["e"] - k["s"]).cast("int"))))
    return out.withColumn("_left", F.when(F.col("_spans").isNull(), data).otherwise(F.unhex(F.array_join(parts, "")))).drop("_doc", "_version")
