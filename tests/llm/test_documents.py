"""Operators on texts, compared with plain Python on made-up rows."""

import array
import random
import time

import pytest
from pyspark.sql import functions as F

from dugout.llm import bpe, credentials, jaccard, licenses, lines, mixing, passages, quality
from dugout.llm.common import stored

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up: nulls, blanks, a long text, copies, near-copies and shared passages."""
    base = prose(1, 300)
    passage = prose(2, 60)
    return [None, "", " \n\t ", base, base, base.replace("w7 ", "w8 ", 1), prose(3, 5000), passage + "\n" + prose(4, 80),
            prose(5, 80) + "\n" + passage, "two words", "two words", "x" * 3000, "é" * 200 + "\n" + passage.upper()]


def test_quality_ledger(documents, texts):
    rows = {r.doc_id: r for r in quality.quality_ledger(documents(texts + ["a b c d e f a b c d e g h i j k l m n o p q r s t u"])).collect()}
    assert rows[0].n_words == 0 and rows[2].n_words == 0 and rows[6].n_words == 5000
    assert rows[len(texts)].n_repeat_words == 10
    kept = quality.kept_documents(documents(texts))
    assert kept.columns == documents(texts).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if i < len(texts) and r.fail_bits == 0}
    ledger = quality.quality_ledger(documents(texts))
    assert {r.rule: r.failed for r in quality.ablations(ledger).collect()}["few_words"] == 6
    assert quality.ablations(ledger.limit(0)).count() == 0


def test_repeated_lines(documents):
    docs = documents(["Hello wide world\nshort\nkept line here", " hello WIDE world \nshort\nnew line here", None, "hello wide world"])
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert got == {0: "Hello wide world\nshort\nkept line here", 1: "short\nnew line here", 2: None}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_secrets_by_owner(documents):
    # Credentials made up for the test.
    shared, own = "password=examplevalue1", "token: 'q8Zr5TnW2x'"
    found = credentials.scan_secrets(documents([shared, "é " + shared, shared + " " + own, None])).orderBy("doc").collect()
    assert [(s.start, s.end, s.live) for s in found[1].secrets] == [(2, 24, False)]
    assert [s.live for s in found[2].secrets] == [False, True]


def test_bpe_equals_library(documents, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.vocabulary_file())
    odd = texts + ["a  b\n\n c\x1c\x85d", "<|endoftext|> 日本 🎉", "aaaaaaa" * 50]
    for r in bpe.with_tokens(documents(odd)).collect():
        want = library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert list(array.array("I", r.ids)) == want and r.n_tokens == len(want)
        assert r.decoded == (odd[r.doc_id] or "")


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies(documents, texts, size, percent):
    assert_links(texts, documents, size, percent)


@pytest.mark.parametrize("size, percent", [(1, 50), (3, 90), (5, 80)])
def test_near_copies_around_the_threshold(documents, size, percent):
    """Made-up texts of 3 to 120 words, each with versions from barely to heavily edited, beside a passage that all share."""
    r, texts, passage = random.Random(9), [], prose(8, 40).split()
    for _ in range(40):
        base = [r.choice(WORDS) for _ in range(r.randint(3, 120))] + passage * r.randint(0, 1)
        for _ in range(5):
            at = r.randint(0, len(base))
            cut = r.randint(0, len(base) // 5)
            texts.append(" ".join(base[:at] + [r.choice(WORDS) for _ in range(r.randint(0, 2))] + base[at + cut * r.randint(0, 1):]))
    assert_links(texts, documents, size, percent)


def test_documents_stored_twice_meet_once(documents, texts):
    sets = jaccard.points(documents(texts + [prose(k, 60) + " " + texts[3] for k in range(20, 24)]), "doc_id", "text", 5, 80).where("n > 0")
    once, twice = ([tuple(r) for r in jaccard.meeting_keys(s).collect()] for s in (sets, sets.unionByName(sets)))
    assert len(twice) == len(set(twice)) and set(once) <= set(twice)


def assert_links(texts, documents, size, percent):
    """Compares components with those of all pairs."""
    sets = {}
    for i, t in enumerate(texts):
        w = "".join(c.lower() if c < "\x80" else c for c in t or "").split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size, 0) + 1)} if w else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    got = {r.id: (r.n_shingles, r.component) for r in jaccard.near_copies(documents(texts), size=size, percent=percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_repeated_passages(documents, texts):
    assert_repeats_go(documents, texts)


@pytest.mark.parametrize("frequent", [2, 12])
def test_widespread_passages_are_split(documents, monkeypatch, frequent):
    """Made-up texts that share a passage, whole or cut at either end, some with the same words around it."""
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    r, passage = random.Random(12), prose(2, 60)
    texts = [prose(20 + i % 30, 12)[r.randint(0, 9):] + passage[r.choice([0, 0, 3, 90]):len(passage) - r.choice([0, 0, 5, 120])] + prose(60 + i % 7, 9)
             for i in range(80)]
    assert_repeats_go(documents, texts + [passage, passage[:130], passage[-130:], passage * 3])


def assert_repeats_go(documents, texts):
    """Compares what is left with a search for every string of 100 bytes."""
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            gone |= set(range(s, s + 100)) if data[s:s + 100] in seen else set()
            seen.add(data[s:s + 100])
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r._left) for r in passages.without_repeats(documents(texts)).collect()} == want


def test_repeated_row_shares_a_passage(documents):
    """A made-up document stored twice keeps the passage that a later one loses."""
    passage = prose(2, 60)
    docs = documents([prose(1, 50) + passage, passage + prose(3, 50)])
    got = [(r.doc_id, len(r._left) == len(r.text.encode())) for r in
           passages.without_repeats(docs.unionByName(docs.where("doc_id = 0"))).orderBy("doc_id").collect()]
    assert got == [(0, True), (0, True), (1, False)]


def test_mix_meets_budget(documents):
    docs = documents([prose(i, 20 + i % 9) for i in range(600)])
    total = docs.agg(F.sum(mixing.estimated_tokens())).first()[0]
    out = mixing.mix(docs, F.lit("all"), budget_share=0.5, exponent=0.0, max_epochs=1)
    by_source = {r[0]: r[1] for r in out.groupBy("source").agg(F.sum(mixing.estimated_tokens() * F.col("_copies"))).collect()}
    assert 0.97 * total / 2 <= sum(by_source.values()) <= total / 2
    assert max(by_source.values()) - min(by_source.values()) < 0.05 * total
    assert mixing.mix(docs.limit(0), F.lit("all")).count() == 0


def test_budgets_follow_given_targets(spark):
    """Made-up sizes: one source is short, its siblings fill in before other languages, and those before other domains."""
    sizes = [("web", "en", "a", 100), ("web", "en", "b", 4000), ("web", "de", "c", 3000), ("web", None, "d", 3000), ("books", "en", "e", 9900)]
    leaves = spark.createDataFrame(sizes, "domain string, lang string, source string, tokens bigint")

    def takes(targets, share=0.2):
        return {r.source: r["take"] for r in mixing.leaf_budgets(leaves, share, 1.0, 1, targets).collect()}

    targets = {("web",): 0.5, ("books",): 0.5, ("web", "en"): 0.6, ("web", "en", "a"): 0.5, ("web", "en", "b"): 0.5}
    assert takes(targets) == {"a": 100, "b": 1100, "c": 400, "d": 400, "e": 2000}
    # All of English on the web falls short of its share: the other languages take over, equally by size.
    assert takes({("web",): 0.5, ("web", "en"): 0.9}, 0.8) == {"a": 100, "b": 4000, "c": 1950, "d": 1950, "e": 8000}
    # No share is left for German, which then only fills gaps.
    assert takes({("web",): 1.0, ("web", "en"): 0.5, ("web", None): 0.5})["c"] == 0


def test_licenses(documents):
    texts = ["Some words.\nReleased under the MIT License.\nMore.", None, "", "released under no licence at all"]
    got = [[m.license for m in r.licenses] for r in licenses.with_licenses(documents(texts)).orderBy("doc_id").collect()]
    assert got == [["MIT"], [], [], []]


@pytest.mark.parametrize("name, kind, version", [
    ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")])
def test_license_headers_in_comments(name, kind, version):
    notice = (f"Copyright (C) the authors\n\nThis program is free software; you can redistribute it and/or modify\nit under the terms of the "
              f"GNU {kind}General Public License as published by\nthe Free Software Foundation; either version {version} of the License, or\n"
              "(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    for mark in (" * ", "# "):
        text = "\n".join(mark + line for line in notice.split("\n")) + "\nint main() { return 0; }"
        found = licenses.scan(text, licenses.Templates(licenses.TEMPLATES, licenses.LIKENESS))
        assert [m["license"] for m in found] == [name]
        assert text[found[0]["start"]:found[0]["end"]].startswith("This program") and found[0]["dice"] == 1


def test_anchors_of_passages_are_not_shuffled_to_be_told_apart(documents, texts, monkeypatch):
    """Only repeated rows repeat anchors; those of all other texts are stored where they are found."""
    plans, stored = {}, passages.stored

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(passages, "stored", seen)
    passages.repeated_spans(documents(texts))
    assert "Aggregate" not in plans["anchors"]


def test_stored_tables_leave_no_shuffled_rows(documents, texts):
    spark = documents(texts).sparkSession

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    moved = stored(documents(texts).repartition(3, "doc_id"), "moved")
    # Spark deletes the files in the background.
    end = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert moved.count() == len(texts)
