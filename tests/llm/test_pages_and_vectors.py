"""Web pages and embeddings, on made-up rows."""

import math

import numpy as np
import pytest

from dugout.llm import embeddings, pages


def test_main_text(spark):
    notice = "<div class='x1'>We changed our terms</div>"
    rows = [(i, "https://a.example/p", f"<nav>Menu</nav>{notice}<div class='x2'>Story {i} &amp; more<br>here</div><footer>f</footer>") for i in range(6)]
    rows += [(6, "https://b.example/", "<aside>no</aside><article><header><h1>T</h1></header><p>a <b>b</b>c<p>d<div class='comments'>hi</div></article>"),
             (7, None, None), (8, "", "<script>var a='</p>'</script>"), (9, "x", "plain &lt; text <a href=")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Story {i} & more here" for i in range(6)}, 6: "T a bc d", 7: "", 8: "", 9: "plain < text"}


def test_articles_are_judged_by_their_contents(spark):
    """Made-up pages: names that speak of topics, a notice within articles, a story beside a teaser, and a copied article."""
    notice = "<div class='x1'>We changed our terms</div>"
    rows = [(i, "https://a.example/", f"<article class='post category-social'>{notice}<p>Story {i}</p></article>") for i in range(6)]
    rows += [(10 + i, "https://b.example/", f"<article><p>Read this too</p></article><div class='story'>Story {i}</div>") for i in range(6)]
    rows += [(20 + i, "https://c.example/", "<article><h1>Copied</h1><p>to many pages</p></article>") for i in range(6)]
    rows += [(30, "https://d.example/", "<article><section id='discussion'>We found</section><section id='search-algorithms'>that</section></article>")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{k + i: f"Story {i}" for k in (0, 10) for i in range(6)}, **{20 + i: "Copied to many pages" for i in range(6)}, 30: "We found that"}


@pytest.mark.parametrize("n", [1, 6])
@pytest.mark.parametrize("inside,want", [
    ("<p>Story {i}</p><div class='comments'>Reader {i} says no</div>", "Story {i}"),
    ("<p>Story {i}</p><article class='comment'><p>Reader {i} says no</p></article>", "Story {i}"),
    ("<div class='advert'>Buy {i} now</div><p>Story {i}</p>", "Story {i}"),
    ("<p>Sign up for our letter</p><p>Story {i}</p>", "Story {i}"),
    ("<p>Story {i}<span class='advert'><span>Buy</span> now</span> goes on</p>", "Story {i} goes on"),
    ("<p>Story {i}</p><a class='advert'><div>Buy now</div></a>", "Story {i}"),
    ("<p>Story {i}<span class='ad'>Buy {i}<p>and {i} more</p>", "Story {i} and {i} more"),
    ("<p>Story {i}</p><ol class='comment-list'><li>Reader {i}</li></ol><div id='comments'>Reader</div>", "Story {i}"),
    ("<div class='category-social'>Story {i}</div><section id='search'>about <i>search</i></section>", "Story {i} about search"),
])
def test_what_is_no_article_goes_from_sites_of_any_size(spark, n, inside, want):
    """Made-up pages with comments, adverts and notices inside their articles."""
    if "search" in inside and n > 1:
        inside = inside.replace("about", "about {i}")
        want = want.replace("about", "about {i}")
    rows = [(i, "https://a.example/", f"<body><article class='post category-social'>{inside.format(i=i)}</article></body>") for i in range(n)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: want.format(i=i) for i in range(n)}


def test_repeated_lines_are_notices_unless_the_page_is_a_copy(spark):
    """Made-up pages: a notice in plain paragraphs, and six versions of one article."""
    rows = [(i, "https://a.example/", f"<article><p>Our shop moves in May</p><p>Story {i}</p></article>") for i in range(6)]
    rows += [(10 + i, "https://b.example/", f"<article><p>First</p><p>Second</p><p>Version {i}</p></article>") for i in range(6)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(6)}, **{10 + i: f"First Second Version {i}" for i in range(6)}}


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    base = r.standard_normal((300, 16))
    near = base[:60] + 0.02 * r.standard_normal((60, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:10]]))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [math.nan] * 16, 1), (n + 3, base[0].tolist(), None), (n + 4, [1.0, None], 0)]
    got = {x.id: (x.n_links, x.component) for x in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    v = np.array([x[1] for x in rows[:n]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([x[2] for x in rows[:n]])
    linked = (v @ v.T >= 0.98) & (label[:, None] == label)
    assert {i: got[i][0] for i in range(n)} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))
    assert all(got[i] == (0, i) for i in range(n, n + 5))
    assert all(got[300 + i][1] == i for i in range(60) if linked[i, 300 + i])


def test_large_groups_of_near_vectors_are_split(spark, monkeypatch):
    """Made-up vectors, nearly equal, that share their leaves."""
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.ones(8) + 0.001 * np.random.default_rng(4).standard_normal((300, 8)))]
    placed = spark.createDataFrame([(i, v, label, [7]) for i, v, label in rows], "id bigint, v array<double>, label int, leaves array<bigint>")
    met = embeddings.dealt(placed, 50).groupBy("low", "high").count().collect()
    assert len(met) == 21 and max(r["count"] for r in met) < 150
    monkeypatch.setattr(embeddings, "PART", 50)
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component) for r in got} == {(299, 0)} and len(got) == 300


def test_leaves_of_deep_trees_hold_the_near_vectors(spark, monkeypatch):
    """Made-up vectors in trees of seven cuts: links are those of a comparison of all pairs, but for one in a hundred."""
    monkeypatch.setattr(embeddings, "LEAF", 25)
    r = np.random.default_rng(6)
    base = r.standard_normal((2000, 32))
    v = np.concatenate([base, *(base[:500] + s * r.standard_normal((500, 32)) for s in (0.05, 0.19))])
    got = {x.id: x.n_links for x in embeddings.near_duplicates(spark.createDataFrame(
        [(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>, label int")).collect()}
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = (v @ v.T >= 0.98).sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(got.values()) >= 0.99 * links.sum() > 1000
