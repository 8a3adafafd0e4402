"""URL filter on made-up addresses."""

import math
import random
from collections import Counter

from dugout.llm import urls
from dugout.llm.urls import ALLOW, BLOCK, Rule

RULES = [Rule("com", "/", ALLOW), Rule("example.com", "/en/", BLOCK), Rule("www.example.com", "/en/", ALLOW)]


def judged(spark, addresses, rules=RULES):
    rows = spark.createDataFrame([(i, u, "own", 1.0) for i, u in enumerate(addresses)], "id int, url string, host string, _label double")
    return [(r.host, r.path, r.rule, r.verdict) for r in urls.filtered(rows, rules).orderBy("id").collect()]


def test_longest_rule_of_host_and_path_decides(spark):
    got = judged(spark, [
        "https://Example.COM/en/1?q=/x", "https://www.example.com/en/2", "https://a.www.example.com/en/", "https://example.com/enough",
        "https://badexample.com/en/", "https://example.com", "http://a.com#/en/", "mailto:x@a.com", None, "x://ÄB.com/a\nb#c", "://://"])
    assert [g[:3] for g in got] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"),
        ("a.www.example.com", "/en/", "www.example.com/en/"), ("example.com", "/enough", "com/"), ("badexample.com", "/en/", "com/"),
        ("example.com", "", None), ("a.com", "", None), ("", "", None), ("", "", None), ("Äb.com", "/a\nb", "com/"), (":", "//", None)]
    assert [g[3] for g in got][:5] == [BLOCK, ALLOW, ALLOW, ALLOW, ALLOW] and {g[3] for g in got} == {ALLOW, BLOCK}


def test_without_labels_or_with_one_kind(spark):
    assert judged(spark, ["https://a.org/", None]) == [("a.org", "/", None, ALLOW), ("", "", None, ALLOW)]
    assert [g[3] for g in judged(spark, ["https://a.org/", "https://b.com/"], [Rule("com", "/", BLOCK)])] == [BLOCK, BLOCK]
    assert judged(spark, []) == []


def test_features(spark):
    rows = spark.createDataFrame([("a://b.a/aa/?b=1&b",), ("",), (None,)], "url string")
    got = [[round(r[c], 3) for c in urls.FEATURES[:7]] for r in urls.with_lexical_features(rows, "url").collect()]
    entropy = -sum(n / 17 * math.log2(n / 17) for n in Counter("a://b.a/aa/?b=1&b").values())
    assert got == [[17, 3, 1, 2, round(1 / 17, 3), round(entropy, 3), 2], [0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 1, 0, 0, 0]]


def test_held_out_accuracy(spark):
    """Long addresses with many digits and parameters are bad, whatever their host; one host holds a third of all."""
    r = random.Random(4)

    def address(bad):
        host = "big.example.org" if r.random() < 0.3 else f"h{r.randrange(50)}.example.{r.choice(['org', 'net', 'info'])}"
        if bad:
            return f"https://{host}/" + "".join(r.choices("0123456789abcdef", k=r.randrange(15, 40))) + "?a=1&b=22&id=" + str(r.randrange(10 ** 6))
        return f"https://{host}/" + "/".join(r.choices(["news", "about", "team", "report", "article"], k=r.randrange(1, 4)))

    rows = [(address(bad), BLOCK if bad else ALLOW) for bad in (r.random() < 0.4 for _ in range(1500))]
    judge = urls.trained(spark.createDataFrame(rows[:1000], "url string, verdict string"))
    held_out = judge.judged(spark.createDataFrame(rows[1000:], "url string, truth string")).collect()
    assert sum(x.truth == x.verdict for x in held_out) / 500 > 0.95
