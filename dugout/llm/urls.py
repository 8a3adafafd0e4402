"""URL filter: listed rules first, then a model of how blocked addresses look.

Rules name a host and the start of a path. A rule fits its host and all
subdomains; the longest one that fits decides. Other addresses are judged by
gradient-boosted trees on what can be read off the address alone: length,
depth, share of digits, entropy of the characters, number of parameters, and
how often addresses with the same host ending were blocked. The trees are
trained on labelled addresses, for instance those that the rules decide. Both
verdicts weigh the same there, however many addresses have them, so that one
without any sign of either is allowed.

Null addresses and those without ``://`` have an empty host and path; no rule
fits them, and they are judged like others. Without labelled addresses
everything is allowed; if all labels agree, the rest gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import lower_ascii, stored

ALLOW, BLOCK = "allow", "block"
#: Host, then path, after the first "://".
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Labelled addresses that the trees are trained on, about; host endings are counted over all.
SAMPLE = 50_000
TREES, DEPTH = 20, 4
#: Labelled addresses of average verdict that every host ending is counted to have besides its own.
PRIOR = 20.0
#: One in so many labelled addresses is shown to the trees as if its host ending were new, so that they can judge new ones.
UNSEEN = 4
FEATURES = ("_length", "_host_length", "_depth", "_labels", "_digits", "_entropy", "_parameters", "_ending_seen", "_ending_blocked")


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, with A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def ruled(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as ``struct(name, verdict)``; null if none fits. Of equally long ones the first counts."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(reversed(list(rules)), key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Entropy of a text's characters in bits; 0 for an empty text."""
    letters = F.split(text, "")
    n = F.size(letters)
    shares = F.transform(F.array_distinct(letters), lambda c: (n - F.size(F.array_remove(letters, c))) / n)
    return -F.aggregate(shares, F.lit(0.0), lambda total, share: total + share * F.log2(share))


def with_lexical_features(addresses: DataFrame, url: str) -> DataFrame:
    """``addresses`` with the features that need no other address, and ``_ending``, the last label of the host."""
    text, host, path = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    query = F.regexp_extract(text, r"(?s)^[^?#]*\?([^#]*)", 1)
    return addresses.select(
        "*", F.length(text).cast("double").alias("_length"), F.length(host).cast("double").alias("_host_length"),
        F.size(F.array_remove(F.split(path, "/"), "")).cast("double").alias("_depth"),
        F.size(F.split(host, r"\.")).cast("double").alias("_labels"),
        (F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))).alias("_digits"),
        entropy(text).alias("_entropy"),
        F.size(F.array_remove(F.split(query, "&"), "")).cast("double").alias("_parameters"),
        F.substring_index(host, ".", -1).alias("_ending"))


@dataclass
class Judge:
    """A trained model with the host endings of its labelled addresses; without trees it always says ``usual``."""
    endings: DataFrame | None
    blocked: float
    trees: GBTClassificationModel | None
    usual: str = ALLOW

    def with_endings(self, addresses: DataFrame) -> DataFrame:
        joined = addresses.join(self.endings, "_ending", "left")
        seen = F.coalesce("_seen", F.lit(0))
        return joined.withColumns({
            "_ending_seen": F.log1p(seen.cast("double")),
            "_ending_blocked": (F.coalesce("_bad", F.lit(0)) + PRIOR * self.blocked) / (seen + PRIOR)}).drop("_ending", "_seen", "_bad")

    def judged(self, addresses: DataFrame, url: str = "url", out: str = "verdict") -> DataFrame:
        """``addresses`` with the model's verdict."""
        if self.trees is None:
            return addresses.withColumn(out, F.lit(self.usual))
        features = _assembled(self.with_endings(with_lexical_features(addresses, url)))
        found = self.trees.transform(features).withColumn("_verdict", F.when(F.col("_prediction") == 1, BLOCK).otherwise(ALLOW))
        return found.select(*addresses.columns, F.col("_verdict").alias(out))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(features)


def trained(labelled: DataFrame, url: str = "url", verdict: str = "verdict", sample: int = SAMPLE) -> Judge:
    """A judge that learnt from addresses with a verdict; the trees see a hash sample of about ``sample`` addresses."""
    labelled = labelled.select(F.col(url).alias("_url"), (F.col(verdict) == BLOCK).cast("double").alias("_label"))
    features = stored(with_lexical_features(labelled, "_url"), "labelled-addresses")
    n, bad = features.agg(F.count(F.lit(1)), F.sum("_label")).first()
    if not n or bad in (0, n):
        return Judge(None, 0.0, None, BLOCK if n and bad else ALLOW)
    judge = Judge(stored(features.groupBy("_ending").agg(F.count(F.lit(1)).alias("_seen"), F.sum("_label").alias("_bad")), "host-endings"),
                  bad / n, None)
    some = features.where(F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < sample / n * 1_000_000)
    # A bounded sample: few partitions keep the many short passes over it cheap.
    some = judge.with_endings(some.withColumn("_ending", F.when(F.pmod(F.xxhash64("_url", F.lit(1)), F.lit(UNSEEN)) > 0, F.col("_ending"))))
    weight = F.when(F.col("_label") == 1, n / bad).otherwise(n / (n - bad)).alias("_weight")
    some = stored(_assembled(some).select("_features", "_label", weight).coalesce(4), "address-sample")
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", predictionCol="_prediction",
                          maxIter=TREES, maxDepth=DEPTH, seed=1)
    judge.trees = trees.fit(some).setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return judge


def filtered(addresses: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """``addresses`` with ``host, path, rule, verdict``; the trees learn from the addresses that the rules decide."""
    rules = list(rules)
    first = addresses.withColumn("_rule", ruled(rules, host_of(F.col(url)), path_of(F.col(url))))
    known = first.select(F.col(url).alias("url"), F.col("_rule.verdict").alias("verdict")).where("verdict IS NOT NULL")
    found = trained(known).judged(first, url, "_judged")
    kept = [c for c in addresses.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col("_rule.name").alias("rule"),
                        F.coalesce("_rule.verdict", "_judged").alias("verdict"))
