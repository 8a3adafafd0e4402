"""Secret scan that tells copied examples from live-looking credentials by who holds them.

Every text is searched for candidates of several kinds. Candidate values are
hashed and counted over the whole corpus by distinct repositories and owners:
a value that several owners share is an example that people copy, one that a
single owner holds looks live. Texts and secret values never leave the scan;
results carry spans, counts and hashes.

Null and empty texts hold no secrets. Rows equal in id are told apart by their
text; repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import stored


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its pattern, the group that holds the value, and the shortest value."""
    name: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans with one start are listed. The first three are the base kinds.
KINDS = (
    Kind("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "(?<![0-9a-f])[0-9a-f]{24,}"),
    Kind("forge", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Kind("signed", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{16,}"),
    Kind("private", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]{64,}"),
)
BASE_KINDS = 3

#: A value held by at least this many owners is an example.
SHARED_BY = 3


def _found(kind: Kind, text: F.Column, order: int) -> F.Column:
    """Matches of a kind in order; what lies between them and how long they are gives their places."""
    pattern = kind.pattern
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if kind.group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(kind.group))
    gaps = F.split(text, pattern, -1)
    rows = F.transform(whole, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"),
        F.length(F.get(value, i)).alias("value_size"), F.sha2(F.get(value, i), 256).alias("value")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(
        "array<struct<kind:int,i:int,gap:int,size:int,value_size:int,value:string>>"))


def candidates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", repository: str = "source",
               owner: str | None = None) -> DataFrame:
    """``(doc, version, repository, owner, kind, start, end, value)`` of every candidate.

    ``owner`` defaults to the part of the repository name before the first
    slash. Places are code points, the end exclusive; ``value`` is a SHA-256.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    held_by = F.coalesce(F.col(owner) if owner else F.substring_index(F.col(repository).cast("string"), "/", 1), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), held_by.alias("owner"),
        F.inline(F.flatten(F.array(*[_found(k, body, n) for n, k in enumerate(KINDS)]))))
    before = Window.partitionBy("doc", "version", "repository", "kind").orderBy("i")
    # Repeated rows carry each match several times over with one number; they count once.
    rows = rows.distinct().withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before).cast("bigint"))
    least = F.element_at(F.array(*[F.lit(k.least) for k in KINDS]), F.col("kind") + 1)
    return rows.where(F.col("value_size") >= least).select(
        "doc", "version", "repository", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value")


def ownership(found: DataFrame) -> DataFrame:
    """``(value, n_repositories, n_owners)`` of every candidate value.

    Rows shrink to one per value, repository and owner before they are counted,
    so a value that is copied everywhere stays small.
    """
    holders = found.groupBy("value", "repository", "owner").agg(F.count(F.lit(1)).alias("n"))
    return holders.groupBy("value").agg(F.count_distinct("repository").alias("n_repositories"),
                                        F.count_distinct("owner").alias("n_owners"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", repository: str = "source",
                 owner: str | None = None, shared_by: int = SHARED_BY) -> DataFrame:
    """One row per document that holds secrets: ``(doc, version, secrets)``.

    ``secrets`` is an array of ``(start, kind, end, value, n_owners, live)`` in
    text order, ``kind`` the number of the kind; a value is ``live`` when fewer
    than ``shared_by`` owners hold it.
    """
    found = stored(candidates(docs, id_col, text, repository, owner), "secret-candidates")
    judged = found.join(ownership(found), "value").withColumn("live", F.col("n_owners") < shared_by)
    return judged.select("doc", "version", F.struct("start", "kind", "end", "value", "n_owners", "live").alias("s")).groupBy(
        "doc", "version").agg(F.array_sort(F.collect_set("s")).alias("secrets"))
