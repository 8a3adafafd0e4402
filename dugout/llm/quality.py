"""Quality rules as a bitmask ledger.

``quality_ledger`` evaluates every rule once per document and stores the
measurements and one bit per failed rule. Policies are versioned sets of rules:
applying one, or asking what each of its rules adds (an ablation), reads only
the stored bits.

Null and empty texts have no words and fail ``few_words``. Rows are judged one
by one, so repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import BLANK_RUN, sealed, window_hashes, words

WINDOW = 5

#: Rule name -> condition under which a document fails it. A rule's bit is its place in this table.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policy version -> rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}
CURRENT = "v2"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def mask(rules) -> int:
    """Bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``_quality`` of measurements and ``fail_bits``.

    Repeated words are those in a window of five words that occurs twice or more
    in the text. Windows are compared by 64-bit hashes within one document.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    df = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    df = df.withColumn("_grams", window_hashes(F.col("_words"), WINDOW))
    # Hashes with their places, sorted, so that equal windows stand side by side; only where any are equal.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    df = df.withColumn("_places", F.sort_array(F.transform(F.filter("_sorted", lambda s, i: (
        s["g"] == F.get("_sorted", i - 1)["g"]) | (s["g"] == F.get("_sorted", i + 1)["g"])), lambda s: s["i"])))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    df = df.withColumn("_m", F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(value, BLANK_RUN, "")).cast("bigint").alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").cast("bigint").alias("n_lines")))
    df = sealed(df.drop("_grams", "_sorted"), "_sealed", F.col("_m")).drop("_words", "_lines", "_places", "_m")
    return df.withColumn("_quality", F.struct("_sealed.*", fail_bits("_sealed").alias("fail_bits"))).drop("_sealed")


def fail_bits(measures: str) -> Column:
    """One bit per failed rule, from a struct column of measurements."""
    def rule(i, condition):
        for m in MEASURES:
            condition = condition.replace(m, f"{measures}.{m}")
        return F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
    total = F.lit(0)
    for i, condition in enumerate(RULES.values()):
        total = total + rule(i, condition)
    return total.cast("bigint")


def passes(bits: Column, policy: str = CURRENT) -> Column:
    """Whether no rule of the policy failed."""
    return bits.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, measurements and ``fail_bits``."""
    return measured(docs.select(id_col, text), text).select(id_col, "_quality.*")


def kept_documents(docs: DataFrame, policy: str = CURRENT, text: str = "text") -> DataFrame:
    """The documents that pass the policy, with the columns they came with."""
    return measured(docs, text).where(passes(F.col("_quality.fail_bits"), policy)).drop("_quality")


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy does: ``(policy, rule, failed, failed_alone)``.

    ``failed_alone`` counts the documents that would be kept without the rule.
    The ledger shrinks to one row per bit pattern before rules are looked at.
    """
    patterns = ledger.groupBy("fail_bits").agg(F.count(F.lit(1)).alias("n"))
    whole = mask(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("bigint").alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("fail_bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("fail_bits").bitwiseAND(F.lit(whole)) == F.col("bit")
    return patterns.select("fail_bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("failed_alone")).select(
        F.lit(policy).alias("policy"), "rule", "failed", "failed_alone")
