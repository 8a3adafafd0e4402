"""Mixing sources to target weights under a token budget.

Sources form a tree of domain, language and source. The budget goes down the
tree by weight. Target weights can be given for any branch; the others share
what is left of their parent by size. What a child cannot fill, because its tokens times the allowed
epochs fall short, goes to its siblings; only what a whole branch cannot fill
goes on to the branch's own siblings. Each leaf then takes whole epochs of its
documents, and of the next epoch the longest prefix, in an order seeded per
epoch, that fits the rest.

Every document counts at least one token. Null levels form branches of their
own. Rows equal in id share one place in the order and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import stored

#: Each leaf's prefix is first found to one of 2 to this power slices of its order.
SLICE_BITS = 12
#: Weight of branches for which the targets leave nothing: they are used only where their siblings fall short.
LEAST_SHARE = 1e-9


def estimated_tokens(text: str = "text") -> Column:
    """About one token for every four bytes, at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("bigint")


def share_out(nodes: DataFrame, parent: list[str], budget: Column, capacity: str, weight: str, out: str) -> DataFrame:
    """``nodes`` with ``out``: the parent's budget shared by weight, no child above its capacity.

    Children fill up in the order of capacity per weight, so the level at which
    the rest share what is left is a running sum over the sorted siblings.
    """
    by = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = by.orderBy(F.col(capacity) / F.col(weight), "_node")
    df = nodes.withColumns({
        "_budget": budget.cast("double"),
        "_full": F.coalesce(F.sum(capacity).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double"),
        "_rest": F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))})
    # The level if this child and all after it stay below their capacity; the first that does sets it for all.
    df = df.withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_rest"))
    level = F.min(F.when(F.col("_level") * F.col(weight) <= F.col(capacity), F.struct(
        (F.col(capacity) / F.col(weight)).alias("o"), F.col("_node").alias("n"), F.col("_level").alias("level")))).over(by)
    df = df.withColumn("_set", level["level"])
    return df.withColumn(out, F.when(F.col("_set").isNull(), F.col(capacity).cast("double")).otherwise(
        F.least(F.col(capacity).cast("double"), F.col("_set") * F.col(weight)))).drop(
        "_budget", "_full", "_rest", "_level", "_set")


def target_share(targets: Mapping[tuple, float], path: list[str]) -> Column:
    """Share of the parent's budget that ``targets`` give the branch named by the columns in ``path``; null if none."""
    share = F.lit(None).cast("double")
    for names, value in targets.items():
        if len(names) == len(path):
            here = F.lit(True)
            for column, name in zip(path, names):
                here = here & F.col(column).eqNullSafe(F.lit(name))
            share = F.when(here, F.lit(float(value))).otherwise(share)
    return share


def leaf_budgets(leaves: DataFrame, budget_share: float, exponent: float, max_epochs: int,
                 targets: Mapping[tuple, float] | None = None) -> DataFrame:
    """Token budget ``take`` of each leaf ``(domain, lang, source, tokens)``.

    Weights are the token counts of a node to the power ``exponent``: 1 keeps
    the natural mix, 0 treats siblings alike. ``targets`` name branches by their
    path, as ``("web", "en")``, and give them a share of their parent's budget;
    siblings without one share the rest by weight, and only fill gaps if nothing
    is left. The whole budget is ``budget_share`` of all tokens.
    """
    # One row per source: the tables from here on are as long as the list of sources.
    levels = ["domain", "lang", "source"]
    df = leaves.withColumn("leaf_room", F.col("tokens") * F.lit(max_epochs))
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    df = df.withColumn("_budget0", total * F.lit(budget_share))
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        nodes = df.groupBy(*here).agg(F.sum("tokens").alias("n"), F.sum("leaf_room").alias("room"),
                                      F.max(f"_budget{depth}").alias("b")).withColumns(
            {"w": F.pow("n", F.lit(exponent)), "_node": F.coalesce(F.col(level).cast("string"), F.lit(""))})
        if any(len(names) == depth + 1 for names in targets or {}):
            siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
            nodes = nodes.withColumn("share", target_share(targets, here))
            rest = F.greatest(1 - F.sum(F.coalesce("share", F.lit(0.0))).over(siblings), F.lit(LEAST_SHARE))
            by_size = F.col("w") / F.sum(F.when(F.col("share").isNull(), F.col("w"))).over(siblings)
            nodes = nodes.withColumn("w", F.greatest(F.coalesce("share", rest * by_size), F.lit(LEAST_SHARE))).drop("share")
        given = share_out(nodes, above, F.col("b"), "room", "w", "given").select(
            *[F.col(c).alias(f"_{c}") for c in here], F.col("given").alias(f"_budget{depth + 1}"))
        same = [df[c].eqNullSafe(given[f"_{c}"]) for c in here]
        match = same[0]
        for s in same[1:]:
            match = match & s
        df = df.join(given, match).drop(*[f"_{c}" for c in here])
    return df.select(*levels, "tokens", F.floor(F.col("_budget3") + F.lit(1e-6)).cast("bigint").alias("take"))


def mix(docs: DataFrame, domain: Column, lang: str = "lang", source: str = "source", id_col: str = "doc_id",
        tokens: Column | None = None, budget_share: float = 0.8, exponent: float = 0.7, max_epochs: int = 2,
        seed: int = 17, targets: Mapping[tuple, float] | None = None) -> DataFrame:
    """``docs`` taken ``_copies`` times each to meet the target weights; documents not taken are left out.

    Texts are read where they lie and never shuffled: what comes back to each
    document is one cut per leaf, the last place of the partial epoch.
    """
    slim = stored(docs.select(domain.alias("domain"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                              F.col(id_col).alias("id"), (tokens if tokens is not None else estimated_tokens()).alias("n")), "mix")
    leaf = ["domain", "lang", "source"]
    takes = leaf_budgets(slim.groupBy(*leaf).agg(F.sum("n").alias("tokens")), budget_share, exponent, max_epochs, targets)
    takes = stored(takes.select(*[F.col(c).alias(f"_{c}") for c in leaf], F.floor(F.col("take") / F.col("tokens")).alias("_whole"),
                                (F.col("take") % F.col("tokens")).alias("_part")), "mix-budgets")

    def at_leaf(df, other, d, l, s):
        return df.join(other, d.eqNullSafe(F.col("_domain")) & l.eqNullSafe(F.col("_lang")) & s.eqNullSafe(F.col("_source")))

    def place(id_value):
        return F.xxhash64(F.lit(seed), F.col("_whole"), id_value)

    # Sums per slice find the slice in which a leaf's budget ends; only that slice is gone through by document.
    placed = at_leaf(slim, takes, F.col("domain"), F.col("lang"), F.col("source")).select(
        "_domain", "_lang", "_source", "_part", place(F.col("id")).alias("place"), "n").withColumn(
        "slice", F.shiftright("place", 64 - SLICE_BITS))
    by = ["_domain", "_lang", "_source", "_part"]
    along = Window.partitionBy(*by).orderBy("slice")
    slices = placed.groupBy(*by, "slice").agg(F.sum("n").alias("n"), F.max("place").alias("last")).withColumn(
        "upto", F.sum("n").over(along))
    whole = slices.where("upto <= _part").groupBy(*by).agg(F.max("last").alias("cut"))
    ending = slices.where("upto > _part").groupBy(*by).agg(F.min(F.struct("slice", (F.col("upto") - F.col("n")).alias("before"))).alias("e")).select(
        *[F.col(c).alias(f"e{c}") for c in by], "e.*")
    on = F.lit(True)
    for c in by:
        on = on & F.col(c).eqNullSafe(F.col(f"e{c}"))
    inside = placed.join(ending.withColumnRenamed("slice", "e_slice"), on & (F.col("slice") == F.col("e_slice")))
    single = inside.groupBy(*by, "before", "place").agg(F.sum("n").alias("n")).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy(*by).orderBy("place")))
    cuts = whole.unionByName(single.where("upto <= _part").groupBy(*by).agg(F.max("place").alias("cut"))).groupBy(
        "_domain", "_lang", "_source").agg(F.max("cut").alias("_cut"))
    leaves = takes.join(cuts.select(*[F.col(c).alias(f"c{c}") for c in by[:3]], "_cut"),
                        F.col("_domain").eqNullSafe(F.col("c_domain")) & F.col("_lang").eqNullSafe(F.col("c_lang"))
                        & F.col("_source").eqNullSafe(F.col("c_source")), "left").drop("c_domain", "c_lang", "c_source")
    out = at_leaf(docs, stored(leaves, "mix-cuts"), domain, F.col(lang), F.col(source))
    copies = F.col("_whole") + F.when(place(F.col(id_col)) <= F.col("_cut"), 1).otherwise(0)
    return out.withColumn("_copies", copies.cast("int")).where("_copies > 0").drop(
        "_domain", "_lang", "_source", "_whole", "_part", "_cut")
