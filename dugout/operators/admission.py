"""Per-game decisions for deliveries, in arrival order, without a loop.

For a delivery of game key ``(home, visiting, date, game number)``:
*known* means an earlier delivery of the key was not skipped and
*was_verified* that such a delivery was verified. The decision is ``create``
if not known; ``promote`` if verified and not was_verified; ``attach`` for a
positioning file; otherwise ``skip``.

Because the first delivery of a key always creates and the first verified
one always creates or promotes, *known* is "any earlier delivery of the key"
and *was_verified* is "any earlier verified delivery of the key". Both are
window aggregates partitioned by game key, so the work spreads over games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.files import PITCH_DATA, POSITIONING

GAME_KEY = ["home_team_code", "visiting_team_code", "game_date", "daily_game_number"]
DECISION_COLUMNS = ["arrival_seq", "key", "decision", "reason", "effect_seq", "home_team_code",
                    "visiting_team_code", "game_date", "daily_game_number", "file_type", "verified",
                    "ballpark_name", "storable", "matched_key", "released"]
ADMITTED = ("create", "promote", "attach")


def _decide(df: DataFrame, order_cols: list[str], known: F.Column, verified_before: F.Column) -> DataFrame:
    """Decisions in the given order, for games that earlier runs may have created or verified."""
    w = Window.partitionBy(*GAME_KEY).orderBy(*order_cols)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    first = (F.row_number().over(w) == 1) & ~known
    was_verified = F.coalesce(F.bool_or(F.col("verified")).over(earlier), F.lit(False)) | verified_before
    decision = (F.when(first, F.lit("create"))
                .when(F.col("verified") & ~was_verified, F.lit("promote"))
                .when(F.col("file_type") == POSITIONING, F.lit("attach"))
                .otherwise(F.lit("skip")))
    return df.withColumn("decision", decision)


def admit_files(resolved: DataFrame) -> DataFrame:
    """Decisions for every resolvable delivery in plain arrival order.

    Here a positioning file may create its game (it then carries no pitch
    rows); the full load instead holds such files, see :func:`decide_ingest`.
    """
    ok = resolved.where(F.col("reason").isNull()).select(
        "arrival_seq", "key", "file_type", "verified", *GAME_KEY)
    return _decide(ok, ["arrival_seq"], F.lit(False), F.lit(False))


def route_loads(admitted: DataFrame, order_col: str = "arrival_seq") -> DataFrame:
    """``insert`` for a game's first admitted pitch-data delivery, ``update`` after it.

    ``admitted`` holds non-skipped deliveries with ``file_type``, the game key
    and ``has_lines`` (the file has at least one line).
    """
    w = Window.partitionBy(*GAME_KEY).orderBy(order_col, "arrival_seq").rowsBetween(Window.unboundedPreceding, -1)
    loaded_before = F.coalesce(
        F.bool_or((F.col("file_type") == PITCH_DATA) & F.col("has_lines")).over(w), F.lit(False))
    return admitted.withColumn("load", F.when(loaded_before, F.lit("update")).otherwise(F.lit("insert")))


def decide_ingest(classified: DataFrame, resolved: DataFrame, matches: DataFrame, delivered: DataFrame | None = None,
                  games: DataFrame | None = None) -> DataFrame:
    """The load's decision for every delivery in ``classified``.

    Unparsed names and unresolvable deliveries are rejected with a reason.
    A positioning delivery waits until a delivery of its matched sibling key
    has been processed and its game has pitch rows; it then takes effect
    right after the delivery that made it ready (``effect_seq``), so it never
    creates a game. One still waiting at the end is ``held``.

    A game gets its pitch rows from its first resolvable pitch-data delivery,
    which creates it, if one of that file's lines can be stored; later files
    only update. So the release point is
    ``max(own arrival, first sibling delivery, first pitch delivery of the game)``
    and decisions follow :func:`_decide` in release order.

    What earlier runs left is given by ``delivered`` (``key, arrival_seq`` of
    their deliveries) and ``games`` (game key, ``verified``, ``rows_seq``).
    """
    base = classified.select("arrival_seq", "key", "parsed")
    res = resolved.select("arrival_seq", "file_type", "verified", "reason", "ballpark_name", "storable", *GAME_KEY)
    df = base.join(res, "arrival_seq", "left").join(matches.select("arrival_seq", "matched_key"), "arrival_seq", "left")
    reject_reason = F.when(~F.col("parsed"), F.lit("bad_name")).otherwise(F.col("reason"))
    df = df.withColumn("reason", reject_reason)

    ok = df.where(F.col("reason").isNull())
    deliveries = classified.select("key", "arrival_seq")
    if delivered is not None:
        deliveries = deliveries.unionByName(delivered.select("key", "arrival_seq"))
    first_delivery = deliveries.join(ok.select(F.col("matched_key").alias("key")).distinct(), "key", "left_semi").groupBy("key").agg(
        F.min("arrival_seq").alias("sibling_seq"))
    first_pitch = ok.where(F.col("file_type") == PITCH_DATA).groupBy(*GAME_KEY).agg(
        F.min(F.struct("arrival_seq", "storable")).alias("first_pitch"))
    if games is None:
        games = ok.limit(0).select(*GAME_KEY, "verified", F.lit(None).cast("bigint").alias("rows_seq"))
    before = games.select(*GAME_KEY, F.struct("verified", "rows_seq").alias("before"))
    is_pos = F.col("file_type") == POSITIONING
    ok = (ok.join(first_delivery.withColumnRenamed("key", "matched_key"), "matched_key", "left")
          .join(first_pitch, GAME_KEY, "left").join(before, GAME_KEY, "left"))
    ok = ok.withColumn("rows_seq", F.when(F.col("before").isNotNull(), F.col("before.rows_seq")).when(
        F.col("first_pitch.storable"), F.col("first_pitch.arrival_seq")))
    ready = ~is_pos | (F.col("sibling_seq").isNotNull() & F.col("rows_seq").isNotNull())
    effect = F.when(~is_pos, F.col("arrival_seq")).otherwise(
        F.greatest("arrival_seq", "sibling_seq", "rows_seq"))
    ok = ok.withColumn("held", ~ready).withColumn("effect_seq", F.when(ready, effect))
    active = ok.where(~F.col("held")).withColumn(
        "released", (F.col("effect_seq") > F.col("arrival_seq")).cast("int"))
    decided = _decide(active, ["effect_seq", "released", "arrival_seq"], F.col("before").isNotNull(),
                      F.coalesce("before.verified", F.lit(False)))
    held = ok.where(F.col("held")).withColumn("decision", F.lit("held")).withColumn("released", F.lit(None).cast("int"))
    rejected = df.where(F.col("reason").isNotNull()).select(
        "arrival_seq", "key", F.lit("reject").alias("decision"), "reason",
        F.col("arrival_seq").alias("effect_seq"), "home_team_code", "visiting_team_code", "game_date",
        "daily_game_number", "file_type", "verified", "ballpark_name", "storable", "matched_key",
        F.lit(0).alias("released"))
    cols = DECISION_COLUMNS
    return decided.select(*cols).unionByName(held.select(*cols)).unionByName(rejected.select(*cols))
