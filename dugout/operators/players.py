"""Player sightings, handedness and the player table.

A *sighting* is a named player on a line of an admitted delivery: pitcher,
batter and catcher on pitch lines, seven fielders on positioning lines
(fielders take the line's pitcher team). Sightings are ordered by
(effect_seq, line_no), the order in which the load applies them.

Handedness rules, in closed form (no per-player loop):

* batting: null if no side is known; ``Switch`` if two known sides differ or
  a null side follows the first known one; otherwise the one known side;
* pitching: the hand of the first sighting with a hand, never changed.

Both are single aggregations per (name, team) whose partial aggregates are
computed map-side, so a player seen on millions of pitches is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.cells import clean_text, is_missing
from dugout.functions.ids import stable_id
from dugout.operators.projection import FIELDER_ROLES, FIELDERS

SIGHTING_COLUMNS = ["effect_seq", "line_no", "role", "player_name", "team_code", "hand", "file_key"]
PLAYER_KEY = ["player_name", "team_code"]


def _hand(c: str) -> F.Column:
    return clean_text(c, also_undefined=True)


def player_sightings(pitch_lines: DataFrame, positioning_lines: DataFrame) -> DataFrame:
    """Sightings from raw lines that already carry ``effect_seq``.

    Names are kept exactly as written; a missing name gives no sighting.
    """
    def role(name, team, hand, label):
        return F.struct(F.lit(label).alias("role"), F.col(name).alias("player_name"),
                        F.col(team).alias("team_code"),
                        (_hand(hand) if hand else F.lit(None).cast("string")).alias("hand"),
                        is_missing(name).alias("missing"))

    pitch_roles = F.array(role("pitcher", "pitcher_team", "pitcher_throws", "pitcher"),
                          role("batter", "batter_team", "batter_side", "batter"),
                          role("catcher", "catcher_team", "catcher_throws", "catcher"))
    fielder_roles = F.array(*[role(f"{p}_name", "pitcher_team", None, FIELDER_ROLES[p]) for p in FIELDERS])
    a = pitch_lines.select("effect_seq", "line_no", "file_key", F.inline(pitch_roles))
    b = positioning_lines.select("effect_seq", "line_no", "file_key", F.inline(fielder_roles))
    return a.unionByName(b).where(~F.col("missing")).select(*SIGHTING_COLUMNS)


def _order():
    return F.struct(F.col("effect_seq"), F.col("line_no"))


def _batting_aggs(is_batter: F.Column) -> list[F.Column]:
    known = is_batter & F.col("hand").isNotNull()
    unknown = is_batter & F.col("hand").isNull()
    return [F.min(F.when(known, F.col("hand"))).alias("lo"),
            F.max(F.when(known, F.col("hand"))).alias("hi"),
            F.min(F.when(known, _order())).alias("first_known"),
            F.max(F.when(unknown, _order())).alias("last_unknown")]


def _batting_result() -> F.Column:
    switch = (F.col("lo") != F.col("hi")) | (F.col("last_unknown") > F.col("first_known"))
    return F.when(F.col("lo").isNull(), F.lit(None).cast("string")).when(switch, F.lit("Switch")) \
        .otherwise(F.col("lo"))


def _pitching_agg(is_pitcher: F.Column) -> F.Column:
    known = is_pitcher & F.col("hand").isNotNull()
    return F.min(F.when(known, F.struct(_order().alias("o"), F.col("hand").alias("h")))).alias("pf")


def batting_hand(sightings: DataFrame) -> DataFrame:
    bat = sightings.where(F.col("role") == "batter")
    return bat.groupBy(*PLAYER_KEY).agg(*_batting_aggs(F.lit(True))).select(
        *PLAYER_KEY, _batting_result().alias("batting_hand"))


def pitching_hand(sightings: DataFrame) -> DataFrame:
    pit = sightings.where(F.col("role") == "pitcher")
    return pit.groupBy(*PLAYER_KEY).agg(_pitching_agg(F.lit(True))).select(
        *PLAYER_KEY, F.col("pf.h").alias("pitching_hand"))


def build_player_table(sightings: DataFrame) -> DataFrame:
    """One row per distinct (name, team code) with both hands, in one aggregation."""
    role = F.col("role")
    agg = sightings.groupBy(*PLAYER_KEY).agg(*_batting_aggs(role == "batter"), _pitching_agg(role == "pitcher"))
    return agg.select(stable_id("player", "player_name", "team_code").alias("player_id"), *PLAYER_KEY,
                      F.col("pf.h").alias("player_pitching_handedness"),
                      _batting_result().alias("player_batting_handedness"))
