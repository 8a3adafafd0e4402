"""Team and ballpark tables from the league seed, and stub teams seen in files.

Seed entries apply in (doc_id, position) order. Names and leagues come from
the first entry of a code or ballpark and are never overwritten; the
team-ballpark links are set on every entry, so the last entry wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.ids import stable_id

TEAM_COLUMNS = ["team_id", "team_code", "team_name", "league", "home_ballpark_name"]
BALLPARK_COLUMNS = ["ballpark_id", "ballpark_name", "city", "state", "home_team_code"]


def _order():
    return F.struct(F.col("doc_id"), F.col("position"))


def seed_teams(entries: DataFrame) -> DataFrame:
    """One team per seeded code: first name and league, last home ballpark."""
    rows = entries.where(F.col("team_code").isNotNull())
    agg = rows.groupBy("team_code").agg(
        F.min_by(F.struct("team_name", "league"), _order()).alias("first"),
        F.max_by(F.col("name"), _order()).alias("home_ballpark_name"))
    return agg.select(stable_id("team", "team_code").alias("team_id"), "team_code",
                      F.col("first.team_name").alias("team_name"), F.col("first.league").alias("league"),
                      "home_ballpark_name")


def seed_ballparks(entries: DataFrame) -> DataFrame:
    """One ballpark per seeded name: first city and state, last home team."""
    rows = entries.where(F.col("name").isNotNull())
    agg = rows.groupBy("name").agg(
        F.min_by(F.struct("city", "state"), _order()).alias("first"),
        F.max_by(F.col("team_code"), _order()).alias("home_team_code"))
    return agg.select(stable_id("ballpark", "name").alias("ballpark_id"), F.col("name").alias("ballpark_name"),
                      F.col("first.city").alias("city"), F.col("first.state").alias("state"),
                      "home_team_code")


def ensure_teams(teams: DataFrame, sightings: DataFrame) -> DataFrame:
    """Known teams plus a code-only stub (``stub`` true) per unseen sighting code.

    ``teams`` is the seeded table or a stored team table that already has a
    ``stub`` column. Codes compare exactly; a null code adds nothing.
    """
    stub = F.col("stub") if "stub" in teams.columns else F.lit(False)
    seeded = teams.select(*TEAM_COLUMNS, stub.alias("stub"))
    unseen = (sightings.where(F.col("team_code").isNotNull()).select("team_code").distinct()
              .join(teams.select("team_code"), "team_code", "left_anti"))
    stubs = unseen.select(stable_id("team", "team_code").alias("team_id"), "team_code",
                          F.lit(None).cast("string").alias("team_name"),
                          F.lit(None).cast("string").alias("league"),
                          F.lit(None).cast("string").alias("home_ballpark_name"),
                          F.lit(True).alias("stub"))
    return seeded.unionByName(stubs)
