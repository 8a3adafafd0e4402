"""Scoreboard feeds, the scores table and season documents.

Feeds are fetched JSON in several shapes: ``{"games": [...]}``,
``{"schedule": {"game": {...}}}`` or ``schedule.game`` as a list. Later
fetches replace earlier versions of a game wholesale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import json as J

SCORE_COLUMNS = ["game_id", "date", "home_team_name", "visiting_team_name", "home_team_score",
                 "visiting_team_score", "game_status", "innings_played", "regulation_innings", "gametime",
                 "field", "timezone", "last_updated"]


def read_scoreboard(feeds: DataFrame) -> DataFrame:
    """One row per game object of each fetch, whichever shape the feed used."""
    body = F.try_parse_json(F.col("body"))
    games = J.member(body, "$.games")
    sched = J.member(body, "$.schedule.game")
    listed = F.try_variant_get(body, "$.games", "array<variant>")
    sched_list = F.when(J.kind(sched).startswith("ARRAY"), F.try_variant_get(sched, "$", "array<variant>")) \
        .when(J.is_object(sched), F.array(sched))
    chosen = F.when(~J.is_object(body), F.lit(None)) \
        .when(~J.is_json_null(games), listed) \
        .otherwise(sched_list)
    return feeds.select("fetch_id", "fetched_at", F.posexplode(chosen).alias("position", "g")).where(
        J.is_object(F.col("g"))).select(
        "fetch_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.to_json("g").alias("game"))


def flatten_scores(games: DataFrame) -> DataFrame:
    """The thirteen score columns of each extracted game with a game id."""
    g = F.try_parse_json(F.col("game"))

    def m(path):
        return J.member(g, path)

    out = games.select(
        "fetch_id", "position",
        J.as_plain_number_text(m("$.gameid")).alias("game_id"),
        F.try_to_date(J.as_text(m("$.gamedate")), "yyyy-MM-dd").alias("date"),
        J.as_text(m("$.hometeam.teamname")).alias("home_team_name"),
        J.as_text(m("$.awayteam.teamname")).alias("visiting_team_name"),
        J.as_int(m("$.homescore")).alias("home_team_score"),
        J.as_int(m("$.awayscore")).alias("visiting_team_score"),
        J.as_text(m("$.gamestatus.status")).alias("game_status"),
        J.as_int(m("$.gamestatus.inningsplayed")).alias("innings_played"),
        J.as_int(m("$.gamestatus.regulationinnings")).alias("regulation_innings"),
        J.as_text(m("$.gametime")).alias("gametime"),
        J.as_text(m("$.field")).alias("field"),
        J.as_text(m("$.timezone")).alias("timezone"),
        F.col("fetched_at").alias("last_updated"),
        "fetched_at",
    )
    return out.where(F.col("game_id").isNotNull())


STORED_SCORE_COLUMNS = SCORE_COLUMNS + ["fetch_id", "position"]


def upsert_scores(scores: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert or wholly replace games by id; the last row in fetch order wins.

    ``rows`` are flattened scores (with ``fetch_id`` and ``position``);
    ``scores`` is a stored scores table that keeps each game's ``fetch_id``
    and ``position``, so a fetch that arrives late never overrides a newer one.
    """
    old = scores.select(*STORED_SCORE_COLUMNS)
    new = rows.select(*STORED_SCORE_COLUMNS)
    order = F.struct(F.col("last_updated"), F.col("fetch_id"), F.col("position"))
    value_cols = [c for c in STORED_SCORE_COLUMNS if c != "game_id"]
    latest = old.unionByName(new).groupBy("game_id").agg(F.max_by(F.struct(*value_cols), order).alias("s"))
    return latest.select("game_id", *[F.col(f"s.{c}").alias(c) for c in value_cols])


def refresh_scoreboard(feeds: DataFrame) -> DataFrame:
    """Scores after applying every fetch in (fetched_at, fetch_id, position) order."""
    empty = feeds.sparkSession.createDataFrame([], STORED_SCORES_SCHEMA)
    return upsert_scores(empty, flatten_scores(read_scoreboard(feeds))).select(*SCORE_COLUMNS)


STORED_SCORES_SCHEMA = (
    "game_id string, date date, home_team_name string, visiting_team_name string, home_team_score int, "
    "visiting_team_score int, game_status string, innings_played int, regulation_innings int, "
    "gametime string, field string, timezone string, last_updated timestamp_ntz, fetch_id bigint, "
    "position int")


def publish_season_documents(snapshots: DataFrame, kind: str, prefix: str, suffix: str) -> DataFrame:
    """Latest document per season with ``year`` and ``updatedAt`` set.

    ``year`` becomes the season as a JSON string and ``updatedAt`` the fetch
    time as ISO-8601 UTC with milliseconds; every other member is kept.
    """
    body = F.try_parse_json(F.col("body"))
    docs = snapshots.where((F.col("kind") == kind)).select(
        "snapshot_id", "season_year", "fetched_at", body.alias("v")).where(J.is_object(F.col("v")))
    latest = docs.groupBy("season_year").agg(
        F.max_by(F.struct("v", "fetched_at"), F.struct("fetched_at", "snapshot_id")).alias("d"))
    members = F.try_variant_get(F.col("d.v"), "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: ~k.isin("year", "updatedAt"))
    stamp = F.date_format(F.col("d.fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    set_members = F.create_map(
        F.lit("year"), F.try_variant_get(F.parse_json(F.to_json(F.array(F.col("season_year").cast("string")))), "$[0]", "variant"),
        F.lit("updatedAt"), F.try_variant_get(F.parse_json(F.to_json(F.array(stamp))), "$[0]", "variant"))
    new_body = F.to_json(F.map_concat(kept, set_members))
    return latest.select(
        F.concat(F.lit(prefix), F.col("season_year").cast("string"), F.lit(suffix)).alias("object_key"),
        F.col("season_year").cast("int").alias("season_year"),
        new_body.alias("body"))


def publish_standings(snapshots: DataFrame) -> DataFrame:
    return publish_season_documents(snapshots, "standings", "standings/", "-standings.json")


def publish_leaders(snapshots: DataFrame) -> DataFrame:
    return publish_season_documents(snapshots, "leaders", "league-leaders/", "-league-leaders.json")
