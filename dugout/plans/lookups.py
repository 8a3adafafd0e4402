"""Lookup jobs over the tables of the last load of a folder's inputs, with default filters and paging.

The first lookup loads the inputs if this application has not done so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import lookups as LK
from dugout.plans import ingest as I
from dugout.session import configure, new_work_dir


def league_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Game, team (with stubs), ballpark and player tables of the last load."""
    store = I.loaded(spark, folder)
    return {name: store.read(name) for name in ("game", "team", "ballpark", "player")}


def find_games_job(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    t = league_tables(spark, folder)
    return LK.find_games(t["game"], t["team"], t["ballpark"], **kwargs)


def find_players_job(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    t = league_tables(spark, folder)
    return LK.find_players(t["player"], t["team"], **kwargs)


def find_teams_job(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    configure(spark)
    return LK.find_teams(*I.seed_tables(I.read_raw(spark, folder, "seed_docs")), **kwargs)


def find_ballparks_job(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    configure(spark)
    _, ballparks = I.seed_tables(I.read_raw(spark, folder, "seed_docs"))
    return LK.find_ballparks(ballparks, **kwargs)


def pitch_table(spark: SparkSession, folder: str, game_id: str | None = None) -> DataFrame:
    """The stored pitches; for one game, only the files of its date."""
    store = I.loaded(spark, folder)
    pitches = store.read_dates("pitch")
    if game_id is None:
        return pitches
    game = store.read("game").where(F.col("game_id") == game_id).select("date").first()
    return pitches.where(F.col("game_date") == F.lit(game["date"])) if game else pitches.limit(0)


def find_pitches_job(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    return LK.find_pitches(pitch_table(spark, folder, kwargs.get("game_id")), **kwargs)


def pitch_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that the stored pitches went through, with the deliveries between which it held."""
    return I.pitch_history(I.loaded(spark, folder), I.TrackingInputs.from_folder(spark, folder))


def count_pages_job(spark: SparkSession, folder: str, lookup: str = "players", limit=None, **filters) -> DataFrame:
    """Total and page count for a lookup's filters (players by default)."""
    if lookup in ("teams", "ballparks"):
        _, limit = LK.check_paging(1, limit, limit_required=False)
    else:
        _, limit = LK.check_paging(1, limit)
    if lookup == "ballparks":
        _, ballparks = I.seed_tables(I.read_raw(configure(spark), folder, "seed_docs"))
        return LK.count_pages(LK.filter_ballparks(LK.ballpark_view(ballparks), **filters), limit)
    if lookup == "pitches":
        return LK.count_pages(LK.filter_pitches(pitch_table(spark, folder), **filters), limit)
    t = league_tables(spark, folder)
    views = {
        "games": lambda: LK.filter_games(LK.game_view(t["game"], t["team"], t["ballpark"]), **filters),
        "players": lambda: LK.filter_players(LK.player_view(t["player"], t["team"]), **filters),
        "teams": lambda: LK.filter_teams(LK.team_view(t["team"], t["ballpark"]), **filters),
    }
    return LK.count_pages(views[lookup](), limit)


def export_pitches_json_job(spark: SparkSession, folder: str, out: str | None = None, **kwargs) -> DataFrame:
    """A pitch page as JSON objects, also written as JSON lines to ``out``."""
    page = LK.find_pitches(pitch_table(spark, folder), **kwargs).drop("game_date", "source_key", "source_line")
    objects = LK.export_json(page).checkpoint(eager=True)
    out = out or os.path.join(new_work_dir(spark, "export"), "pitches")
    objects.select("json").write.mode("overwrite").text(out)
    return objects
