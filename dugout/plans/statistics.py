"""Jobs for appearances, season statistics, player identities and missing tracking files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import admission as A
from dugout.operators import statistics as ST
from dugout.operators.projection import POSITION_COLUMNS
from dugout.plans import ingest as I
from dugout.plans.feeds import flatten_scores_job
from dugout.sources.tables import TableStore, read_raw


def _single(store: TableStore) -> DataFrame:
    return ST.single_pitches(store.read_dates("pitch"), store.read("game"), store.read("player"))


def _records(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    admitted = I.decision_log(store).where(F.col("decision").isin(*A.ADMITTED))
    sightings = I.admitted_sightings(I.TrackingInputs.from_folder(spark, folder), admitted)
    return ST.link_player_records(store.read("player"), sightings)


def build_plate_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every batter's turn of the loaded games, with its players and outcome."""
    return ST.plate_appearances(_single(I.loaded(spark, folder)))


def link_player_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows with the name that all rows of the same person share."""
    return _records(spark, folder, I.loaded(spark, folder))


def season_batting_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batting statistics by season, team and player."""
    store = I.loaded(spark, folder)
    return ST.season_batting_stats(ST.plate_appearances(_single(store)), _records(spark, folder, store))


def pitcher_arsenal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pitch types of each pitcher by season and team."""
    store = I.loaded(spark, folder)
    return ST.pitcher_arsenal(_single(store), _records(spark, folder, store))


def pitcher_workload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pitches, rest and fastball speed of each pitcher by game."""
    store = I.loaded(spark, folder)
    return ST.pitcher_workload(_single(store), _records(spark, folder, store))


def pitch_run_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that each pitch was worth, given outs and count."""
    store = I.loaded(spark, folder)
    return ST.pitch_run_values(ST.single_pitches(
        store.read_dates("pitch"), store.read("game"), store.read("player"), ("outs", "balls", "strikes")))


def shift_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of each batter's balls in play under each defensive shift."""
    store = I.loaded(spark, folder)
    positioned = F.coalesce(*POSITION_COLUMNS).isNotNull().alias("positioned")
    single = ST.single_pitches(store.read_dates("pitch").select("*", positioned), store.read("game"), store.read("player"),
                               ("batter_side", "detected_shift", "positioned"))
    return ST.shift_results(single, _records(spark, folder, store))


def season_standings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of each season from the fetched game results."""
    teams, _ = I.seed_tables(read_raw(spark, folder, "seed_docs"))
    return ST.season_standings(flatten_scores_job(spark, folder), teams)


def untracked_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finished games whose tracking files are missing."""
    store = I.loaded(spark, folder)
    tracked = store.read("game").join(store.read_dates("pitch").select("game_id"), "game_id", "left_semi")
    teams, _ = I.seed_tables(read_raw(spark, folder, "seed_docs"))
    return ST.untracked_games(flatten_scores_job(spark, folder), tracked, teams)
