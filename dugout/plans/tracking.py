"""Jobs of the tracking load and its intermediate steps.

Each ``*_job(spark, folder)`` reads the raw inputs in ``folder``. The steps
before the decision log (notifications, file names, summaries, siblings, game
resolution) are cheap manifest-level jobs; the full load rebuilds every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import admission as A
from dugout.operators import files as FL
from dugout.operators import league as LG
from dugout.operators import players as PL
from dugout.operators import projection as P
from dugout.plans import ingest as I
from dugout.session import configure, new_work_dir
from dugout.sources.notifications import OBJECT_EVENT_COLUMNS, read_object_events
from dugout.sources.seed import read_seed
from dugout.sources.tables import TableStore, read_raw


# DuckDB statement stating what summarize_files returns (tables as views).
SUMMARIZE_FILES_SQL = """
WITH lines AS (
    SELECT file_key, line_no, "date", home_team, away_team, 'pitch data' AS file_type FROM pitch_rows
    UNION ALL
    SELECT file_key, line_no, "date", NULL, NULL, 'player positioning' FROM positioning_rows),
files AS (
    SELECT file_key, any_value(file_type) AS file_type, count(*) AS n, min(line_no) AS first_line
    FROM lines GROUP BY file_key),
dated AS (
    SELECT file_key, min(line_no) AS date_line FROM lines
    WHERE "date" IS NOT NULL AND "date" <> '' AND lower("date") <> 'nan' GROUP BY file_key)
SELECT f.file_key, f.file_type,
       substr(h.home_team, 1, 3) AS home_team_code, substr(h.away_team, 1, 3) AS away_team_code,
       CAST(try_strptime(trim(d."date"), '%Y-%m-%d') AS DATE) AS game_date,
       dt.file_key IS NOT NULL AS date_ok, CAST(f.n AS BIGINT) AS line_count
FROM files f
JOIN lines h ON h.file_key = f.file_key AND h.line_no = f.first_line
LEFT JOIN dated dt ON dt.file_key = f.file_key
LEFT JOIN lines d ON d.file_key = dt.file_key AND d.line_no = dt.date_line
"""


# --- notifications, names, summaries, siblings, games --------------------------------

def read_object_events_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_object_events(read_raw(spark, folder, "object_events")).select(*OBJECT_EVENT_COLUMNS)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    records = read_object_events(read_raw(spark, folder, "object_events"))
    return FL.classify_files(FL.number_deliveries(records)).checkpoint(eager=True)


def classify_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return _classified(spark, folder).select(*FL.CLASSIFIED_COLUMNS)


def summarize_files_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return _summaries(spark, folder).select(*FL.SUMMARY_COLUMNS)


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return FL.summarize_files(read_raw(spark, folder, "pitch_rows"), read_raw(spark, folder, "positioning_rows"))


def match_pitch_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return FL.match_pitch_file(_classified(spark, folder))


def _resolved(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    classified = _classified(spark, folder)
    # Admission alone does not ask which lines can be stored.
    summaries = summarize_files_job(spark, folder).withColumn("storable", F.lit(None).cast("boolean")).checkpoint(eager=True)
    matches = FL.match_pitch_file(classified).checkpoint(eager=True)
    teams, ballparks = I.seed_tables(read_raw(spark, folder, "seed_docs"))
    resolved = FL.resolve_games(classified, summaries, matches, teams, ballparks).checkpoint(eager=True)
    return classified, summaries, resolved


def resolve_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder)[2].select(*FL.RESOLVED_COLUMNS)


def admit_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.admit_files(_resolved(spark, folder)[2]).select(
        "arrival_seq", "key", "file_type", "verified", *A.GAME_KEY, "decision")


def route_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    _, summaries, resolved = _resolved(spark, folder)
    admitted = A.admit_files(resolved).where(F.col("decision") != "skip")
    lines = summaries.select(F.col("file_key").alias("key"), (F.col("line_count") > 0).alias("has_lines"))
    with_lines = admitted.join(lines, "key", "left").fillna(False, ["has_lines"])
    return A.route_loads(with_lines).select("arrival_seq", "key", "decision", "load")


# --- line projections and rejects ---------------------------------------------------

def project_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return P.project_pitches(read_raw(spark, folder, "pitch_rows"))


def project_positioning_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return P.project_positioning(read_raw(spark, folder, "positioning_rows"))


def split_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return P.split_rejects(read_raw(spark, folder, "pitch_rows"), read_raw(spark, folder, "positioning_rows"))


# --- league seed --------------------------------------------------------------------

def read_seed_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_seed(read_raw(spark, folder, "seed_docs"))


def seed_league(spark: SparkSession, folder: str, store: TableStore | None = None) -> TableStore:
    """Write the team and ballpark tables built from the league seed."""
    configure(spark)
    store = store or TableStore(spark, new_work_dir(spark, "league"))
    teams, ballparks = I.seed_tables(read_raw(spark, folder, "seed_docs"))
    I.run_concurrently([lambda: store.write(teams.select(*LG.TEAM_COLUMNS), "team", 0),
                        lambda: store.write(ballparks.select(*LG.BALLPARK_COLUMNS), "ballpark", 0)])
    return store


def seed_league_job(spark: SparkSession, folder: str) -> DataFrame:
    return seed_league(spark, folder).read("team")


def seed_ballparks_job(spark: SparkSession, folder: str) -> DataFrame:
    return seed_league(spark, folder).read("ballpark")


# --- the load -----------------------------------------------------------------------

def ingest_tracking_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full load; returns the outcome of every delivery."""
    return I.decision_output(I.decision_log(I.run_batch(spark, folder)))


# The jobs below read the tables of the last load of the same inputs, if there is one.

def build_game_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.loaded(spark, folder).read("game").select(*I.GAME_OUTPUT)


def player_sightings_job(spark: SparkSession, folder: str) -> DataFrame:
    decisions = I.decision_log(I.loaded(spark, folder))
    return I.admitted_sightings(I.TrackingInputs.from_folder(spark, folder), decisions.where(F.col("decision").isin(*A.ADMITTED)))


def ensure_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.loaded(spark, folder).read("team")


def batting_hand_job(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batting_hand(player_sightings_job(spark, folder))


def pitching_hand_job(spark: SparkSession, folder: str) -> DataFrame:
    return PL.pitching_hand(player_sightings_job(spark, folder))


def build_player_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.loaded(spark, folder).read("player")


def ingest_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.rejects_of(I.loaded(spark, folder))


def held_positioning_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return held_positioning_files(I.decision_log(I.loaded(spark, folder)))


def held_positioning_files(decisions: DataFrame) -> DataFrame:
    """Held positioning deliveries and whether they wait for the sibling or for pitches."""
    held = decisions.where(F.col("decision") == "held")
    delivered = decisions.select(F.col("key").alias("matched_key")).distinct().withColumn("seen", F.lit(True))
    out = held.join(delivered, "matched_key", "left")
    waiting = F.when(F.col("matched_key").isNull() | F.col("seen").isNull(), F.lit("sibling")).otherwise(F.lit("pitches"))
    return out.select("arrival_seq", "key", "matched_key", waiting.alias("waiting_for"))


def ingest_daily_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    store = I.run_daily(spark, folder)
    return I.decision_output(I.decision_log(store)).select("arrival_seq", "key", "decision", "reason", "effect_seq")
