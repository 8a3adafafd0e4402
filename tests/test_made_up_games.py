"""The load on made-up deliveries, with the tables it must leave written out by hand."""

import datetime as dt
import json
import re

import pytest

from dugout.operators import pitches as PT
from dugout.operators import projection as P
from dugout.plans import csv_load, ingest as I
from dugout.sources.tables import TableStore

SEED = {"ballparks": [
    {"name": "Oak Park", "city": "Ashton", "state": "IL", "teamCode": "OAK", "teamName": "Owls", "league": "North"},
    {"name": "Elm Field", "city": "Elmton", "state": "IL", "teamCode": "ELM", "teamName": "Elks", "league": "North"}]}
UNVERIFIED = "2024/06/01/CSV/20240601-Oak Park-1_unverified.csv"
VERIFIED = "2024/06/01/CSV/20240601-Oak Park-1.csv"
POSITIONING = "2024/06/01/CSV/20240601-Oak Park-1_unverified_playerpositioning_FHC.csv"


def events(spark, *deliveries):
    """Notifications ``(day, key)``, one message each, in the order given."""
    rows = [(f"m{i:02}", dt.datetime(2024, 6, day, 20, i), json.dumps({"Records": [{
        "eventTime": f"2024-06-{day:02}T20:{i:02}:00.000Z", "eventName": "ObjectCreated:Put",
        "s3": {"bucket": {"name": "landing"}, "object": {"key": key.replace(" ", "+"), "size": 1}}}]}))
        for i, (day, key) in enumerate(deliveries)]
    return spark.createDataFrame(rows, "message_id string, sent_at timestamp_ntz, body string")


def seed_docs(spark):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), json.dumps(SEED))], "doc_id bigint, loaded_at timestamp_ntz, body string")


def log(store):
    return {r.arrival_seq: (r.decision, r.reason, r.effect_seq) for r in I.decision_log(store).collect()}


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """A store after two runs from CSV files, with what each delivery contributed."""
    landing = tmp_path_factory.mktemp("landing")
    (landing / UNVERIFIED).parent.mkdir(parents=True)
    head = "PitchNo,Date,Time,HomeTeam,AwayTeam,Pitcher,PitcherTeam,PitcherThrows,Batter,BatterTeam,BatterSide,PitcherSet,PlayResult,RelSpeed,Notes"
    (landing / UNVERIFIED).write_text(
        head + "\n1,2024-06-01,19:00:01.10,OAK_REV2,ELM,\"Ray, Al\",OAK,Right,\"Poe, Bo\",ELM,Left,Undefined,Undefined,90.5,\"first,\nsecond\"\n"
        "2.0,2024-06-01,19:00:31.00,OAK,ELM,\"Ray, Al\",OAK,Left,\"Poe, Bo\",ELM,Right,Windup,Single,NaN,\n"
        "3,2024-06-01,19:01:00.00,OAK,ELM,\"Ray, Al\",OAK,Right,\"Poe, Bo\",ELM,Left,Windup,Out,9O.4,\n")
    (landing / POSITIONING).write_text(
        "1B_PositionAtReleaseX,PitchNo,PlayResult,1B_Name,PitcherTeam,Date,Time\n"
        "80.25,1,Undefined,\"Fox, Cy\",OAK,2024-06-01,19:00:01.11\n70,7,Out,\"Fox, Cy\",OAK,2024-06-01,19:05:00.00\n")
    (landing / VERIFIED).write_text(
        "Notes,RelSpeed,PitchNo,PitchNo,Date,HomeTeam,AwayTeam,Pitcher,PitcherTeam,Batter,BatterTeam,BatterSide,PlayResult\n"
        ",91,2,1,2024-06-01,OAK,ELM,\"Ray, Al\",OAK,\"Poe, Bo\",ELM,Right,Double\n"
        "new,88,4,4,2024-06-01,OAK,ELM,\"Ray, Al\",OAK,\"Orr, Di\",XXX,Left,Out\n")
    store = TableStore(spark, str(tmp_path_factory.mktemp("tables")))
    deliveries = [(1, POSITIONING), (1, UNVERIFIED), (1, "2024/06/01/CSV/notes.csv"), (2, VERIFIED), (2, VERIFIED)]
    reports = [csv_load.ingest_csv_files(spark, str(landing), events(spark, *deliveries[:n]), seed_docs(spark), store).collect()
               for n in (3, 5)]
    return store, reports


def test_deliveries_and_their_records(two_days):
    store, (first, second) = two_days
    assert log(store) == {1: ("attach", None, 2), 2: ("create", None, 2), 3: ("reject", "bad_name", 3), 4: ("promote", None, 4),
                          5: ("skip", None, 5)}
    assert {tuple(r)[0]: tuple(r)[4:] for r in first} == {1: (2, 1, 1), 2: (3, 2, 1), 3: (0, 0, 0)}
    assert {tuple(r)[0]: tuple(r)[4:] for r in second} == {4: (2, 1, 1), 5: (2, 0, 0)}
    assert {(r.arrival_seq, r.line_no, r.reason) for r in I.rejects_of(store).collect()} == {
        (1, 2, "no_matching_pitch"), (2, 3, "bad_value"), (3, None, "bad_name"), (4, 2, "no_matching_pitch")}


PITCH = ["pitch_number", "time", "play_result", "pitcher_set", "rel_speed", "notes", "batter_side", "first_b_position_at_release_x"]


def pitches(tables):
    return sorted(tuple(r) for r in tables.read_dates("pitch").select(*PITCH).collect())


def test_pitches_are_inserted_then_updated(two_days):
    """Updates overwrite their own columns, nulls included, and never add pitches."""
    store, _ = two_days
    assert pitches(store.version(0)) == [
        (1, "19:00:01.11", None, None, 90.5, "first,\nsecond", "Left", 80.25), (2, "19:00:31.00", "Single", "Windup", None, None, "Right", None)]
    assert pitches(store.version()) == [
        (1, "19:00:01.11", None, None, 90.5, "first,\nsecond", "Left", 80.25), (2, None, "Double", None, 91.0, None, "Right", None)]


def test_history_holds_every_version(two_days, spark):
    store, _ = two_days
    lines = [spark.read.parquet(store.path(f"{kind}_lines/run=0")).unionByName(spark.read.parquet(store.path(f"{kind}_lines/run=1")))
             .distinct() for kind in ("pitch", "positioning")]
    history = I.pitch_history(store, I.TrackingInputs(None, *lines, None)).checkpoint()
    assert {(r.pitch_number, r.valid_from, r.valid_to) for r in history.collect()} == {(1, 2, None), (2, 2, 4), (2, 4, None)}
    for seq, version in ((2, 0), (3, 0), (4, 1), (99, 1)):
        tables = store.version(version).read_dates("pitch")
        assert sorted(map(str, PT.held_at(history, seq).select(*tables.columns).collect())) == sorted(map(str, tables.collect()))
    assert PT.held_at(history, 1).count() == 0


def test_games_teams_and_players(two_days):
    store, _ = two_days
    assert [(v.read("game").count(), v.read("game").first().verified) for v in (store.version(0), store.version(1))] == [(1, False), (1, True)]
    game = store.read("game").first()
    assert (game.home_team_code, game.visiting_team_code, game.date, game.daily_game_number, game.ballpark_name) == (
        "OAK", "ELM", dt.date(2024, 6, 1), 1, "Oak Park")
    assert {(r.team_code, r.team_name, r.stub) for r in store.read("team").collect()} == {
        ("OAK", "Owls", False), ("ELM", "Elks", False), ("XXX", None, True)}
    players = {(r.player_name, r.team_code): (r.player_pitching_handedness, r.player_batting_handedness, r.player_id)
               for r in store.read("player").collect()}
    assert {k: v[:2] for k, v in players.items()} == {
        ("Ray, Al", "OAK"): ("Right", None), ("Poe, Bo", "ELM"): (None, "Switch"), ("Fox, Cy", "OAK"): (None, None),
        ("Orr, Di", "XXX"): (None, "Left")}
    first = store.read_dates("pitch").where("pitch_number = 1").first()
    assert (first.game_id, first.pitcher_id, first.batter_id, first.catcher_id, first.first_b_player_id) == (
        game.game_id, players["Ray, Al", "OAK"][2], players["Poe, Bo", "ELM"][2], None, players["Fox, Cy", "OAK"][2])


def test_versions_and_daily_lines(two_days, spark):
    """A version keeps its tables when later runs write theirs; a run reads only the lines of its landing days."""
    store, _ = two_days
    assert store.published() == [0, 1] and store.version(0).read("player").count() == 3
    store.write(store.read("player").limit(0), "player", 2)  # a run that stops before it publishes
    assert store.version().read("player").count() == 4
    with pytest.raises(FileNotFoundError):
        store.version(2)
    rows = spark.read.parquet(store.path("pitch_lines/run=1"))
    keys = spark.createDataFrame([(UNVERIFIED,)], "file_key string")
    plan = I.lines_of(rows, keys)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*landing_day[^\]]*2024/06/01", plan)


def made_up_folder(spark, folder):
    """Inputs of three deliveries on two days: one pitch, its positioning and its verified file."""
    def lines(columns, *rows):
        schema = ", ".join(["file_key string", "line_no int", *(f"`{c}` string" for c in columns)])
        return spark.createDataFrame([(key, 1, *[cells.get(c) for c in columns]) for key, cells in rows], schema)

    pitch = {"pitch_no": "1", "date": "2024-06-01", "home_team": "OAK", "away_team": "ELM"}
    lines(P.PITCH_LINE_COLUMNS, (UNVERIFIED, pitch), (VERIFIED, pitch)).write.parquet(f"{folder}/pitch_rows.parquet")
    lines(P.POSITIONING_LINE_COLUMNS, (POSITIONING, {"pitch_no": "1", "date": "2024-06-01"})).write.parquet(f"{folder}/positioning_rows.parquet")
    seed_docs(spark).write.parquet(f"{folder}/seed_docs.parquet")
    events(spark, (1, UNVERIFIED), (1, POSITIONING), (2, VERIFIED)).write.parquet(f"{folder}/object_events.parquet")
    return folder


def test_a_better_sibling_that_lands_a_day_later(spark, tmp_path):
    """Day by day, a positioning file waits for its best sibling as it does in one load."""
    folder = made_up_folder(spark, str(tmp_path / "in"))
    want = {1: ("create", None, 1), 2: ("attach", None, 3), 3: ("promote", None, 3)}
    assert log(I.run_batch(spark, folder, TableStore(spark, str(tmp_path / "batch")))) == want
    assert log(I.run_daily(spark, folder, TableStore(spark, str(tmp_path / "daily")))) == want
