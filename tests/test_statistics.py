"""Statistics on small made-up games, players and launches."""

import datetime as dt
import os

import duckdb
import pytest

from dugout.operators import statistics as ST
from dugout.plans import launches

DAY = dt.date(2024, 6, 29)
GAMES = ("game_id string, home_team_code string, visiting_team_code string, date date, daily_game_number int")
PITCHES = ("game_id string, pitch_number int, batter_id string, pitcher_id string, inning int, top_or_bottom string, "
           "pa_of_inning int, runs_scored int, pitch_call string, k_or_bb string, play_result string, auto_pitch_type string, "
           "rel_speed double, spin_rate double, induced_vert_break double, horz_break double, source_key string, source_line int")
PLAYERS = "player_id string, player_name string, team_code string"
RECORDS = "player_name string, person_name string"


@pytest.fixture(scope="module")
def single(spark):
    def pitch(n, batter, pa, call, k=None, play=None, kind="Slider", speed=80.0, half="Top", runs=None, line=0):
        return ("g", n, batter, "p", 1, half, pa, runs, call, k, play, kind, speed, None, None, None, "f", line)
    rows = [pitch(1, "b", 1, "StrikeSwinging", play="Undefined"), pitch(2, "b", 1, "InPlay", play="Double", runs=1, speed=90.0),
            pitch(2, "b", 1, "InPlay", play="Double", speed=None, line=1), pitch(3, "c", 2, "BallCalled", "Walk", "Undefined"),
            pitch(4, "c", 3, "BallCalled", "Undefined", "Undefined"), pitch(5, "b", 4, "HitByPitch", "Undefined", kind=None),
            pitch(None, "b", 4, "FoulBall", line=7), pitch(None, "b", 4, "FoulBall", line=8), pitch(6, None, 5, "InPlay", play="Out", half=None)]
    return ST.single_pitches(
        spark.createDataFrame(rows, PITCHES), spark.createDataFrame([("g", "HOM", "VIS", DAY, 1)], GAMES),
        spark.createDataFrame([("b", "Alm, Bo", "VIS"), ("c", "ALM, Bo", "VIS"), ("p", "Cey, Di", "HOM")], PLAYERS)).cache()


def records(spark):
    return spark.createDataFrame([("Alm, Bo", "Alm, Bo"), ("ALM, Bo", "Alm, Bo"), ("Cey, Di", "Cey, Di")], RECORDS)


def test_appearances_and_batting(spark, single):
    turns = ST.plate_appearances(single)
    got = sorted((r.pa_of_inning, r.batter_name, r.pitches, r.runs_scored, r.outcome, r.batting_team_code) for r in turns.collect())
    assert got == [(1, "Alm, Bo", 2, 1, "Double", "VIS"), (2, "ALM, Bo", 1, 0, "Walk", "VIS"), (3, "ALM, Bo", 1, 0, None, "VIS"),
                   (4, "Alm, Bo", 1, 0, "HitByPitch", "VIS")]
    assert [tuple(r) for r in ST.season_batting_stats(turns, records(spark)).collect()] == [
        (2024, "VIS", "Alm, Bo", 3, 1, 1, 1, 0, 0, 1, 0, 1.0, 2.0)]


def test_arsenal(spark, single):
    rows = {(r.pitching_team_code, r.pitch_type): r for r in ST.pitcher_arsenal(single, records(spark)).collect()}
    slider = rows["HOM", "Slider"]
    assert (slider.pitches, slider.usage, slider.max_rel_speed, slider.whiff_rate) == (6, 6 / 7, 90.0, 1 / 4)
    assert slider.avg_spin_rate is None and rows["HOM", None].whiff_rate is None and rows[None, "Slider"].usage == 1


def test_person_names(spark):
    split = "Ne\u0301m,  a "  # the accent is a character of its own, smaller than an accented capital
    players = [("1", "N\u00e9m, A", "X"), ("2", split, "Y"), ("3", "Nem, A", "X"), ("4", "N\u00c9M, A", None)]
    seen = [(n, t) for (_, n, t), k in zip(players, (1, 2, 1, 2)) for _ in range(k)]
    got = ST.link_player_records(spark.createDataFrame(players, PLAYERS), spark.createDataFrame(seen, "player_name string, team_code string"))
    assert sorted((r.player_id, r.person_name, r.records, r.sightings) for r in got.collect()) == [
        ("1", split, 3, 1), ("2", split, 3, 2), ("3", "Nem, A", 1, 1), ("4", split, 3, 2)]


def test_untracked_games(spark):
    at = dt.datetime(2024, 6, 30)
    scores = [("1", DAY, "Home", "Away", "Final", at, 1, 0), ("1", None, None, "Away", "Live", at, 2, 0), ("2", DAY, "Home", "Away", "Final", at, 1, 1),
              ("3", DAY, "Home", None, "Final", at, 1, 2), ("4", DAY, "Away", "Home", "Live", at, 1, 3)]
    got = ST.untracked_games(
        spark.createDataFrame(scores, "game_id string, date date, home_team_name string, visiting_team_name string, game_status string, "
                                      "last_updated timestamp_ntz, fetch_id bigint, position int"),
        spark.createDataFrame([("g", "HOM", "VIS", DAY, 1)], GAMES),
        spark.createDataFrame([("HOM", "Home"), ("VIS", "Away")], "team_code string, team_name string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(DAY, "Home", "Away", 2, 1, 1), (DAY, "Home", None, 1, 0, 1)]))


def test_retention_equals_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW widget_launches AS SELECT * FROM '{folder}/widget_launches.parquet'")
    result = con.execute(launches.WIDGET_RETENTION_SQL)
    columns = [c[0] for c in result.description]
    want = sorted(result.fetchall())
    assert want and sorted(map(tuple, launches.widget_retention_job(spark, folder).select(*columns).collect())) == want


def test_workload(spark):
    """Two games on one day, one six and one seven days later, and one in the next year."""
    games = [(DAY, 1, [90.0, 92.0]), (DAY, 2, [None]), (DAY + dt.timedelta(6), 1, [95.0]), (DAY + dt.timedelta(7), 1, [88.0, 90.0, 92.0]),
             (DAY + dt.timedelta(365), 1, [93.0])]
    rows = [(name, "HOM", "VIS", day, n, "Four-Seam", v) for day, n, speeds in games for v, name in zip(speeds, ["Cey, Di", "CEY, Di", "Cey, Di"])]
    rows.append((None, "HOM", "VIS", DAY, 1, "Four-Seam", 99.0))
    single = spark.createDataFrame(rows, "pitcher_name string, home_team_code string, visiting_team_code string, game_date date, "
                                         "daily_game_number int, auto_pitch_type string, rel_speed double")
    people = spark.createDataFrame([("Cey, Di", "Cey, Di"), ("CEY, Di", "Cey, Di")], RECORDS)
    got = [tuple(r)[5:] for r in ST.pitcher_workload(single, people).orderBy("game_date", "daily_game_number").collect()]
    assert got == [(2, None, 3, 91.0, None), (1, 0, 3, None, None), (1, 6, 4, 95.0, 4.0), (3, 1, 4, 90.0, 90.0 - 277 / 3), (1, 358, 1, 93.0, None)]


def test_run_values(spark):
    """Two made-up half-innings: a walk and a home run, then a strike and an out; one pitch without a count."""
    rows = [(1, 1, "Top", 0, 0, 0, None), (2, 1, "Top", 0, 1, 0, 0), (3, 1, "Top", 0, 0, 0, 2), (4, 1, "Top", 0, None, 0, 5),
            (5, 1, "Bottom", 0, 0, 0, 0), (6, 1, "Bottom", 0, 0, 1, 1), (None, 1, "Bottom", 0, 0, 0, 9), (7, None, "Bottom", 0, 0, 0, 9)]
    single = spark.createDataFrame([("HOM", "VIS", DAY, 1, *r) for r in rows], "home_team_code string, visiting_team_code string, game_date date, "
                                   "daily_game_number int, pitch_number int, inning int, top_or_bottom string, outs int, balls int, strikes int, runs_scored int")
    first = (2 + 2 + 1) / 3
    assert [tuple(r)[4:] for r in ST.pitch_run_values(single).orderBy("pitch_number").collect()] == [
        (1, 0, 0, 0, first, 2 - first), (2, 0, 1, 0, 2.0, first - 2), (3, 0, 0, 0, first, 2 - first),
        (5, 0, 0, 0, first, 1 - first), (6, 0, 0, 1, 1.0, 0.0)]
    assert ST.pitch_run_values(single.limit(0)).count() == 0


def test_shifts(spark):
    rows = [("Alm, Bo", "Left", None, True, "InPlay", "Single"), ("Alm, Bo", "Left", None, True, "InPlay", "Error"),
            ("Alm, Bo", "Left", "Infield", True, "InPlay", "Out"), ("Alm, Bo", "Left", None, True, "InPlay", "HomeRun"),
            ("Alm, Bo", "Left", None, False, "InPlay", "Single"), ("Alm, Bo", "Left", None, True, "InPlay", None), (None, "Left", None, True, "InPlay", "Out")]
    single = spark.createDataFrame(rows, "batter_name string, batter_side string, detected_shift string, positioned boolean, pitch_call string, play_result string")
    assert {tuple(r) for r in ST.shift_results(single, records(spark)).collect()} == {
        ("Alm, Bo", "Left", None, 2, 1, 0.5), ("Alm, Bo", "Left", "Infield", 1, 0, 0.0)}


def test_standings(spark):
    """A corrected score, a score after the final one that is not final, a missing name, and a tie."""
    def fetch(n, game, home, away, h, a, status="Final", date=DAY):
        return (game, date, home, away, h, a, status, dt.datetime(2024, 7, 1), n, 0)
    rows = [fetch(1, "1", "Owls", "Elks", 3, 2), fetch(2, "1", None, "Elks", 1, 2), fetch(3, "1", "Owls", None, 9, 9, "Delayed"),
            fetch(4, "2", "Owls", "Jays", 4, 4), fetch(5, "3", "Owls", None, 4, 0), fetch(6, "4", "Elks", "Owls", 5, 0), fetch(7, "5", "Owls", "Elks", None, 1)]
    scores = spark.createDataFrame(rows, "game_id string, date date, home_team_name string, visiting_team_name string, home_team_score int, "
                                         "visiting_team_score int, game_status string, last_updated timestamp_ntz, fetch_id bigint, position int")
    teams = spark.createDataFrame([("OAK", "Owls", "North"), ("ELM", "Elks", "NORTH"), ("AAA", "Elks", "north")], "team_code string, team_name string, league string")
    assert {tuple(r) for r in ST.season_standings(scores, teams).collect()} == {
        (2024, "Elks", "north", 2, 0, 0, 1.0, 0.0, 7, 1), (2024, "Owls", "north", 0, 2, 1, 0.0, 2.0, 5, 11), (2024, "Jays", None, 0, 0, 1, None, 0.0, 4, 4)}


def test_widgets_used_together(spark):
    from dugout.operators.launches import widgets_used_together
    rows = [("a", 1), ("b", 1), ("b", 1), ("a", 2), ("b", 2), ("c", 2), ("a", 3), ("d", 4), ("d", None), ("a", None)]
    users = {w: {u for x, u in rows if x == w and u} for w, _ in rows}
    want = {(x, y): (len(users[x] & users[y]), len(users[x] & users[y]) / len(users[x]), len(users[x] & users[y]) * 4 / len(users[x]) / len(users[y]))
            for x in users for y in users if x != y and users[x] & users[y]}
    got = widgets_used_together(spark.createDataFrame(rows, "widget_id string, user_id bigint"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == {k: pytest.approx(v) for k, v in want.items()}
