import datetime as dt

import pytest

from dugout.operators import lookups as LK


@pytest.fixture
def parks(spark):
    rows = [("b1", "Big_Park", "Town", "AA"), ("b2", "BigXPark", "Town", "BB"), ("b3", None, "City", "AA"),
            ("b4", "Small%Park", "C\\ty", None)]
    return spark.createDataFrame(rows, "ballpark_id string, ballpark_name string, city string, state string")


def test_like_wildcards_and_literals(parks):
    assert {r.ballpark_id for r in LK.find_ballparks(parks, ballpark_name="Big_").collect()} == {"b1", "b2"}
    assert {r.ballpark_id for r in LK.find_ballparks(parks, city="C\\t").collect()} == {"b4"}


def test_null_order_and_positions(parks):
    asc = [r.ballpark_id for r in LK.find_ballparks(parks).orderBy("position").collect()]
    assert asc[-1] == "b3"
    desc = LK.find_ballparks(parks, sort_order="DESC").orderBy("position").collect()
    assert desc[0].ballpark_id == "b3" and [r.position for r in desc] == [1, 2, 3, 4]
    page2 = LK.find_ballparks(parks, page=2, limit=3).collect()
    assert [(r.position, r.ballpark_id) for r in page2] == [(4, "b3")]


def test_bounds(parks):
    with pytest.raises(ValueError):
        LK.find_ballparks(parks, state="ABC")
    with pytest.raises(ValueError):
        LK.find_ballparks(parks, limit=1001)
    with pytest.raises(ValueError):
        LK.find_ballparks(parks, page=0)


def test_counts(parks):
    assert LK.count_pages(LK.filter_ballparks(LK.ballpark_view(parks)), 3).first().asDict() == \
        {"total": 4, "pages": 2}
    assert LK.count_pages(LK.filter_ballparks(LK.ballpark_view(parks), city="none"), None).first().asDict() == \
        {"total": 0, "pages": 0}
    assert LK.count_pages(LK.filter_ballparks(LK.ballpark_view(parks)), None).first().pages == 1


def test_games_sorted_by_date_desc_then_id(spark):
    games = spark.createDataFrame(
        [("g1", "AAA", "BBB", dt.date(2024, 1, 1), 1, "P", True), ("g2", "AAA", "BBB", None, 1, "P", True),
         ("g3", "AAA", "BBB", dt.date(2024, 2, 1), 1, "P", True), ("g4", "AAA", "ZZZ", dt.date(2024, 3, 1), 1, "P", True)],
        "game_id string, home_team_code string, visiting_team_code string, date date, daily_game_number int, "
        "ballpark_name string, verified boolean")
    teams = spark.createDataFrame([("AAA", "Alphas"), ("BBB", "Betas")], "team_code string, team_name string")
    parks = spark.createDataFrame([("P",)], "ballpark_name string")
    got = [r.game_id for r in LK.find_games(games, teams, parks).orderBy("position").collect()]
    assert got == ["g2", "g3", "g1"]
    got = [r.game_id for r in LK.find_games(games, teams, parks, date="2024-0_-01").collect()]
    assert sorted(got) == ["g1", "g3"]


def test_export_json_keeps_nulls_and_drops_nan(spark):
    import json
    df = spark.createDataFrame([(1, float("nan"), None, dt.date(2024, 6, 1))],
                               "position bigint, x double, y string, d date")
    obj = json.loads(LK.export_json(df).first().json)
    assert obj == {"x": None, "y": None, "d": "2024-06-01"}


def test_export_writes_json_lines(spark, sf001, tmp_path):
    import json

    from dugout.plans.lookups import export_pitches_json_job
    out = str(tmp_path / "pitches")
    objects = export_pitches_json_job(spark, sf001, out=out, limit=5)
    returned = [json.loads(r.json) for r in objects.orderBy("position").collect()]
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(returned) == 5
    assert sorted(map(json.dumps, written)) == sorted(map(json.dumps, returned))
    assert all(isinstance(o["game_id"], str) and "pitch_number" in o for o in returned)


@pytest.fixture(scope="module")
def pitches(spark):
    """Made-up pitches with missing dates and times and equal times."""
    day = dt.date(2024, 6, 1)
    rows = [("g1", day, "19:00", "p1", "Ball", 1, "f", 1), ("g1", day, "19:05", "p1", "Ball", 1, "f", 2), ("g1", day, None, "p2", "Out", 2, "f", 3),
            ("g2", None, "20:00", "p2", "Ball", 1, "h", 1), ("g2", dt.date(2024, 5, 1), "21:00", "p1", "Out", 9, "h", 2),
            ("g1", day, "19:05", "p2", "Ball", 1, "e", 7)]
    return spark.createDataFrame(rows, "game_id string, date date, time string, pitcher_id string, pitch_call string, inning int, "
                                       "source_key string, source_line int")


def lines(page):
    return [r.source_key + str(r.source_line) for r in sorted(page.collect(), key=lambda r: r.position)]


def test_pitches_in_order_with_filters(pitches):
    assert lines(LK.find_pitches(pitches)) == ["h2", "f3", "e7", "f2", "f1", "h1"]
    assert lines(LK.find_pitches(pitches, sort_order="ASC")) == ["h2", "f1", "e7", "f2", "f3", "h1"]
    assert lines(LK.find_pitches(pitches, pitcher_id="p1", inning=1)) == ["f2", "f1"]
    assert lines(LK.find_pitches(pitches, date_range_start="2024-05-01", date_range_end="2024-05-31")) == ["h2"]
    with pytest.raises(ValueError):
        LK.find_pitches(pitches, strikes=4)


@pytest.mark.parametrize("sort_order", ["ASC", "DESC"])
def test_pages_after_a_row_equal_numbered_pages(pitches, sort_order):
    last, found = None, []
    for page in (1, 2, 3, 4):
        rows = sorted(LK.find_pitches(pitches, limit=2, sort_order=sort_order, after=last).collect(), key=lambda r: r.position)
        assert rows == sorted(LK.find_pitches(pitches, page=page, limit=2, sort_order=sort_order).collect(), key=lambda r: r.position)
        found += rows
        last = rows[-1] if rows else last
    assert [r.position for r in found] == [1, 2, 3, 4, 5, 6]


def test_players_and_teams(spark):
    """Made-up league: a stub team without a name, and a team whose ballpark is unknown."""
    teams = spark.createDataFrame([("t1", "OAK", "Owls", "North", "Oak Park", False), ("t2", "ELM", "Elks", "South", "Gone", False),
                                   ("t3", "XXX", None, None, None, True)],
                                  "team_id string, team_code string, team_name string, league string, home_ballpark_name string, stub boolean")
    players = spark.createDataFrame([("1", "Ray, Al", "OAK", "Right", None), ("2", "Poe, Bo", "ELM", None, "Switch"), ("3", "Orr, Di", "XXX", None, None),
                                     ("4", "Fox, Cy", None, None, None)],
                                    "player_id string, player_name string, team_code string, player_pitching_handedness string, "
                                    "player_batting_handedness string")
    parks = spark.createDataFrame([("b1", "Oak Park", "Ashton", "IL")], "ballpark_id string, ballpark_name string, city string, state string")

    def names(**filters):
        return [(r.player_name, r.team_name) for r in LK.find_players(players, teams, **filters).orderBy("position").collect()]

    assert names() == [("Fox, Cy", None), ("Orr, Di", None), ("Poe, Bo", "Elks"), ("Ray, Al", "Owls")]
    assert names(team_name="Ow") == [("Ray, Al", "Owls")] and names(player_name="o", sort_order="DESC") == [("Poe, Bo", "Elks"), ("Fox, Cy", None)]
    found = LK.find_teams(teams, parks).collect()
    assert [(r.team_name, r.ballpark.ballpark_name, r.ballpark.city) for r in found] == [("Owls", "Oak Park", "Ashton")]
