import datetime as dt
import json

from dugout.operators import feeds as FD

T0 = dt.datetime(2024, 6, 1, 12, 0)


def _feeds(spark, bodies):
    rows = [(i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp_ntz, body string")


def _game(gid, home=1, **extra):
    g = {"gameid": gid, "gamedate": "2024-06-01", "hometeam": {"teamname": "H", "teamcode": "HHH"},
         "awayteam": {"teamname": "A", "teamcode": "AAA"}, "homescore": home, "awayscore": 0,
         "gamestatus": {"status": "Final", "inningsplayed": 9, "regulationinnings": "9"}}
    g.update(extra)
    return g


def test_shapes(spark):
    bodies = [json.dumps({"games": [_game(1), _game(2)]}),
              json.dumps({"schedule": {"game": _game(3)}}),
              json.dumps({"schedule": {"game": [_game(4), _game(5)]}}),
              json.dumps({"games": [], "schedule": {"game": _game(6)}}),
              json.dumps({"games": None, "schedule": {"game": _game(7)}}),
              json.dumps({"schedule": {}}),
              '{"games": [{"gameid": 8}',  # truncated on purpose
              "[1, 2]"]
    got = sorted((r.fetch_id, r.position, json.loads(r.game)["gameid"])
                 for r in FD.read_scoreboard(_feeds(spark, bodies)).collect())
    assert got == [(0, 0, 1), (0, 1, 2), (1, 0, 3), (2, 0, 4), (2, 1, 5), (4, 0, 7)]


def test_flatten_and_refresh(spark):
    bodies = [json.dumps({"games": [_game(700001, home=0), _game("700002")]}),
              json.dumps({"games": [_game("700001", home="3", hometeam=None), _game(700001, home=5)]})]
    feeds = _feeds(spark, bodies)
    flat = {(r.fetch_id, r.position): r for r in FD.flatten_scores(FD.read_scoreboard(feeds)).collect()}
    first = flat[(0, 0)]
    assert first.game_id == "700001" and first.home_team_score == 0 and first.regulation_innings == 9
    assert flat[(1, 0)].home_team_name is None and flat[(1, 0)].home_team_score == 3
    scores = {r.game_id: r for r in FD.refresh_scoreboard(feeds).collect()}
    assert set(scores) == {"700001", "700002"}
    assert scores["700001"].home_team_score == 5 and scores["700001"].last_updated == T0 + dt.timedelta(minutes=1)
    assert scores["700002"].last_updated == T0


def test_late_fetch_does_not_override(spark):
    older = _feeds(spark, [json.dumps({"games": [_game(1, home=1)]})])
    newer = spark.createDataFrame([(5, T0 + dt.timedelta(hours=1), json.dumps({"games": [_game(1, home=9)]}))],
                                  "fetch_id bigint, fetched_at timestamp_ntz, body string")
    empty = spark.createDataFrame([], FD.STORED_SCORES_SCHEMA)
    after_new = FD.upsert_scores(empty, FD.flatten_scores(FD.read_scoreboard(newer)))
    after_old = FD.upsert_scores(after_new, FD.flatten_scores(FD.read_scoreboard(older)))
    assert after_old.first().home_team_score == 9


def test_publish_sets_year_and_time(spark):
    rows = [(1, "standings", 2024, T0, json.dumps({"year": 1999, "teams": [1, 2]})),
            (2, "standings", 2024, T0 + dt.timedelta(days=1), json.dumps({"teams": [3], "updatedAt": "x"})),
            (3, "standings", 2023, T0, "not json"), (4, "leaders", 2024, T0, json.dumps({"a": 1}))]
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, kind string, season_year int, fetched_at timestamp_ntz, "
                                        "body string")
    got = FD.publish_standings(snaps).collect()
    assert len(got) == 1 and got[0].object_key == "standings/2024-standings.json"
    assert json.loads(got[0].body) == {"teams": [3], "year": "2024", "updatedAt": "2024-06-02T12:00:00.000Z"}
    leaders = FD.publish_leaders(snaps).first()
    assert leaders.object_key == "league-leaders/2024-league-leaders.json"


def test_published_document_replaces_the_one_at_its_key(spark, tmp_path):
    from dugout.plans.feeds import publish
    for body in ('{"year": "2021", "made up": "é"}', "{}"):
        publish(spark.createDataFrame([("standings/2021-standings.json", body)], "object_key string, body string"), str(tmp_path))
        assert (tmp_path / "standings" / "2021-standings.json").read_text(encoding="utf-8") == body
