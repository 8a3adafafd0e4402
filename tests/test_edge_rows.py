"""Rows that inputs seldom hold, made up for the tests."""

import datetime as dt

from dugout.operators.feeds import read_scoreboard
from dugout.operators.launches import approx_unique_launches, launch_rollup
from dugout.sources.notifications import read_object_events


def test_only_game_objects_count(spark):
    feed = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), '{"games":[5,{"gameid":1},"x"]}')],
                                 "fetch_id bigint, fetched_at timestamp_ntz, body string")
    assert [(r.position, r.game) for r in read_scoreboard(feed).collect()] == [(1, '{"gameid":1}')]


def test_json_followed_by_text_is_no_notification(spark):
    body = '{"Records":[{"s3":{"object":{"key":"a.csv"}}}]}'
    events = spark.createDataFrame([("m1", dt.datetime(2025, 1, 1), body), ("m2", dt.datetime(2025, 1, 1), body + " and more")],
                                   "message_id string, sent_at timestamp_ntz, body string")
    assert [r.message_id for r in read_object_events(events).collect()] == ["m1"]


def test_launch_periods_do_not_depend_on_their_number(spark):
    launches = spark.createDataFrame([("w", 1, dt.datetime(2025, 9, 30))], "widget_id string, user_id bigint, timestamp timestamp_ntz")
    for runs in (1, 3):
        as_of = [f"2025-10-0{i + 1} 00:00:00.5" for i in range(runs)]
        assert launch_rollup(launches, as_of).count() == 3 * runs + 1


def test_small_distinct_counts_are_exact(spark):
    users = spark.range(300 * 999).selectExpr("cast(id div 999 as string) widget_id", "id user_id")
    assert {r.approx_unique_users for r in approx_unique_launches(users).collect()} == {999.0}
