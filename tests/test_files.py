import datetime as dt

from pyspark.sql import functions as F

from dugout.operators import files as FL
from dugout.operators import projection as P
from dugout.plans import ingest as I
from dugout.sources.notifications import read_object_events


def _classified(spark, names):
    rows = [(i, f"{n[:4]}/{n[4:6]}/{n[6:8]}/CSV/{n}", n) for i, n in enumerate(names, 1)]
    return FL.classify_files(spark.createDataFrame(rows, "arrival_seq bigint, key string, file_name string"))


def test_name_parsing(spark):
    names = ["20240629-ClipperMagazine-1_unverified.csv", "20240629-ClipperMagazine-1.csv",
             "20240629-ClipperMagazine-1_unverified_playerpositioning_FHC.csv",
             "20240629-Clip-per-1.csv", "2024062-Park-1.csv", "20240631-Park-1.csv", "20240629-Park-x.csv"]
    got = {r.file_name: r for r in _classified(spark, names).collect()}
    u = got[names[0]]
    assert (u.parsed, u.ballpark, u.daily_game_number, u.verified, u.file_type, u.name_date) == \
        (True, "ClipperMagazine", 1, False, "pitch data", dt.date(2024, 6, 29))
    assert got[names[1]].verified is True
    assert got[names[2]].file_type == "player positioning" and got[names[2]].verified is False
    for bad in names[3:]:
        assert got[bad].parsed is False and got[bad].ballpark is None


def test_sibling_priority_and_year_end(spark):
    names = ["20241231-Park-1_unverified_playerpositioning_FHC.csv", "20241231-Park-1_unverified.csv",
             "20250101-Park-1.csv"]
    rows = [(1, "2025/01/01/CSV/" + names[0], names[0]), (2, "2025/01/01/CSV/" + names[2], names[2]),
            (3, "2024/12/31/CSV/" + names[1], names[1])]
    classified = FL.classify_files(spark.createDataFrame(rows, "arrival_seq bigint, key string, file_name string"))
    m = FL.match_pitch_file(classified).first()
    assert (m.matched_key, m.priority) == ("2024/12/31/CSV/20241231-Park-1_unverified.csv", 2)
    rows = [rows[0], (2, "2025/01/01/CSV/20241231-Park-1.csv", "20241231-Park-1.csv")]
    classified = FL.classify_files(spark.createDataFrame(rows, "arrival_seq bigint, key string, file_name string"))
    m = FL.match_pitch_file(classified).first()
    assert (m.matched_key, m.priority) == ("2025/01/01/CSV/20241231-Park-1.csv", 3)


def test_notifications_all_records_decoded_and_deduplicated(spark):
    body = ('{"Records":[{"eventTime":"2024-06-30T01:02:03.004Z","s3":{"bucket":{"name":"b"},'
            '"object":{"key":"2024/06/30/CSV/O%27Park+1.csv","size":5}}},'
            '{"eventTime":"2024-06-30T01:02:03.004Z","s3":{"bucket":{"name":"b"},"object":{"size":6}}}]}')
    rows = [("m1", dt.datetime(2024, 6, 30), body), ("m1", dt.datetime(2024, 6, 30), body),
            ("m2", dt.datetime(2024, 6, 30), "not json")]
    df = spark.createDataFrame(rows, "message_id string, sent_at timestamp_ntz, body string")
    got = sorted(read_object_events(df).collect(), key=lambda r: r.record_index)
    assert len(got) == 2
    assert got[0].key == "2024/06/30/CSV/O'Park 1.csv" and got[0].file_name == "O'Park 1.csv"
    assert got[0].event_time == dt.datetime(2024, 6, 30, 1, 2, 3, 4000)
    assert got[1].key is None and got[1].size == 6


def test_summaries_first_line_and_first_usable_date(spark):
    rows = [("f", 2, "2024-06-29", "ABC_REV2", "XYZ"), ("f", 1, None, "ABC_REV2", "XYZ"),
            ("f", 3, "2024-06-30", "QQQ", "RRR"), ("g", 1, "nan", "A", "B")]
    pitch = spark.createDataFrame(rows, "file_key string, line_no int, date string, home_team string, "
                                        "away_team string")
    pos = spark.createDataFrame([], "file_key string, line_no int, date string")
    got = {r.file_key: r for r in FL.summarize_files(pitch, pos).collect()}
    assert (got["f"].home_team_code, got["f"].away_team_code, got["f"].game_date, got["f"].line_count) == \
        ("ABC", "XYZ", dt.date(2024, 6, 29), 3)
    assert got["g"].date_ok is False and got["g"].game_date is None


def test_lines_of_one_file_are_converted_by_many_tasks(spark, tmp_path):
    def made_up(columns):
        return spark.range(400).coalesce(1).select(F.lit("a.csv").alias("file_key"), F.col("id").cast("int").alias("line_no"),
                                                   *[F.lit(None).cast("string").alias(c) for c in columns])

    people = [f"{role}{part}" for role in ("pitcher", "batter", "catcher") for part in ("", "_team", "_throws", "_side")]
    made_up(dict.fromkeys([*P.PITCH_LINE_COLUMNS, *people])).write.parquet(str(tmp_path / "pitch_rows"))
    lines, positions = spark.read.parquet(str(tmp_path / "pitch_rows")), made_up(P.POSITIONING_LINE_COLUMNS)
    files = spark.range(1).select(
        F.lit("a.csv").alias("key"), *[F.lit(1).cast("bigint").alias(c) for c in ("arrival_seq", "effect_seq", "daily_game_number")],
        F.lit(0).alias("released"), F.lit("create").alias("decision"), F.lit(FL.PITCH_DATA).alias("file_type"),
        F.lit("AAA").alias("home_team_code"), F.lit("BBB").alias("visiting_team_code"), F.lit(dt.date(2024, 6, 29)).alias("game_date"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        typed = I.admitted_lines(I.TrackingInputs(None, lines, positions, None), files).pitches
        by_task = [r["count"] for r in typed.groupBy(F.spark_partition_id()).count().collect()]
        typed.unpersist()
    finally:
        spark.conf.unset(merging)
    assert sum(by_task) == lines.count()
    assert len(by_task) == 4 and max(by_task) < 0.5 * sum(by_task)
