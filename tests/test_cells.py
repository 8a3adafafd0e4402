from pyspark.sql import functions as F

from dugout.functions import cells
from dugout.operators import projection as P


def test_conversions(spark):
    rows = [("3",), ("3.0",), ("3.5",), ("NA",), ("nan",), ("9O.4",), ("92,1",), ("",), (None,), (" 7 ",),
            ("#VALUE!",), ("NaN",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select("v", cells.to_int("v").alias("i"), cells.to_double("v").alias("d"),
                    cells.is_missing("v").alias("m"), cells.converts("v", "int").alias("ok_int"),
                    cells.converts("v", "double").alias("ok_double")).collect()
    by = {r.v: r for r in got}
    assert by["3"].i == 3 and by["3.0"].i == 3 and by["3.5"].i is None
    assert not by["3.5"].ok_int and by["3.5"].ok_double
    assert by["NA"].m and by["nan"].m and by[""].m and by[None].m and by["NaN"].m
    assert by["nan"].d is None and by["NaN"].d is None
    assert not by["9O.4"].ok_double and not by["92,1"].ok_double and not by["#VALUE!"].ok_double
    assert by["NA"].ok_double and by["NA"].ok_int
    assert by[" 7 "].i == 7


def test_text_and_undefined(spark):
    df = spark.createDataFrame([("Undefined",), ("undefined",), ("N/A",), ("Windup",)], "v string")
    got = df.select("v", cells.clean_text("v", also_undefined=True).alias("a"),
                    cells.clean_text("v").alias("b")).collect()
    by = {r.v: r for r in got}
    assert by["Undefined"].a is None and by["Undefined"].b == "Undefined"
    assert by["undefined"].a == "undefined"
    assert by["N/A"].b is None and by["Windup"].a == "Windup"


def test_split_rejects_lists_bad_columns(spark):
    cols = ["file_key", "line_no", "pitch_no", "date", "rel_speed", "spin_rate", "pitcher"]
    rows = [("f", 1, "1", "2024-06-29", "9O.4", "#VALUE!", "A, B"),
            ("f", 2, "2.5", "2024-06-29", "NA", "2200", "A, B"),
            ("f", 3, "3", "2024-06-29", "92.1", "2200", "A, B")]
    pitch = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in cols))
    pos_cols = ["file_key", "line_no", "pitch_no", "date"] + list(P.POSITION_COLUMNS)
    pos = spark.createDataFrame([("g", 1, "1", "bad-date") + ("1.0",) * 14],
                                ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in pos_cols))
    pos = pos.select("*", *[F.lit(None).cast("string").alias(c) for c in
                            ("time", "pitcher_team", "pitch_call", "play_result", "detected_shift")
                            + tuple(f"{p}_name" for p in P.FIELDERS)])
    got = {(r.file_key, r.line_no): r.bad_columns for r in P.split_rejects(pitch, pos).collect()}
    assert got == {("f", 1): ["rel_speed", "spin_rate"], ("f", 2): ["pitch_number"], ("g", 1): ["date"]}


def test_clean_missing_nested(spark):
    df = spark.createDataFrame(
        [(" ", float("nan"), ("", float("nan"), ["x", ""]), "Undefined", "NaN")],
        "a string, b double, s struct<t:string, d:double, l:array<string>>, u string, v string")
    row = cells.clean_missing(df, sentinel_cols=("u", "v")).first()
    assert row.a is None and row.b is None
    assert row.s.t is None and row.s.d is None and row.s.l == ["x", None]
    assert row.u is None and row.v is None


def test_daily_discovery(spark):
    import datetime as dt

    from dugout.sources.listing import discover_daily
    listing = spark.createDataFrame(
        [("/v3/2024/06/29/CSV/a.csv", 1, dt.datetime(2024, 6, 29)), ("/v3/2024/06/29/CSV/b.csv", 2, dt.datetime(2024, 6, 29)),
         ("/v3/2024/06/30/CSV/c.csv", 3, dt.datetime(2024, 6, 30)), ("/v3/2024/06/29/CSV/", 4, dt.datetime(2024, 6, 29))],
        "path string, size bigint, modified_at timestamp_ntz")
    landed = spark.createDataFrame([("2024/06/29/CSV/a.csv",)], "key string")
    got = [r.key for r in discover_daily(listing, landed, "2024-06-30 08:00:00").collect()]
    assert got == ["2024/06/29/CSV/b.csv"]
