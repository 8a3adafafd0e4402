from dugout.operators.projection import PITCH_LINE_COLUMNS, POSITIONING_LINE_COLUMNS
from dugout.sources.tracking_csv import header_of, read_tracking_csv


def test_headers():
    columns = ["pitch_no", "top_bottom", "first_b_name", "hit_trajectory_xc0", "pa_of_inning", "rel_speed", "x0",
               "cf_position_at_release_x", "position_at_110_x", "pitcher_id"]
    assert [header_of(c) for c in columns] == [
        "PitchNo", "Top/Bottom", "1B_Name", "HitTrajectoryXc0", "PAofInning", "RelSpeed", "x0",
        "CF_PositionAtReleaseX", "PositionAt110X", "PitcherId"]


def test_line_columns_are_those_of_the_line_tables(spark, sf001):
    for table, columns in (("pitch_rows", PITCH_LINE_COLUMNS), ("positioning_rows", POSITIONING_LINE_COLUMNS)):
        assert set(spark.read.parquet(f"{sf001}/{table}.parquet").columns) == {"file_key", "line_no", *columns}


def test_reads_by_header_name_in_order(spark, tmp_path):
    """Made-up files: other column orders, further and repeated columns, quoted line breaks, short and blank lines."""
    day = tmp_path / "land ing" / "2025/06/03/CSV"
    day.mkdir(parents=True)
    (day / "a+b's.csv").write_bytes('﻿PitchNo,RelSpeed,Notes\n1,90.1,ok\n2,91.0,"two\r\nlines, ""quoted"""\n'.encode())
    (day / "b.csv").write_text('Notes,PitchNo,Extra,RelSpeed,PitchNo,SpinRate\nhi,1,x,80.5,9,2200\n,2, ,81\n\n"", 3 ,,NaN,,\n')
    (day / "empty.csv").write_text("")
    (day / "header.csv").write_text("PitchNo\n")
    (day / "unknown.csv").write_text("PitchNo\n1\n")
    (day / "c_playerpositioning_FHC.csv").write_text("1B_Name,PitchNo\nÅse,1\n")
    names = ["a+b's.csv", "b.csv", "empty.csv", "header.csv", "c_playerpositioning_FHC.csv", "missing.csv"]
    keys = spark.createDataFrame([(f"2025/06/03/CSV/{n}",) for n in names] + [("2025/06/04/CSV/x.csv",)], "key string")
    root = f"file:{tmp_path}/land ing/"

    def read(columns, positioning=False):
        rows = read_tracking_csv(spark, root, keys, columns, positioning).collect()
        return sorted((r.file_key.split("/")[-1], *r[1:]) for r in rows)

    assert read(["pitch_no", "rel_speed", "notes", "spin_rate"]) == [
        ("a+b's.csv", 1, "1", "90.1", "ok", None), ("a+b's.csv", 2, "2", "91.0", 'two\r\nlines, "quoted"', None),
        ("b.csv", 1, "1", "80.5", "hi", "2200"), ("b.csv", 2, "2", "81", None, None), ("b.csv", 3, " 3 ", "NaN", None, None)]
    assert read(["pitch_no", "first_b_name"], positioning=True) == [("c_playerpositioning_FHC.csv", 1, "1", "Åse")]
    assert read_tracking_csv(spark, str(tmp_path / "none"), keys, ["pitch_no"]).count() == 0
