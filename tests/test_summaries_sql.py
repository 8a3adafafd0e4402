import os

import duckdb
import pytest

from dugout.plans import tracking as T


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_summarize_files_matches_sql(spark, data_root, table):
    folder = os.path.join(data_root, table)
    con = duckdb.connect()
    for name in ("pitch_rows", "positioning_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = con.execute(T.SUMMARIZE_FILES_SQL).df().sort_values("file_key").reset_index(drop=True)
    got = T.summarize_files_job(spark, folder).toPandas().sort_values("file_key").reset_index(drop=True)
    assert list(got["file_key"]) == list(want["file_key"])
    for col in ("file_type", "home_team_code", "away_team_code", "date_ok", "line_count"):
        assert list(got[col].astype(str)) == list(want[col].astype(str)), col
    assert list(got["game_date"].astype(str)) == list(want["game_date"].astype(str).str[:10].replace("NaT", "None"))
