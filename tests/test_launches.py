import datetime as dt
import os

import duckdb
import pytest

from dugout.operators import launches as L
from dugout.plans import launches as P
from dugout.sources.tables import TableStore


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW widget_launches AS SELECT * FROM '{folder}/widget_launches.parquet'")
    return con.execute(sql).df()


def _key(df):
    return df.sort_values(L.METRIC_KEY).reset_index(drop=True)


@pytest.mark.parametrize("name,sql", [
    ("rolling", P.ROLLING_LAUNCH_METRICS_SQL),
    ("all_time", P.ALL_TIME_LAUNCH_METRICS_SQL),
    ("rollup", P.WIDGET_METRICS_ROLLUP_SQL),
])
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_metrics_match_sql(spark, data_root, name, sql, table):
    folder = os.path.join(data_root, table)
    job = {"rolling": P.rolling_launch_metrics_job, "all_time": P.all_time_launch_metrics_job,
           "rollup": P.widget_metrics_rollup_job}[name]
    got = _key(job(spark, folder).toPandas())
    want = _key(_duck(folder, sql))
    assert len(got) == len(want)
    assert (got["widget_id"] == want["widget_id"]).all()
    assert (got["total_launches"].values == want["total_launches"].values).all()
    assert (got["unique_launches"].values == want["unique_launches"].values).all()


def test_cutoff_edges(spark):
    # made-up launches around the weekly cutoff of 2025-10-01
    rows = [
        ("w", 1, dt.datetime(2025, 9, 24)),      # exactly at the cutoff: counted
        ("w", None, dt.datetime(2025, 12, 1)),   # after as_of, anonymous: a launch, not a user
        ("w", 2, None),                          # no time: all-time only
        ("w", 1, dt.datetime(2025, 9, 24)),      # exact repeat
    ]
    df = spark.createDataFrame(rows, "widget_id string, user_id bigint, timestamp timestamp_ntz")
    out = {(r.timeframe_type): (r.total_launches, r.unique_launches)
           for r in L.metrics_run(df, "2025-10-01 00:00:00").collect()}
    assert out["weekly"] == (3, 1)
    assert out["all_time"] == (4, 2)


def test_history_rerun_changes_nothing(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    launches = spark.read.parquet(f"{sf001}/widget_launches.parquet")
    P.run_metrics(store, launches, "2025-09-01 00:00:00")
    P.run_metrics(store, launches, "2025-10-01 00:00:00")
    first = _key(store.read("widget_metrics").toPandas())
    P.run_metrics(store, launches, "2025-10-01 00:00:00")
    again = _key(store.read("widget_metrics").toPandas())
    assert first.equals(again)
    assert (first["timeframe_type"] == "all_time").sum() == first["widget_id"].nunique()


def test_history_one_pass_equals_runs(spark, sf001, tmp_path):
    launches = spark.read.parquet(f"{sf001}/widget_launches.parquet")
    store = TableStore(spark, str(tmp_path / "a"))
    for as_of in L.monthly_as_of("2025-07-01", "2025-10-01"):
        P.run_metrics(store, launches, as_of)
    one_by_one = _key(store.read("widget_metrics").toPandas())
    together = _key(P.widget_metrics_history_job(spark, sf001, "2025-07-01 00:00:00", "2025-10-01 00:00:00",
                                                 TableStore(spark, str(tmp_path / "b"))).toPandas())
    assert one_by_one.equals(together[one_by_one.columns])


def test_approx_unique_within_bounds(spark, sf001):
    got = P.approx_unique_launches_job(spark, sf001).toPandas().set_index("widget_id")
    exact = _duck(sf001, "SELECT widget_id, count(*) n, count(DISTINCT user_id) u FROM widget_launches GROUP BY 1") \
        .set_index("widget_id")
    both = got.join(exact)
    assert (both["total_launches"] == both["n"]).all()
    rel = (both["approx_unique_users"] - both["u"]).abs() / both["u"].clip(lower=1)
    assert rel.max() <= 0.05
    small = both[both["u"] < 1000]
    assert (small["approx_unique_users"] == small["u"]).all()


def test_state_of_whole_days():
    import pytest

    from dugout.operators import launches as L
    with pytest.raises(ValueError):
        L.metrics_of_state(None, "2025-10-01 12:00:00")
