"""Widget launch metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import launches as L
from dugout.session import new_work_dir
from dugout.sources.tables import TableStore, read_raw

# DuckDB statements stating what the launch jobs return (tables as views).
ROLLING_LAUNCH_METRICS_SQL = """
WITH periods(timeframe_type, days) AS (VALUES ('weekly', 7), ('monthly', 30), ('yearly', 365))
SELECT widget_id, timeframe_type,
       TIMESTAMP '2025-10-01 00:00:00' - days * INTERVAL 1 DAY AS timeframe_start,
       CAST(count(*) AS BIGINT) AS total_launches,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_launches
FROM widget_launches, periods
WHERE "timestamp" >= TIMESTAMP '2025-10-01 00:00:00' - days * INTERVAL 1 DAY
GROUP BY ALL
"""

ALL_TIME_LAUNCH_METRICS_SQL = """
SELECT widget_id, 'all_time' AS timeframe_type, TIMESTAMP '1970-01-01 00:00:00' AS timeframe_start,
       CAST(count(*) AS BIGINT) AS total_launches,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_launches
FROM widget_launches GROUP BY widget_id
"""

WIDGET_METRICS_ROLLUP_SQL = ROLLING_LAUNCH_METRICS_SQL + " UNION ALL " + ALL_TIME_LAUNCH_METRICS_SQL

WIDGET_RETENTION_SQL = """
WITH used AS (
    SELECT DISTINCT widget_id, user_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM widget_launches
    WHERE user_id IS NOT NULL AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY widget_id, user_id) AS cohort_month FROM used),
counts AS (
    SELECT widget_id, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
           count(*) AS users
    FROM cohorts GROUP BY ALL)
SELECT *, max(users) OVER (PARTITION BY widget_id, cohort_month) AS cohort_users,
       users / max(users) OVER (PARTITION BY widget_id, cohort_month) AS share
FROM counts
"""

WIDGETS_USED_TOGETHER_SQL = """
WITH used AS (SELECT DISTINCT widget_id, user_id FROM widget_launches WHERE user_id IS NOT NULL),
sizes AS (SELECT widget_id, count(*) AS users FROM used GROUP BY widget_id),
pairs AS (
    SELECT a.widget_id, b.widget_id AS other_widget_id, count(*) AS common_users
    FROM used a JOIN used b ON a.user_id = b.user_id AND a.widget_id <> b.widget_id GROUP BY ALL)
SELECT pairs.*, common_users / own.users AS share,
       common_users * (SELECT count(DISTINCT user_id) FROM used) / (own.users * other.users) AS lift
FROM pairs JOIN sizes own USING (widget_id) JOIN sizes other ON other.widget_id = other_widget_id
"""

HISTORY_FIRST = "2024-01-01 00:00:00"
HISTORY_LAST = "2025-10-01 00:00:00"


def _launches(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "widget_launches").select("widget_id", "user_id", "timestamp")


def rolling_launch_metrics_job(spark: SparkSession, folder: str, as_of: str = L.DEFAULT_AS_OF) -> DataFrame:
    return L.rolling_launch_metrics(_launches(spark, folder), as_of)


def all_time_launch_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.all_time_launch_metrics(_launches(spark, folder))


def widgets_used_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.widgets_used_together(_launches(spark, folder))


def run_metrics(store: TableStore, launches: DataFrame, as_of) -> DataFrame:
    """One metrics run merged into the ``widget_metrics`` table of ``store``.

    All four periods are computed from one scan and written as one new table
    version, so a reader sees either none or all of the run. Rerunning an
    ``as_of`` rewrites the same keys with the same values.
    """
    fresh = L.metrics_run(launches, as_of)
    existing = store.read_or("widget_metrics", launches.sparkSession.createDataFrame([], L.METRICS_SCHEMA))
    store.write(L.merge_widget_metrics(existing, fresh), "widget_metrics")
    return fresh


def widget_metrics_rollup_job(spark: SparkSession, folder: str, as_of: str = L.DEFAULT_AS_OF,
                              store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, new_work_dir(spark, "widget-metrics"))
    run_metrics(store, _launches(spark, folder), as_of)
    # The run's rows as written: its three rolling starts and the all-time row.
    keys = [(name, L._cutoff(as_of, days)) for name, days in L.ROLLING_PERIODS]
    keys.append((L.ALL_TIME, L.ts_literal(L.ALL_TIME_START)))
    cond = F.lit(False)
    for name, start in keys:
        cond = cond | ((F.col("timeframe_type") == name) & (F.col("timeframe_start") == start))
    return store.read("widget_metrics").where(cond)


def widget_metrics_history_job(spark: SparkSession, folder: str, first: str = HISTORY_FIRST,
                               last: str = HISTORY_LAST, store: TableStore | None = None) -> DataFrame:
    """Monthly runs from ``first`` to ``last`` applied in order to the metrics table.

    The runs share one scan of the log: every run's periods are conditional
    counts of the same two-level aggregation, and the ordered merge keeps the
    last row per key, which is what applying the runs one by one gives.
    """
    store = store or TableStore(spark, new_work_dir(spark, "widget-metrics"))
    as_ofs = L.monthly_as_of(first, last)
    runs = L.launch_rollup(_launches(spark, folder), as_ofs)
    existing = store.read_or("widget_metrics", spark.createDataFrame([], L.METRICS_SCHEMA))
    return store.write(L.merge_metric_runs(existing, runs), "widget_metrics")


def widget_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.widget_retention(_launches(spark, folder))


def approx_unique_launches_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_unique_launches(_launches(spark, folder))
