"""Widget launch metrics.

For each widget: launches and distinct users over rolling periods ending at
``as_of`` (weekly 7 days, monthly 30, yearly 365) and over the whole log.

A launch counts for a period when ``timestamp >= as_of - period``; there is no
upper bound, and a null timestamp only counts toward all time. An anonymous
launch (null user) counts as a launch but not as a user.

Every metric comes from **one** scan. One run groups by ``(widget_id, user_id)``
with a conditional count for each period, then by ``widget_id``: launches are
sums, and users are the pairs with a non-null user and a positive count, which is
an exact distinct count. The map-side partial aggregate collapses repeats before
the shuffle, and hashing on the pair spreads a popular widget over many tasks.
Many runs at once (:func:`launch_rollup`) sort launches into the intervals between
the runs' cutoffs instead. Runs that follow each other can keep a state of one row
for each widget and day and for each widget and user (:func:`fold_launches`), and
then read new launches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLING_PERIODS = (("weekly", 7), ("monthly", 30), ("yearly", 365))
ALL_TIME = "all_time"
ALL_TIME_START = "1970-01-01 00:00:00"
DEFAULT_AS_OF = "2025-10-01 00:00:00"

METRIC_COLUMNS = ["widget_id", "timeframe_type", "timeframe_start", "total_launches", "unique_launches"]
METRIC_KEY = ["widget_id", "timeframe_type", "timeframe_start"]
METRICS_SCHEMA = ("widget_id string, timeframe_type string, timeframe_start timestamp_ntz, "
                  "total_launches bigint, unique_launches bigint")


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a ``datetime``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def _cutoff(as_of, days: int) -> Column:
    return ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")


def launch_rollup(launches: DataFrame, as_of_values=(DEFAULT_AS_OF,), periods=ROLLING_PERIODS,
                  all_time: bool = True, keep_empty: bool = False) -> DataFrame:
    """Metrics rows of every period for every ``as_of`` in one pass over ``launches``.

    Returns ``METRIC_COLUMNS`` plus ``run`` (the index of the ``as_of``; the
    all-time row carries the last index). Periods without a counted launch
    yield no row unless ``keep_empty``.
    """
    if isinstance(as_of_values, (str, dt.datetime)):
        as_of_values = (as_of_values,)
    # With the distinct cutoffs sorted, a launch's *bucket* is the number of
    # cutoffs at or before its time (-1 without a time). A launch counts for
    # the period of the j-th cutoff exactly when its bucket is at least j, and
    # a user counts exactly when their latest bucket is at least j. So launches
    # per (widget, bucket) and users per (widget, latest bucket), summed from
    # the top bucket down, give every period's exact counts.
    spark = launches.sparkSession
    periods_rows = []
    for i, as_of in enumerate(as_of_values):
        for name, days in periods:
            periods_rows.append((i, name, days, str(as_of)))
    cut_df = spark.createDataFrame(periods_rows, "run int, timeframe_type string, days int, as_of string").select(
        "run", "timeframe_type",
        (F.col("as_of").cast("timestamp_ntz") - F.make_dt_interval(F.col("days"))).alias("timeframe_start"))
    cutoffs = sorted({(dt.datetime.fromisoformat(str(a)) - dt.timedelta(days=d)) for a in as_of_values
                      for _, d in periods})
    cut_array = F.array(*[ts_literal(c) for c in cutoffs])
    ts = F.col("timestamp")
    bucket = F.when(ts.isNull(), F.lit(-1)).otherwise(F.size(F.filter(cut_array, lambda c: c <= ts)))
    per_wub = (launches.select("widget_id", "user_id", bucket.alias("b"))
               .groupBy("widget_id", "user_id", "b").agg(F.count(F.lit(1)).alias("n")))
    totals = per_wub.groupBy("widget_id", "b").agg(F.sum("n").alias("t"), F.lit(0).cast("bigint").alias("u"))
    users = (per_wub.where(F.col("user_id").isNotNull()).groupBy("widget_id", "user_id").agg(F.max("b").alias("b"))
             .groupBy("widget_id", "b").agg(F.lit(0).cast("bigint").alias("t"), F.count(F.lit(1)).alias("u")))
    per_bucket = totals.unionByName(users).groupBy("widget_id", "b").agg(F.sum("t").alias("t"), F.sum("u").alias("u"))
    # Every widget gets every bucket (a fixed number per widget), so each
    # period reads its sums with an equi-join on the bucket index.
    grid = per_bucket.select("widget_id").distinct().select(
        "widget_id", F.explode(F.sequence(F.lit(-1), F.lit(len(cutoffs)))).alias("b"))
    dense = grid.join(per_bucket, ["widget_id", "b"], "left")
    from_top = Window.partitionBy("widget_id").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = dense.select("widget_id", "b", F.sum(F.coalesce("t", F.lit(0))).over(from_top).alias("total_launches"),
                              F.sum(F.coalesce("u", F.lit(0))).over(from_top).alias("unique_launches"))
    # The period table has one row per (run, period): its size is fixed by the arguments.
    index = spark.createDataFrame([(str(c), j + 1) for j, c in enumerate(cutoffs)], "cut string, b int").select(
        F.col("cut").cast("timestamp_ntz").alias("timeframe_start"), "b")
    wanted = F.broadcast(cut_df.join(index, "timeframe_start"))
    out = cumulative.join(wanted, "b").select(
        "widget_id", "timeframe_type", "timeframe_start", "total_launches", "unique_launches", "run")
    if all_time:
        whole = cumulative.where(F.col("b") == -1)
        out = out.unionByName(whole.select(
            "widget_id", F.lit(ALL_TIME).alias("timeframe_type"), ts_literal(ALL_TIME_START).alias("timeframe_start"),
            "total_launches", "unique_launches", F.lit(len(as_of_values) - 1).alias("run")))
    out = out.select("widget_id", "timeframe_type", "timeframe_start",
                     F.col("total_launches").cast("bigint").alias("total_launches"),
                     F.col("unique_launches").cast("bigint").alias("unique_launches"), "run")
    if not keep_empty:
        out = out.where(F.col("total_launches") > 0)
    return out


def _period_rows(per_widget: DataFrame, starts: list[tuple[str, Column]]) -> DataFrame:
    """One row per widget and period from the columns ``t0, u0, t1, u1, ...``; periods without launches have none."""
    rows = [F.struct(F.lit(name).alias("timeframe_type"), start.alias("timeframe_start"), F.col(f"t{i}").cast("bigint").alias("total_launches"),
                     F.col(f"u{i}").cast("bigint").alias("unique_launches")) for i, (name, start) in enumerate(starts)]
    return per_widget.select("widget_id", F.inline(F.array(*rows))).where(F.col("total_launches") > 0)


def single_run(launches: DataFrame, as_of=DEFAULT_AS_OF, periods=ROLLING_PERIODS, all_time: bool = True) -> DataFrame:
    """Metrics rows of one run."""
    starts = [(name, _cutoff(as_of, days)) for name, days in periods]
    counted = [F.count_if(F.col("timestamp") >= start) for _, start in starts]
    if all_time:
        starts.append((ALL_TIME, ts_literal(ALL_TIME_START)))
        counted.append(F.count(F.lit(1)))
    per_user = launches.groupBy("widget_id", "user_id").agg(*[n.alias(f"n{i}") for i, n in enumerate(counted)])
    users = F.col("user_id").isNotNull()
    per_widget = per_user.groupBy("widget_id").agg(*[c for i in range(len(starts)) for c in (
        F.sum(f"n{i}").alias(f"t{i}"), F.count_if(users & (F.col(f"n{i}") > 0)).alias(f"u{i}"))])
    return _period_rows(per_widget, starts)


def fold_launches(state: DataFrame | None, launches: DataFrame) -> DataFrame:
    """State of rolling metrics after further launches: ``(widget_id, user_id, day, n)``.

    Rows without a user count a widget's launches of a day; rows with one hold
    the last day on which the user launched the widget (``n`` is 0). Launches
    without a time count for no period and leave no trace.
    """
    timed = launches.where(F.col("timestamp").isNotNull()).groupBy("widget_id", "user_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    days = timed.select("widget_id", F.lit(None).cast("bigint").alias("user_id"), "day", "n")
    users = timed.where(F.col("user_id").isNotNull()).select("widget_id", F.col("user_id").cast("bigint").alias("user_id"), "day",
                                                             F.lit(0).cast("bigint").alias("n"))
    rows = days.unionByName(users)
    if state is not None:
        rows = rows.unionByName(state)
    # A user has one row, a widget one for each day.
    own_day = F.when(F.col("user_id").isNull(), F.col("day"))
    return rows.groupBy("widget_id", "user_id", own_day.alias("own_day")).agg(F.max("day").alias("day"), F.sum("n").alias("n")).drop("own_day")


def without_expired(state: DataFrame, as_of, periods=ROLLING_PERIODS) -> DataFrame:
    """State without the rows that no run at ``as_of`` or later can count."""
    return state.where(F.col("day") >= _cutoff(as_of, max(days for _, days in periods)).cast("date"))


def metrics_of_state(state: DataFrame, as_of=DEFAULT_AS_OF, periods=ROLLING_PERIODS) -> DataFrame:
    """Rolling metrics from :func:`fold_launches`; ``as_of`` must be the start of a day, as the state keeps whole days."""
    if dt.datetime.fromisoformat(str(as_of)).time() != dt.time():
        raise ValueError("as_of must be the start of a day")
    starts = [(name, _cutoff(as_of, days)) for name, days in periods]
    counted = [F.col("day") >= start.cast("date") for _, start in starts]
    per_widget = state.groupBy("widget_id").agg(*[c for i, inside in enumerate(counted) for c in (
        F.sum(F.when(inside, F.col("n")).otherwise(0)).alias(f"t{i}"), F.count_if(inside & F.col("user_id").isNotNull()).alias(f"u{i}"))])
    return _period_rows(per_widget, starts)


def rolling_launch_metrics(launches: DataFrame, as_of=DEFAULT_AS_OF, periods=ROLLING_PERIODS) -> DataFrame:
    """Weekly, monthly and yearly rows for ``as_of``.

    Launches before the earliest cutoff count for no period, so that bound is
    applied first; it reaches the Parquet scan as a pushed filter and lets
    row groups of older launches be skipped.
    """
    earliest = _cutoff(as_of, max(days for _, days in periods))
    recent = launches.where(F.col("timestamp") >= earliest)
    return single_run(recent, as_of, periods, all_time=False)


def all_time_launch_metrics(launches: DataFrame) -> DataFrame:
    """One all-time row per widget, counting every launch."""
    per_user = launches.groupBy("widget_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("widget_id").agg(
        F.sum("n").cast("bigint").alias("total_launches"),
        F.count("user_id").cast("bigint").alias("unique_launches"),
    ).select(
        "widget_id",
        F.lit(ALL_TIME).alias("timeframe_type"),
        ts_literal(ALL_TIME_START).alias("timeframe_start"),
        "total_launches", "unique_launches",
    )


def metrics_run(launches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One metrics run: the three rolling periods and all time, from one scan."""
    return single_run(launches, as_of)


def merge_widget_metrics(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Insert ``fresh`` rows by key; a fresh row replaces an existing row with its key.

    Rolling rows of earlier runs stay as history (their start differs); the
    all-time row has a fixed start and is therefore always the latest run's.
    """
    return merge_metric_runs(existing, fresh.select(*METRIC_COLUMNS, F.lit(0).alias("run")))


def merge_metric_runs(existing: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply several runs in ``run`` order at once: the last row per key wins.

    One union and one keyed aggregation: the new rows are read once, and the
    existing table is shuffled by key together with them.
    """
    base = existing.select(*METRIC_COLUMNS, F.lit(-1).alias("run"))
    both = base.unionByName(runs.select(*METRIC_COLUMNS, "run"))
    latest = both.groupBy(*METRIC_KEY).agg(
        F.max_by(F.struct("total_launches", "unique_launches"), F.col("run")).alias("m"))
    return latest.select(*METRIC_KEY, "m.total_launches", "m.unique_launches")


def monthly_as_of(first: str, last: str) -> list[str]:
    """Midnight on the first day of each month from ``first`` to ``last``."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def widget_retention(launches: DataFrame) -> DataFrame:
    """Users of each widget by month of first use, and how many of them came back in each later month.

    A launch at 1970-01-01 00:00 is a reset clock and does not count, nor do
    anonymous launches and those without a time. A user's months meet in one
    row per widget, so a popular widget is spread over its users.
    """
    counted = launches.where(F.col("user_id").isNotNull() & (F.col("timestamp") != ts_literal(ALL_TIME_START)))
    month = F.trunc(F.to_date("timestamp"), "month")
    users = counted.groupBy("widget_id", "user_id").agg(F.collect_set(month).alias("months"))
    active = users.select("widget_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("widget_id", "cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("users"))
    # All users of a cohort are there in its first month, so that is the largest count.
    size = F.max("users").over(Window.partitionBy("widget_id", "cohort_month"))
    return counts.withColumn("cohort_users", size).withColumn("share", F.col("users") / F.col("cohort_users"))


def approx_unique_launches(launches: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Launches (exact) and a sketch's estimate of distinct users per widget.

    Theta sketches are built map-side and merged, so a widget with a tenth of
    all rows never lands whole in one task. A sketch holds up to
    2 ** ``lg_config_k`` users by 64-bit hashes: smaller counts are exact,
    larger ones have a relative standard error near 0.8%.
    """
    return launches.groupBy("widget_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_launches"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_config_k)).cast("double")
        .alias("approx_unique_users"),
    )


def widgets_used_together(launches: DataFrame) -> DataFrame:
    """For each two widgets with common users: how many, their share of the first one's users, and how far above chance that is.

    Users of the same widgets count as one row before pairs are formed, and a
    user's row is never longer than the list of widgets.
    """
    used = launches.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sort_array(F.collect_set("widget_id")).alias("widgets"))
    alike = used.groupBy("widgets").agg(F.count(F.lit(1)).alias("users"))
    first = alike.select("users", "widgets", F.posexplode("widgets").alias("i", "a"))
    # The pair of a widget with itself counts its users.
    pairs = first.select("users", "a", F.explode(F.expr("slice(widgets, i + 1, size(widgets))")).alias("b")).groupBy("a", "b").agg(
        F.sum("users").alias("common_users"))
    both = pairs.where("a <> b").select(F.inline(F.array(
        F.struct(F.col("a").alias("widget_id"), F.col("b").alias("other_widget_id"), "common_users"),
        F.struct(F.col("b").alias("widget_id"), F.col("a").alias("other_widget_id"), "common_users"))))
    own = pairs.where("a = b")
    everyone = alike.agg(F.sum("users").alias("everyone"))
    # One row, and one row for each widget.
    sizes = own.select(F.col("a").alias("other_widget_id"), F.col("common_users").alias("other_users"))
    return both.join(own.select(F.col("a").alias("widget_id"), F.col("common_users").alias("own_users")), "widget_id").join(
        sizes, "other_widget_id").join(F.broadcast(everyone)).select(
        "widget_id", "other_widget_id", "common_users", (F.col("common_users") / F.col("own_users")).alias("share"),
        # Products of two counts of users can exceed 64 bits.
        (F.col("common_users").cast("double") * F.col("everyone") / (F.col("own_users").cast("double") * F.col("other_users"))).alias("lift"))
