"""The tracking load from delivered CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import admission as A
from dugout.operators import projection as P
from dugout.plans import ingest as I
from dugout.session import configure, new_work_dir
from dugout.sources.notifications import read_object_events
from dugout.sources.tables import TableStore
from dugout.sources.tracking_csv import read_tracking_csv


def csv_inputs(store: TableStore, run: int, landing: str, events: DataFrame, seed_docs: DataFrame) -> I.TrackingInputs:
    """Inputs of a run whose lines come from the files in ``landing`` that ``events`` name.

    The files' text is read once, into line tables by landing day that every step of the run uses.
    """
    spark = store.spark
    keys = read_object_events(events).select("key").where("key IS NOT NULL").distinct()
    pitch = read_tracking_csv(spark, landing, keys, P.PITCH_LINE_COLUMNS)
    positioning = read_tracking_csv(spark, landing, keys, P.POSITIONING_LINE_COLUMNS, positioning=True)
    return I.TrackingInputs(events, I.by_landing_day(pitch, store.path(f"pitch_lines/run={run}")),
                            I.by_landing_day(positioning, store.path(f"positioning_lines/run={run}")), seed_docs)


def delivery_records(store: TableStore, run: int) -> DataFrame:
    """What each delivery decided in a run contributed: ``records`` of its file, of which ``stored_lines`` and ``rejected_lines``.

    Deliveries that were not admitted store and reject no lines.
    """
    decisions = I.decision_log(store, before=run + 1).where(F.col("run_id") == run)
    empty = store.spark.createDataFrame([], I.SUMMARY_SCHEMA)
    records = store.read_run_partitions("file_summaries", empty, before=run + 1).select(
        F.col("file_key").alias("key"), F.col("line_count").alias("records"))
    rejected = store.read_run("rejects", run).groupBy("arrival_seq").agg(F.count(F.lit(1)).alias("rejected_lines"))
    admitted = F.col("decision").isin(*A.ADMITTED)
    return decisions.join(records, "key", "left").join(rejected, "arrival_seq", "left").fillna(0, ["records", "rejected_lines"]).select(
        "arrival_seq", "key", "decision", "reason", "records",
        F.when(admitted, F.col("records") - F.col("rejected_lines")).otherwise(0).alias("stored_lines"), "rejected_lines")


def ingest_csv_files(spark: SparkSession, landing: str, events: DataFrame, seed_docs: DataFrame,
                     store: TableStore | None = None) -> DataFrame:
    """Load the files in ``landing`` that notifications name, from CSV text to the stored tables.

    With a ``store`` that holds earlier runs, only new notifications are loaded.
    Returns what each delivery of the run contributed.
    """
    configure(spark)
    store = store or TableStore(spark, new_work_dir(spark, "csv-load"))
    run = len(store.published())
    I.ingest_run(store, csv_inputs(store, run, landing, events, seed_docs), run)
    return delivery_records(store, run)
