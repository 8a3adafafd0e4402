"""Scoreboard and season-document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import feeds as FD
from dugout.session import configure, new_work_dir
from dugout.sources.tables import TableStore, read_raw



def read_scoreboard_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return FD.read_scoreboard(read_raw(spark, folder, "scoreboard_feeds"))


def flatten_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return FD.flatten_scores(read_scoreboard_job(spark, folder)).drop("fetched_at")


def apply_fetches(store: TableStore, feeds: DataFrame, run: int | None = None) -> DataFrame:
    """Upsert the games of ``feeds`` into the stored scores table."""
    spark = feeds.sparkSession
    before = None if run is None else run
    current = store.read_or("scores", spark.createDataFrame([], FD.STORED_SCORES_SCHEMA), before=before)
    rows = FD.flatten_scores(FD.read_scoreboard(feeds))
    return store.write(FD.upsert_scores(current, rows), "scores", run)


def refresh_scoreboard_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    store = TableStore(spark, new_work_dir(spark, "scores"))
    return apply_fetches(store, read_raw(spark, folder, "scoreboard_feeds")).select(*FD.SCORE_COLUMNS)


def publish(documents: DataFrame, root: str) -> None:
    """Write each body to its object key below ``root``, replacing the object there.

    There is one document a season, so they are fetched one at a time.
    """
    spark = documents.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for row in documents.select("object_key", "body").toLocalIterator():
        path = hadoop.Path(f"{root.rstrip('/')}/{row.object_key}")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
        try:
            out.write(bytearray(row.body.encode()))
        finally:
            out.close()


def _published(spark: SparkSession, folder: str, fn, target: str | None) -> DataFrame:
    configure(spark)
    docs = fn(read_raw(spark, folder, "season_snapshots")).checkpoint(eager=True)
    publish(docs, target or new_work_dir(spark, "published"))
    return docs


def publish_standings_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Season documents, also written to their keys below ``target`` (by default a new work folder)."""
    return _published(spark, folder, FD.publish_standings, target)


def publish_leaders_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Season documents, also written to their keys below ``target`` (by default a new work folder)."""
    return _published(spark, folder, FD.publish_leaders, target)
