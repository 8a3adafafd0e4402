"""File discovery job: vendor files not yet mirrored into the landing bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.session import configure, new_work_dir
from dugout.sources.listing import discover_new_files, landed_keys
from dugout.sources.notifications import read_object_events
from dugout.sources.tables import TableStore, read_raw


def discover_new_files_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """New files over the whole listing; the landed manifest grows by them."""
    configure(spark)
    store = store or TableStore(spark, new_work_dir(spark, "landing"))
    landed = landed_keys(read_object_events(read_raw(spark, folder, "object_events")))
    new = discover_new_files(read_raw(spark, folder, "ftp_listing"), landed).checkpoint(eager=True)
    store.write(landed.unionByName(new.select("key")).distinct(), "landed_manifest")
    return new
