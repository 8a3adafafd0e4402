"""The vendor's remote folder listing and the daily mirror's choice of new files.

Vendor paths are ``/v3/YYYY/MM/DD/CSV/<name>``; the landing key drops the
``/v3/`` prefix. A key that has landed once is never offered again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_PATTERN = r"^/v3/([0-9]{4})/([0-9]{2})/([0-9]{2})/CSV/([^/]+)$"


def vendor_files(listing: DataFrame) -> DataFrame:
    """Listed paths of the expected form with a valid folder date."""
    path = F.col("path")
    folder_date = F.try_to_date(F.concat_ws("-", *[F.regexp_extract(path, PATH_PATTERN, i) for i in (1, 2, 3)]),
                                "yyyy-MM-dd")
    return listing.where(path.rlike(PATH_PATTERN)).select(
        F.substring(path, 5, 1 << 20).alias("key"),
        folder_date.alias("folder_date"),
        F.regexp_extract(path, PATH_PATTERN, 4).alias("file_name"),
        "size", "modified_at").where(F.col("folder_date").isNotNull())


def landed_keys(records: DataFrame) -> DataFrame:
    return records.where(F.col("key").isNotNull()).select("key").distinct()


def discover_new_files(listing: DataFrame, landed: DataFrame, folder_dates: DataFrame | None = None) -> DataFrame:
    """Listed files not yet landed, for the given folder dates (all when ``None``).

    A daily run with ``as_of`` and ``days_ago`` passes the single date
    ``as_of - days_ago``; the union over every folder date is the whole listing.
    """
    files = vendor_files(listing)
    if folder_dates is not None:
        files = files.join(folder_dates.select("folder_date"), "folder_date", "left_semi")
    return files.join(landed.select("key"), "key", "left_anti")


def daily_folder(as_of: str, days_ago: int = 1) -> str:
    """The folder date a daily mirror run reads."""
    return (dt.date.fromisoformat(as_of[:10]) - dt.timedelta(days=days_ago)).isoformat()


def discover_daily(listing: DataFrame, landed: DataFrame, as_of: str, days_ago: int = 1) -> DataFrame:
    """One daily mirror run: new files of the folder for ``as_of - days_ago``."""
    spark = listing.sparkSession
    day = spark.createDataFrame([(daily_folder(as_of, days_ago),)], "d string").select(
        F.col("d").cast("date").alias("folder_date"))
    return discover_new_files(listing, landed, day)
