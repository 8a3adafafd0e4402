"""Delivered tracking CSV files read into line tables (``file_key``, ``line_no``, cells).

Columns are found by each file's own header, so their order and further
columns do not matter; of a repeated header the first column counts. Quoted
cells may hold commas, doubled quotes and line breaks, and every cell stays
text as written; an empty one is null. ``line_no`` numbers a file's records from 1.

A file holds one game, so one task reads it whole, and its lines need no
shuffle to be numbered or to meet their header.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Headers that are not their column's words with capital initials.
HEADERS = {
    "ax0": "ax0", "ay0": "ay0", "az0": "az0", "vx0": "vx0", "vy0": "vy0", "vz0": "vz0", "x0": "x0", "y0": "y0", "z0": "z0",
    "pfxx": "pfxx", "pfxz": "pfxz", "k_or_bb": "KorBB", "pa_of_inning": "PAofInning", "pitch_of_pa": "PitchofPA",
    "top_bottom": "Top/Bottom"}
#: Fielding positions as they start a header.
POSITIONS = {"first_b": "1B", "second_b": "2B", "third_b": "3B", "ss": "SS", "lf": "LF", "cf": "CF", "rf": "RF"}
POSITIONING_SUFFIX = "playerpositioning_FHC.csv"
FOLDER = r"^(.*)/[^/]*$"
RECORDS_PER_BATCH = 2000


def header_of(column: str) -> str:
    """``pitch_no`` -> ``PitchNo``, ``first_b_name`` -> ``1B_Name``, ``hit_trajectory_xc0`` -> ``HitTrajectoryXc0``."""
    if column in HEADERS:
        return HEADERS[column]
    for position, short in POSITIONS.items():
        if column.startswith(position + "_"):
            return f"{short}_{header_of(column[len(position) + 1:])}"
    return "".join(word.capitalize() for word in column.split("_"))


def notified_folders(spark: SparkSession, root: str, keys: DataFrame) -> list[str]:
    """Existing folders below ``root`` that hold the files of ``keys``: one for each landing day."""
    names = [r["f"] for r in keys.select(F.regexp_extract("key", FOLDER, 1).alias("f")).distinct().collect()]
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    return [folder for name in sorted(names) if fs.exists(path(folder := f"{root}/{name}" if name else root))]


def read_tracking_csv(spark: SparkSession, root: str, keys: DataFrame, columns: Iterable[str], positioning: bool = False) -> DataFrame:
    """Lines of the landed files named by ``keys`` (column ``key``, relative to ``root``), with the named columns.

    Reads positioning files or pitch files, which have other columns. Keys without a file have no lines.
    """
    columns, root = list(columns), root.rstrip("/")
    wanted = {header_of(c): i for i, c in enumerate(columns)}
    schema = ", ".join(["file_key string", "line_no int", *(f"`{c}` string" for c in columns)])
    folders = notified_folders(spark, root, keys)
    if not folders:
        return spark.createDataFrame([], schema)
    below = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root) + "/"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folders)
    named = files.select(F.substring_index("path", below, -1).alias("file_key"), "content").where(
        F.col("file_key").endswith(POSITIONING_SUFFIX) == F.lit(positioning))
    found = named.join(keys.select(F.col("key").alias("file_key")).distinct(), "file_key", "left_semi")
    # The function must not refer to this module, which executors need not have.
    size, at_once = len(columns), RECORDS_PER_BATCH

    def lines(batches):
        import csv
        import io
        import sys

        import pyarrow as pa
        csv.field_size_limit(sys.maxsize)
        out_schema = pa.schema([("file_key", pa.string()), ("line_no", pa.int32()), *((c, pa.string()) for c in columns)])
        for batch in batches:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = csv.reader(io.StringIO(content.as_py().decode("utf-8-sig", "replace"), newline=""))
                places = {}
                for place, header in enumerate(next(records, [])):
                    places.setdefault(wanted.get(header.strip()), place)
                cells, n, first = [[] for _ in range(size)], 0, 1
                for record in records:
                    if not record:
                        continue
                    for column in range(size):
                        place = places.get(column, len(record))
                        cells[column].append(record[place] or None if place < len(record) else None)
                    n += 1
                    if n == at_once:
                        yield pa.record_batch([pa.array([key] * n), pa.array(range(first, first + n), pa.int32()),
                                               *(pa.array(c, pa.string()) for c in cells)], schema=out_schema)
                        cells, n, first = [[] for _ in range(size)], 0, first + n
                yield pa.record_batch([pa.array([key] * n, pa.string()), pa.array(range(first, first + n), pa.int32()),
                                       *(pa.array(c, pa.string()) for c in cells)], schema=out_schema)
    return found.mapInArrow(lines, schema)
