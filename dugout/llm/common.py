"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import new_work_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rows sent to a Python worker at once. Documents can be long, so batches are
#: kept far below Spark's default of 10,000 rows.
ROWS_PER_BATCH = "500"

#: Whether Spark deletes shuffle files when a query ends, and not only when its driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Ready a session for operators that send whole texts to Python workers.

    Sets the batch size and, once for each Spark application, ships this
    package to the executors, so it need not be installed there.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    context = spark.sparkContext
    if getattr(context, "_dugout_shipped", None) is None:
        context._dugout_shipped = tempfile.TemporaryDirectory(prefix="dugout-code-")
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        target = os.path.join(context._dugout_shipped.name, "dugout")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read again.

    Cuts the lineage: a lost executor costs only the tasks it was running.
    What was shuffled for the table is freed at once, so that the disk holds
    that of one step and not of all.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, name), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def removed(table: DataFrame) -> None:
    """Free the space of a table that ``stored`` made and nothing reads any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose column ``n`` says how many rows each key has.

    Keys that hold over a thousandth of these rows are fewer than a thousand. They are
    looked up where the rows lie, so that none of them fills a task. Both
    tables are read more than once and should be stored ones.
    """
    most = (table.agg(F.sum("n")).first()[0] or 0) / 1000
    common = table.where(F.col("n") > most)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(table.where(F.col("n") <= most), key)
    return rows.join(F.broadcast(common), key).unionByName(others)


def sealed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is worked out once for each row.

    Spark moves later filters down by writing a column's expression out in
    full, also inside functions that run for every element of an array. It
    moves none below a generator, here one of a single row.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def window_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of the windows of ``size`` tokens, in order (none if there are fewer tokens)."""
    return F.when(F.size(tokens) >= size,
                  F.transform(F.sequence(F.lit(1), F.size(tokens) - (size - 1)),
                              lambda i: F.xxhash64(F.slice(tokens, i, size)))
                  ).otherwise(F.array().cast("array<bigint>"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of the links ``(a, b)``: ``(node, component)`` rows.

    ``component`` is the smallest node reachable. Every node of a link is
    returned, also one linked with itself. Links are rewritten around the
    smallest neighbour (alternating large and small stars) until they no longer
    change, so the number of passes grows with the logarithm of the longest
    path and the number of links never grows. Each pass is a table in the
    shared folder; only a count of links and a checksum reach the Spark driver.
    """
    def state(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    proper = edges.where("u <> v")
    before = None
    while True:
        # Large star: each node links its larger neighbours to its smallest one.
        both = proper.unionByName(proper.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: each node links its smaller neighbours and itself to the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        proper = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "stars")
        now = state(proper)
        if now == before:
            break
        before = now
    return nodes.join(proper.groupBy("u").agg(F.min("v").alias("v")), F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("component"))
