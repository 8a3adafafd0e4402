"""Dense 1-based sequence numbers over a total order, without a global window.

A global ``row_number()`` runs in one task. Here the frame is range
partitioned and sorted, materialised with ``checkpoint()`` (so the partition
layout is fixed), per-partition row counts turn into offsets, and each row's
number is its partition's offset plus its rank inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import checkpoint_root


def dense_sequence(df: DataFrame, order_cols: list, name: str, start: int = 1) -> DataFrame:
    """``df`` with ``name`` numbering rows from ``start`` in the given order.

    ``order_cols`` are column names (ascending) or sort expressions such as
    ``F.col("x").desc_nulls_first()``; the order must be total.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # one row per partition: the offsets frame is bounded by the partition count
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.withColumn(name, (F.col("_off") + within + F.lit(start)).cast("bigint")).drop(
        "_pid", "_mono", "_off")
