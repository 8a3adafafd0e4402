"""Embeddings as whole numbers, for operators that compare them without rounding.

Components are scaled and rounded down once; from then on all distances and
sums are exact in 64 bits. Vectors travel to Python workers as Arrow lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components times the length of their vector must be smaller than this, so that squared distances fit into 64 bits.
LARGEST = 1 << 30
#: Vectors handled in one call; at 1,000 components these take 160 MB.
ROWS = 20_000


def is_sound(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Components ``floor(scale * x)``, with ``x`` in double precision; an error if one is too large."""
    def whole(x):
        return F.when(F.abs(x * scale) * F.size(vector) < LARGEST, F.floor(x * scale)).otherwise(
            F.raise_error(F.lit("vector component too large for exact distances")).cast("bigint"))
    return F.transform(vector.cast("array<double>"), whole)


def gathered(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.Table]:
    """Arrow batches put together until they hold ``rows`` rows or more."""
    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, n = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are equally long, as one row for each list."""
    lists = column.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(lists), -1)
