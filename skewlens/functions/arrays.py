"""Aggregates over equal-length ``array<double>`` columns, element by element.

Used to combine per-partition sketches (co-moment matrices, model states)
inside Spark, so only one combined copy ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_matrix(arrays: pa.Array, rows: int) -> np.ndarray:
    """The non-NULL arrays of an Arrow column, ``rows`` in number and all of one length, as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1 if rows else 0)


def _fold(col: str, combine) -> Column:
    items = F.collect_list(col)
    start = F.element_at(items, 1)
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start,
                       lambda acc, x: F.zip_with(acc, x, combine))


def array_sum(col: str) -> Column:
    """Element-wise sum of the arrays in a group."""
    return _fold(col, lambda a, b: a + b)


def array_min(col: str) -> Column:
    """Element-wise minimum of the arrays in a group."""
    return _fold(col, lambda a, b: F.least(a, b))


def array_max(col: str) -> Column:
    """Element-wise maximum of the arrays in a group."""
    return _fold(col, lambda a, b: F.greatest(a, b))


def merged_parts(parts: DataFrame, key: str, merges: dict[str, Callable[[str], Column]], fan_in: int = 64) -> DataFrame:
    """One row per ``key`` from the rows that the tasks of a stage produced, with each column merged as stated.

    The rows of ``fan_in`` tasks are merged first, then their results, so no
    task gathers the rows of all others.
    """
    merged = parts.withColumn("_tasks", F.expr(f"spark_partition_id() div {fan_in}"))
    for by in ([key, "_tasks"], [key]):
        merged = merged.groupBy(*by).agg(*(merge(c).alias(c) for c, merge in merges.items()))
    return merged
