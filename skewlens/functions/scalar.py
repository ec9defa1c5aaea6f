"""Scalar column expressions.

All of these build Catalyst expressions, so they stay in the JVM and inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_ratio(weight, total) -> Column:
    """``weight / total`` as a double; NULL when the total is 0 or either side is NULL."""
    return F.try_divide(_col(weight).cast("double"), _col(total).cast("double"))


def safe_ratio(a, b) -> Column:
    """``a / b``, or 0 where ``b`` is 0."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.when(b == 0, F.lit(0.0)).otherwise(F.try_divide(a, b))


def mix(p, q, alpha: float = 0.99) -> Column:
    """Smoothed distribution ``alpha * p + (1 - alpha) * q``."""
    return F.lit(alpha) * _col(p) + F.lit(1.0 - alpha) * _col(q)


def log_target(c) -> Column:
    """Natural log of minutes with exactly 0 read as 1; NULL or negative minutes give NULL."""
    x = _col(c).cast("double")
    return F.when(x == 0, F.lit(0.0)).when(x > 0, F.log(x))


def flag_title_type(c) -> Column:
    """0 for an episode ('SERIES CHILD'), 1 for anything else, NULL included."""
    return F.when(_col(c) == F.lit("SERIES CHILD"), F.lit(0)).otherwise(F.lit(1))


def round_rating(c, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(_col(c), scale)


def fill_missing(df: DataFrame, cols: Iterable[str], value=0) -> DataFrame:
    """Replace NULL by ``value`` in ``cols``, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def bool_to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast boolean flags to 0/1 integers; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("int") for c in cols})


def sum_or_null(c) -> Column:
    """Aggregate sum that is NULL as soon as one input is NULL (plain ``sum`` skips NULLs)."""
    c = _col(c)
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None)).otherwise(F.sum(c))


def skew_bound(alpha: float = 0.99) -> float:
    """``-ln(1 - alpha)``: the skew contributed per unit of q mass that p does not cover."""
    if not 0.0 <= alpha < 1.0:
        raise ValueError("alpha must satisfy 0 <= alpha < 1")
    return -math.log(1.0 - alpha)


def unit_hash(*cols) -> Column:
    """A deterministic value in [0, 1) from a 64-bit hash of the columns.

    The top 53 bits of ``xxhash64`` become the mantissa of a double, so the
    value depends only on the inputs, never on partitioning or row order.
    """
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
