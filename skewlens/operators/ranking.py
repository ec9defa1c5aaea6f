"""Ranking, indexing and matrix layout of pair tables.

All windows here are partitioned by a snapshot and one anchor, or by a
snapshot alone over its distinct sites, so a window partition holds at most
one row per site of a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def rank_position(pairs: DataFrame, keys: Sequence[str], anchor: str = "site_p", other: str = "site_q",
                  value: str = "skew", descending: bool = True, out: str = "position") -> DataFrame:
    """0-based position of each ``other`` in its anchor's list sorted by ``value``.

    Ties after rounding to 9 decimals go to the smaller ``other`` in code-point
    order; NULL values come last.
    """
    rounded = F.round(F.col(value), TIE_DECIMALS)
    order = rounded.desc_nulls_last() if descending else rounded.asc_nulls_last()
    w = Window.partitionBy(*keys, anchor).orderBy(order, F.col(other).asc())
    return pairs.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def rank_against(pairs: DataFrame, keys: Sequence[str], anchor_name: str, anchor: str = "site_p",
                 other: str = "site_q", value: str = "skew") -> DataFrame:
    """Rows whose anchor is ``anchor_name``, positioned from the least similar (largest value) first."""
    rows = pairs.where(F.col(anchor) == F.lit(anchor_name))
    return rank_position(rows, keys, anchor, other, value)


def top_divergent(ranked: DataFrame, k: int, position: str = "position") -> DataFrame:
    """The first ``k`` positions of each anchor's ranking (a top-k report)."""
    return ranked.where(F.col(position) < F.lit(k))


def nearest(pairs: DataFrame, keys: Sequence[str], k: int, anchor: str = "site_p", other: str = "site_q",
            value: str = "skew") -> DataFrame:
    """For each anchor, the ``k`` other entities with the smallest non-NULL value; ``nearness`` 1 is closest."""
    rows = pairs.where((F.col(anchor) != F.col(other)) & F.col(value).isNotNull())
    ranked = rank_position(rows, keys, anchor, other, value, descending=False, out="nearness")
    return ranked.withColumn("nearness", (F.col("nearness") + 1).cast("int")).where(F.col("nearness") <= F.lit(k))


def index_entities(entities: DataFrame, keys: Sequence[str], entity: str, out: str = "site_index") -> DataFrame:
    """Number the distinct entities of each group from 1 in descending code-point order of name."""
    e = entities.select(*keys, entity).where(F.col(entity).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(entity).desc())
    return e.withColumn(out, F.row_number().over(w).cast("int"))


def pair_points(pairs: DataFrame, index: DataFrame, keys: Sequence[str], entity: str, value: str = "skew",
                p_name: str = "site_p", q_name: str = "site_q", index_col: str = "site_index") -> DataFrame:
    """Attach both sides' integer indices to a pair table: (keys, p, q, p_index, q_index, value)."""
    pi = index.select(*keys, F.col(entity).alias(p_name), F.col(index_col).alias("p_index"))
    qi = index.select(*keys, F.col(entity).alias(q_name), F.col(index_col).alias("q_index"))
    return (pairs.join(pi, [*keys, p_name]).join(qi, [*keys, q_name])
            .select(*keys, p_name, q_name, "p_index", "q_index", value))


def divergence_matrix(pairs: DataFrame, index: DataFrame, keys: Sequence[str], entity: str, value: str,
                      p_name: str = "site_p", q_name: str = "site_q", index_col: str = "site_index") -> DataFrame:
    """One row per first entity holding its values against every second entity in index order.

    A row has n entries for a group of n entities; NULL entries are kept.
    """
    pts = pair_points(pairs, index, keys, entity, value, p_name, q_name, index_col)
    return (pts.groupBy(*keys, p_name, "p_index")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("q_index").alias("i"), F.col(value).alias("v"))))
                 .alias("_cells"))
            .select(*keys, p_name, "p_index", F.transform("_cells", lambda c: c["v"]).alias("values")))


def pair_coverage(pairs: DataFrame, index: DataFrame, keys: Sequence[str], entity: str,
                  p_name: str = "site_p", q_name: str = "site_q", index_col: str = "site_index") -> DataFrame:
    """Entities of the index missing from the first or the second side of a stored pair table."""
    out = []
    for side, col in (("p", p_name), ("q", q_name)):
        present = pairs.select(*keys, F.col(col).alias(entity))
        missing = index.join(present, [*keys, entity], "left_anti")
        out.append(missing.select(*keys, F.lit(side).alias("side"), entity, index_col))
    return out[0].unionByName(out[1])
