"""Delivery validation: profiles, duplicate and restatement audits, lateness and rank checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(1 << 63)
#: Ranks are compared digit by digit in this base, a power of two: a larger one copies each row less often.
RANK_BASE = 8


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table, as the given DataFrames have them."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    return _union_all(parts)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and exact distinct counts per column.

    Each column is profiled in its own branch that reads only that column, so
    the distinct counts need no row expansion and the scan stays pruned.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            parts.append(df.select(c).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(c).isNull()).alias("n_null"),
                F.count_distinct(F.col(c)).alias("n_distinct"))
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                        "n_rows", "n_null", "n_distinct"))
    return _union_all(parts)


def duplicate_row_audit(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Exact repeats and keys with two or more distinct rows, per table (NULL key parts compare equal)."""
    parts = []
    for name, (df, keys) in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("_n") - F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_repeated_rows"),
            F.count_if(F.col("_versions") >= 2).alias("n_conflicting_keys"))
            .select(F.lit(name).alias("table_name"), "n_rows", "n_repeated_rows", "n_conflicting_keys"))
    return _union_all(parts)


def _union_all(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(rows: DataFrame, keys: Sequence[str], ts: str = "ingested_at",
                   value: str = "playtime_minutes_steered") -> DataFrame:
    """One row per key: the greatest ``ts``, ties to the larger ``value`` (NULL lowest).

    A max over a struct is a partial + final aggregate, so a hot key is
    reduced map-side instead of landing whole on one task.
    """
    others = [c for c in rows.columns if c not in keys]
    order = F.struct(F.col(ts).alias("_ts"), F.coalesce(F.col(value), F.lit(LONG_MIN)).alias("_v"),
                     *[F.col(c) for c in others if c not in (ts,)], F.col(ts))
    best = rows.groupBy(*keys).agg(F.max(order).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *rows.columns)


def restated_keys(rows: DataFrame, keys: Sequence[str], ts: str = "ingested_at",
                  value: str = "playtime_minutes_steered") -> DataFrame:
    """Keys delivered with two or more distinct non-NULL values, with first and latest deliveries."""
    v = F.col(value)
    first = F.min(F.struct(F.col(ts).alias("t"), F.coalesce(-v, F.lit((1 << 63) - 1)).alias("k"), v.alias("v")))
    last = F.max(F.struct(F.col(ts).alias("t"), F.coalesce(v, F.lit(LONG_MIN)).alias("k"), v.alias("v")))
    agg = rows.groupBy(*keys).agg(F.count_distinct(v).alias("n_versions"), first.alias("_f"), last.alias("_l"))
    return (agg.where(F.col("n_versions") >= 2)
            .select(*keys, "n_versions",
                    F.col("_f.v").alias("first_minutes"), F.col("_l.v").alias("last_minutes"),
                    F.col("_f.t").alias("first_at"), F.col("_l.t").alias("last_at")))


def days_after(day: str = "country_dateint", ts: str = "ingested_at"):
    """Whole days from 00:00 UTC of the viewing day to delivery, minus 1 (next day = 0).

    Uses epoch seconds and epoch days, so the session time zone plays no part.
    """
    start = F.unix_date(F.to_date(F.col(day).cast("string"), "yyyyMMdd")).cast("bigint") * F.lit(86400)
    return (F.floor((F.unix_seconds(F.col(ts)) - start) / F.lit(86400)) - F.lit(1)).cast("int")


def late_delivery_profile(rows: DataFrame) -> DataFrame:
    """Rows and minutes per viewing day and number of days late."""
    return (rows.groupBy("country_dateint", days_after().alias("days_after"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("playtime_minutes_steered").cast("bigint").alias("minutes")))


def rank_digits(max_rank: int) -> int:
    """How many base-``RANK_BASE`` digits ranks have, and so how often each row is copied to compare them."""
    return max(1, -(-int(max_rank).bit_length() // (RANK_BASE.bit_length() - 1)))


def rank_consistency(rows: DataFrame, group: Sequence[str], rank: str, value: str, item: str,
                     max_rank: int) -> DataFrame:
    """Per group: distinct items, rank inversions, largest rank and repeated ranks.

    An inversion is a pair of rows with rank a < rank b but value a < value b.
    Pairs are counted without being formed: every pair with r_a < r_b is
    counted once, at the highest base-``RANK_BASE`` digit where the two ranks
    differ.  At digit l the rows are bucketed by the digits above it; within a
    bucket, running windows over the distinct values count, for each value and
    digit, the rows with a smaller value and a smaller digit.  Work is rows x
    the number of digits of max_rank, never rows².
    """
    group = list(group)
    bits, n_levels = RANK_BASE.bit_length() - 1, rank_digits(max_rank)
    levels = rows.select(*group, rank, value).withColumn("_l", F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1))))
    levels = levels.select(*group, value, "_l",
                           F.expr(f"shiftright(`{rank}`, {bits} * (_l + 1))").alias("_block"),
                           F.expr(f"shiftright(`{rank}`, {bits} * _l) & {RANK_BASE - 1}").alias("_digit"))
    cells = levels.groupBy(*group, "_l", "_block", value).agg(
        *(F.count_if(F.col("_digit") == d).alias(f"_n{d}") for d in range(RANK_BASE)))
    w = Window.partitionBy(*group, "_l", "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = cells.withColumns({f"_smaller{d}": F.coalesce(F.sum(f"_n{d}").over(w), F.lit(0)) for d in range(RANK_BASE - 1)})
    pairs = sum((F.col(f"_n{d}") * sum(F.col(f"_smaller{c}") for c in range(d)) for d in range(1, RANK_BASE)), F.lit(0))
    inv = before.groupBy(*group).agg(F.sum(pairs).cast("bigint").alias("n_inversions"))
    per_rank = rows.groupBy(*group, rank).agg(F.count(F.lit(1)).alias("_c"))
    ranks = per_rank.groupBy(*group).agg(F.max(rank).alias("max_rank"),
                                         F.count_if(F.col("_c") > 1).alias("n_rank_repeats"))
    titles = rows.groupBy(*group).agg(F.count_distinct(item).alias("n_titles"))
    return (titles.join(inv, group, "left").join(ranks, group)
            .select(*group, "n_titles", F.coalesce("n_inversions", F.lit(0)).cast("bigint").alias("n_inversions"),
                    "max_rank", "n_rank_repeats"))
