"""Skew and KL divergence between share distributions, without a dense grid.

Input is a long table ``(keys..., entity, item, share)`` with one row per
entity and item (a missing row means share 0).  For a pair (p, q) let ``O`` be
the items where both shares are positive, ``P`` and ``Q`` each side's positive
mass.  Outside ``O`` every term is either zero or a constant times a share, so

    skew(p, q)     = sum_O q ln(q / (a p + (1-a) q))  +  (Q - sum_O q) * -ln(1-a)
    kl_floor(p, q) = sum_O p ln(p / q)                +  (P - sum_O p) * ln(min_O p/q)
    kl_strict(p,q) = sum_O p ln(p / q), or +inf when p has a positive item outside O

One equi-join on (keys, item) of the positive shares and one aggregate per
pair give every measure.  The join is keyed by item, so a popular item spreads
over tasks, and the partial aggregate collapses each task's output to at most
one row per pair before the shuffle.  The aggregate is then left-joined to the
pair grid, because pairs with no item in common have no joined rows but still
have a divergence.  Remainders are switched off by item counts, not by
comparing floating-point masses, so a fully covered pair gets an exact zero.

A side with any NULL share gives NULL divergences (a site whose total was 0,
or a NULL minutes row).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.functions.scalar import mix, safe_ratio, skew_bound

MEASURES = ("skew", "kl", "kl_strict")
#: Keys held by more entities than this are split; their list is broadcast up to the second number of rows.
HOT_ITEM_ENTITIES = 2_000
BROADCAST_HOT_ROWS = 100_000
#: So many first sides of a group's pairs are kept in one array.
FIRST_SIDES = 64


def entity_stats(shares: DataFrame, keys: Sequence[str], entity: str, share: str) -> DataFrame:
    """Per (keys, entity): positive mass, positive item count and whether any share is NULL."""
    s = F.col(share)
    return shares.groupBy(*keys, entity).agg(
        F.coalesce(F.sum(F.when(s > 0, s)), F.lit(0.0)).alias("mass"),
        F.count_if(s > 0).alias("n_pos"),
        F.bool_or(s.isNull()).alias("has_null"))


def salt_hot_items(p: DataFrame, q: DataFrame, join_keys: Sequence[str], p_entity: str, hot_entities: int | None = None):
    """Split the join of keys held by very many entities over several tasks.

    A key held by n entities joins n x n rows.  Its first side is spread over
    n / ``hot_entities`` blocks by a hash of the entity and its second side is
    copied into every block, so a task gets about n x ``hot_entities`` rows
    however large n is.  Only keys above ``hot_entities`` are listed; without
    any (found by one aggregate) nothing changes.  Returns both sides and the
    extra join keys.
    """
    hot_entities = HOT_ITEM_ENTITIES if hot_entities is None else hot_entities
    join_keys = list(join_keys)
    hot = (q.groupBy(*join_keys).agg(F.ceil(F.count(F.lit(1)) / hot_entities).alias("_blocks"))
           .where(F.col("_blocks") > 1))
    n_hot = hot.count()
    if n_hot == 0:
        return p, q, []
    if n_hot <= BROADCAST_HOT_ROWS:
        hot = F.broadcast(hot)
    blocks = F.coalesce("_blocks", F.lit(1))
    p = p.join(hot, join_keys, "left").withColumn("_block", F.pmod(F.xxhash64(F.col(p_entity)), blocks))
    q = q.join(hot, join_keys, "left").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return p.drop("_blocks"), q.drop("_blocks"), ["_block"]


def all_pairs(p: DataFrame, q: DataFrame, keys: Sequence[str], p_entity: str) -> DataFrame:
    """All pairs of rows within each group; a group with very many entities is split over tasks."""
    p, q, extra = salt_hot_items(p, q, keys, p_entity)
    return p.join(q, [*keys, *extra]).drop(*extra)


def _common_terms(p: DataFrame, q: DataFrame, join_keys: Sequence[str], pair_keys: Sequence[str],
                  alpha: float, salted: bool) -> DataFrame:
    """Sums over the items that both sides have; only when all pairs are formed can an item join n x n rows and need salting."""
    pc, qc = F.col("_p"), F.col("_q")
    p, q, extra = salt_hot_items(p, q, join_keys, pair_keys[-2]) if salted else (p, q, [])
    return (p.join(q, [*join_keys, *extra])
            .groupBy(*pair_keys)
            .agg(F.count(F.lit(1)).alias("n_common"),
                 F.sum(qc).alias("sum_q"),
                 F.sum(pc).alias("sum_p"),
                 F.sum(qc * F.log(qc / mix(pc, qc, alpha))).alias("skew_common"),
                 F.sum(pc * F.log(pc / qc)).alias("kl_common"),
                 F.min(pc / qc).alias("min_ratio")))


def _finish(grid: DataFrame, common: DataFrame, pair_keys: Sequence[str], alpha: float,
            measures: Sequence[str]) -> DataFrame:
    df = grid.join(common, list(pair_keys), "left")
    n_common = F.coalesce(F.col("n_common"), F.lit(0))
    any_null = F.col("null_p") | F.col("null_q")
    out = {}
    if "skew" in measures:
        remainder = F.when(n_common == F.col("n_pos_q"), F.lit(0.0)).otherwise(
            (F.col("mass_q") - F.coalesce(F.col("sum_q"), F.lit(0.0))) * F.lit(skew_bound(alpha)))
        out["skew"] = F.when(any_null, F.lit(None).cast("double")).otherwise(
            F.coalesce(F.col("skew_common"), F.lit(0.0)) + remainder)
    if "kl" in measures:
        remainder = F.when(n_common == F.col("n_pos_p"), F.lit(0.0)).otherwise(
            (F.col("mass_p") - F.col("sum_p")) * F.log(F.col("min_ratio")))
        out["kl"] = (F.when(any_null | (n_common == 0), F.lit(None).cast("double"))
                     .otherwise(F.col("kl_common") + remainder))
    if "kl_strict" in measures:
        out["kl_strict"] = (F.when(any_null, F.lit(None).cast("double"))
                            .when(n_common < F.col("n_pos_p"), F.lit(math.inf))
                            .otherwise(F.coalesce(F.col("kl_common"), F.lit(0.0))))
    return df.select(*pair_keys, *[out[m].alias(m) for m in measures])


def pair_divergence(shares: DataFrame, keys: Sequence[str], entity: str, item: str, share: str = "share",
                    alpha: float = 0.99, measures: Sequence[str] = ("skew", "kl"),
                    anchors: DataFrame | None = None, p_name: str = "site_p", q_name: str = "site_q") -> DataFrame:
    """Divergences of every ordered pair of entities within each ``keys`` group, diagonal included.

    ``anchors`` (columns ``keys + [p_name]``) restricts the first side, e.g. to
    the region benchmark; the second side always ranges over every entity of
    the group.  Filtering anchors before the join keeps the work linear in
    the number of entities.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    skew_bound(alpha)
    keys = list(keys)
    stats = entity_stats(shares, keys, entity, share)
    pos = shares.where(F.col(share) > 0).select(*keys, entity, item, share)

    p = pos.select(*keys, item, F.col(entity).alias(p_name), F.col(share).alias("_p"))
    p_stats = stats.select(*keys, F.col(entity).alias(p_name), F.col("mass").alias("mass_p"),
                           F.col("n_pos").alias("n_pos_p"), F.col("has_null").alias("null_p"))
    if anchors is not None:
        anchors = anchors.select(*keys, p_name)
        p = p.join(anchors, [*keys, p_name], "left_semi")
        p_stats = p_stats.join(anchors, [*keys, p_name], "left_semi")
    q = pos.select(*keys, item, F.col(entity).alias(q_name), F.col(share).alias("_q"))
    q_stats = stats.select(*keys, F.col(entity).alias(q_name), F.col("mass").alias("mass_q"),
                           F.col("n_pos").alias("n_pos_q"), F.col("has_null").alias("null_q"))

    pair_keys = [*keys, p_name, q_name]
    common = _common_terms(p, q, [*keys, item], pair_keys, alpha, salted=anchors is None)
    grid = all_pairs(p_stats, q_stats, keys, p_name) if anchors is None else q_stats.join(p_stats, keys)
    return _finish(grid, common, pair_keys, alpha, measures)


def listed_pair_divergence(shares: DataFrame, pairs: DataFrame, keys: Sequence[str], entity: str, item: str,
                           share: str = "share", alpha: float = 0.99, measures: Sequence[str] = ("skew",),
                           p_name: str = "entity_p", q_name: str = "entity_q") -> DataFrame:
    """Divergences of an explicit list of pairs ``(keys..., p_name, q_name)`` within each group.

    Used for day-over-day comparisons, where each entity (a day) is paired
    only with the next one, so no grid is formed at all.
    """
    keys = list(keys)
    stats = entity_stats(shares, keys, entity, share)
    pos = shares.where(F.col(share) > 0).select(*keys, entity, item, share)
    pairs = pairs.select(*keys, p_name, q_name)

    p = (pos.select(*keys, item, F.col(entity).alias(p_name), F.col(share).alias("_p"))
         .join(pairs, [*keys, p_name]))
    q = pos.select(*keys, item, F.col(entity).alias(q_name), F.col(share).alias("_q"))
    pair_keys = [*keys, p_name, q_name]
    common = _common_terms(p, q, [*keys, q_name, item], pair_keys, alpha, salted=False)

    p_stats = stats.select(*keys, F.col(entity).alias(p_name), F.col("mass").alias("mass_p"),
                           F.col("n_pos").alias("n_pos_p"), F.col("has_null").alias("null_p"))
    q_stats = stats.select(*keys, F.col(entity).alias(q_name), F.col("mass").alias("mass_q"),
                           F.col("n_pos").alias("n_pos_q"), F.col("has_null").alias("null_q"))
    grid = pairs.join(p_stats, [*keys, p_name]).join(q_stats, [*keys, q_name])
    return _finish(grid, common, pair_keys, alpha, measures)


def pair_grid(entities: DataFrame, keys: Sequence[str], entity: str,
              p_name: str = "site_p", q_name: str = "site_q") -> DataFrame:
    """Every ordered pair of distinct entities within each group, diagonal included (n² rows per group)."""
    e = entities.select(*keys, entity).distinct()
    return all_pairs(e.select(*keys, F.col(entity).alias(p_name)), e.select(*keys, F.col(entity).alias(q_name)), keys, p_name)


def aligned_pair_shares(shares: DataFrame, item: str, entity: str, share: str, p_entity: str,
                        q_entity: str) -> DataFrame:
    """Two entities' shares item by item: 0.0 where an entity has no row, NULL where its share is NULL."""
    p = shares.where(F.col(entity) == F.lit(p_entity)).select(item, F.col(share).alias("_ps"),
                                                              F.lit(True).alias("_ph"))
    q = shares.where(F.col(entity) == F.lit(q_entity)).select(item, F.col(share).alias("_qs"),
                                                              F.lit(True).alias("_qh"))
    return (p.join(q, item, "full_outer")
            .select(item,
                    F.when(F.col("_ph").isNull(), F.lit(0.0)).otherwise(F.col("_ps")).alias("p_share"),
                    F.when(F.col("_qh").isNull(), F.lit(0.0)).otherwise(F.col("_qs")).alias("q_share")))


def replace_zeroes(df: DataFrame, value: str, by: Sequence[str], out: str = "filled",
                   group_min: str | None = None) -> DataFrame:
    """Replace each zero of ``value`` by the smallest non-zero value of its ``by`` group.

    NULL stays NULL, and a group with no non-zero value fills NULL.  When the
    group minimum is already known (``group_min`` column) no window is needed.
    """
    v = F.col(value)
    if group_min is None:
        from pyspark.sql import Window
        m = F.min(F.when(v != 0, v)).over(Window.partitionBy(*by))
    else:
        m = F.col(group_min)
    return df.withColumn(out, F.when(v.isNull(), F.lit(None).cast("double")).when(v != 0, v).otherwise(m))


def pair_item_ratios(shares: DataFrame, keys: Sequence[str], entity: str, item: str, share: str = "share",
                     p_name: str = "site_p", q_name: str = "site_q") -> DataFrame:
    """Dense per-pair view for the KL zero rule: one row per ordered pair and item either side has.

    ``ratio`` is p/q, 0 where q is 0 or missing, otherwise NULL where a share is NULL;
    ``filled`` replaces zeros by the pair's smallest non-zero ratio.  The
    output is as large as the dense grid, so it serves inspection and
    testing; divergences themselves use :func:`pair_divergence`.

    The dense rows are never shuffled: only the shares of each item and the
    smallest ratios of each group's pairs are, and every item's pairs are
    formed where these two meet.
    """
    keys = list(keys)
    names = shares.groupBy(*keys).agg(F.sort_array(F.collect_set(entity)).alias("_names"))
    numbers = names.select(*keys, F.posexplode("_names").alias("_i", entity))
    rows = shares.join(numbers, [*keys, entity]).select(*keys, item, "_i", F.col(share).cast("double").alias("_s"))
    held = rows.groupBy(*keys, item).agg(F.collect_list(F.struct("_i", "_s", F.lit(True).alias("_has"))).alias("_held"))
    paired = held.join(_smallest_ratios(rows, names, keys, item).join(names, keys), keys)

    absent = F.array_except(F.sequence(F.lit(0), F.size("_names") - 1), F.col("_held._i"))
    every = F.concat("_held", F.transform(absent, lambda i: F.struct(i.alias("_i"), F.lit(0.0).alias("_s"), F.lit(False).alias("_has"))))
    df = (paired.withColumn("_every", every)
          .withColumn("_p", F.explode(F.filter("_every", lambda x: F.floor(x["_i"] / FIRST_SIDES) == F.col("_block"))))
          .withColumn("_q", F.explode(F.when(F.col("_p._has"), F.col("_every")).otherwise(F.col("_held")))))
    place = (F.col("_p._i") - F.col("_block") * FIRST_SIDES) * F.size("_names") + F.col("_q._i")
    df = df.select(*keys, F.col("_names")[F.col("_p._i")].alias(p_name), F.col("_names")[F.col("_q._i")].alias(q_name), item,
                   safe_ratio("_p._s", "_q._s").alias("ratio"), F.col("_smallest")[place.cast("int")].alias("_min_ratio"))
    return replace_zeroes(df, "ratio", [*keys, p_name, q_name], group_min="_min_ratio").drop("_min_ratio")


def _smallest_ratios(rows: DataFrame, names: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Each pair's smallest non-zero ratio, NULL without one, as one array per group and block of ``FIRST_SIDES`` first sides."""
    pos = rows.where("_s > 0")
    p, q, extra = salt_hot_items(pos.select(*keys, item, F.col("_i").alias("_p"), F.col("_s").alias("_ps")),
                                 pos.select(*keys, item, F.col("_i").alias("_q"), F.col("_s").alias("_qs")), [*keys, item], "_p")
    found = p.join(q, [*keys, item, *extra]).groupBy(*keys, "_p", "_q").agg(F.min(F.col("_ps") / F.col("_qs")).alias("_r"))
    numbers = F.explode(F.sequence(F.lit(0), F.size("_names") - 1))
    grid = names.where(F.size("_names") > 0).withColumn("_p", numbers).select(*keys, "_p", numbers.alias("_q"), F.lit(None).cast("double").alias("_r"))
    pairs = found.unionByName(grid).groupBy(*keys, "_p", "_q").agg(F.min("_r").alias("_r"))
    in_order = F.sort_array(F.collect_list(F.struct("_p", "_q", "_r")))
    return pairs.groupBy(*keys, F.floor(F.col("_p") / FIRST_SIDES).alias("_block")).agg(in_order["_r"].alias("_smallest"))
