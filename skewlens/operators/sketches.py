"""Approximate aggregates: distinct counts, quantiles, heavy hitters, sampled divergences and MinHash.

All of them are mergeable partial aggregates, so they run map-side and a hot
key never lands whole on one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.functions.scalar import skew_bound, unit_hash
from skewlens.operators.divergence import all_pairs, salt_hot_items
from skewlens.session import checkpointed

HLL_LG_K = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct count of ``col`` per key from a HyperLogLog sketch (2^lg_k buckets, about 0.8% error at 14).

    Small sets stay in the sketch's exact list mode, so counts in the
    hundreds come out exact.
    """
    return (df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_s"))
            .select(*keys, F.hll_sketch_estimate("_s").cast("bigint").alias(out)))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles per key whose rank error is at most n / accuracy; each result is one of the values."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    return (df.groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def heavy_items(df: DataFrame, keys: Sequence[str], item: str, weight: str, fraction: float,
                out: str = "est_minutes") -> DataFrame:
    """Items holding at least ``fraction`` of their key's total weight.

    One pass: a partial + final aggregate per (key, item); the key totals are
    taken from that aggregate, not from a second scan.  The sums are exact,
    which is within any heavy-hitter tolerance.
    """
    per_item = df.groupBy(*keys, item).agg(F.sum(weight).alias(out))
    totals = per_item.groupBy(*keys).agg(F.sum(out).alias("_total"))
    return (per_item.join(totals, list(keys))
            .where(F.col(out) >= F.lit(fraction) * F.col("_total"))
            .select(*keys, item, F.col(out).cast("bigint").alias(out)))


def sampled_pair_skew(shares: DataFrame, keys: Sequence[str], entity: str, item: str, share: str = "share",
                      rate: float = 0.25, seed: int = 29, alpha: float = 0.99, heavy: float = 0.002,
                      p_name: str = "site_p", q_name: str = "site_q") -> DataFrame:
    """Skew of every ordered pair estimated from a coordinated sample of items.

    Skew is a q-weighted mean of g(r) = -ln(alpha r + 1 - alpha) over q's
    items, r = p/q, times q's mass Q; an item p lacks has g = -ln(1 - alpha).
    Every entity keeps the same items (those whose seeded hash falls below
    ``rate``), so the weighted mean is estimated on the sample with a ratio
    estimator, Q (A·g(0) + C) / A, where A is q's weighted sampled mass and C
    the correction summed over the sampled items both sides hold.  The few items
    whose share, averaged over the group's entities, reaches ``heavy`` are
    always kept (weight 1); the others are kept with probability ``rate`` and
    weighted 1 / rate, and so is their part of the join that dominates exact
    all-pairs work.  ``rate = 1`` gives the exact values; a second side with
    no sampled item gets Q·g(0).
    """
    keys = list(keys)
    bound = skew_bound(alpha)
    s = F.col(share)
    per_item = shares.groupBy(*keys, item).agg(F.sum(s).alias("_item"))
    hot = (per_item.join(per_item.groupBy(*keys).agg(F.sum("_item").alias("_all")), keys)
           .where(F.col("_item") >= F.lit(heavy) * F.col("_all")).select(*keys, item, F.lit(True).alias("_hot")))
    marked = checkpointed(shares.join(hot, [*keys, item], "left")
                          .withColumn("_w", F.when(F.col("_hot").isNotNull(), F.lit(1.0))
                                      .when(unit_hash(F.lit(seed), F.col(item)) < F.lit(rate), F.lit(1.0 / rate))))
    stats = marked.groupBy(*keys, entity).agg(
        F.coalesce(F.sum(F.when(s > 0, s)), F.lit(0.0)).alias("mass"),
        F.coalesce(F.sum(F.when(s > 0, s * F.col("_w"))), F.lit(0.0)).alias("sampled_mass"),
        F.bool_or(s.isNull()).alias("has_null"))
    sample = marked.where((s > 0) & F.col("_w").isNotNull())
    p = sample.select(*keys, item, F.col(entity).alias(p_name), F.col(share).alias("_p"))
    q = sample.select(*keys, item, F.col(entity).alias(q_name), F.col(share).alias("_q"), "_w")
    pc, qc = F.col("_p"), F.col("_q")
    g = -F.log(F.lit(alpha) * pc / qc + F.lit(1.0 - alpha))
    p, q, extra = salt_hot_items(p, q, [*keys, item], p_name)
    common = (p.join(q, [*keys, item, *extra]).groupBy(*keys, p_name, q_name)
              .agg(F.sum(F.col("_w") * qc * (g - F.lit(bound))).alias("_c")))
    ps = stats.select(*keys, F.col(entity).alias(p_name), F.col("has_null").alias("_np"))
    qs = stats.select(*keys, F.col(entity).alias(q_name), F.col("mass").alias("_mq"),
                      F.col("sampled_mass").alias("_aq"), F.col("has_null").alias("_nq"))
    grid = all_pairs(ps, qs, keys, p_name).join(common, [*keys, p_name, q_name], "left")
    correction = F.when(F.col("_aq") > 0, F.col("_mq") * F.coalesce(F.col("_c"), F.lit(0.0)) / F.col("_aq")) \
        .otherwise(F.lit(0.0))
    est = F.col("_mq") * F.lit(bound) + correction
    return grid.select(*keys, p_name, q_name,
                       F.when(F.col("_np") | F.col("_nq"), F.lit(None).cast("double")).otherwise(est)
                       .alias("skew"))


def minhash_candidates(df: DataFrame, keys: Sequence[str], entity: str, item: str, bands: int = 16,
                       rows_per_band: int = 2, seed: int = 41, p_name: str = "site_p",
                       q_name: str = "site_q") -> DataFrame:
    """Pairs of entities whose item sets agree on at least one MinHash band, within each group.

    Signatures are ``bands × rows_per_band`` minimums of seeded item hashes,
    computed as one partial aggregate per entity.  Two sets with Jaccard
    similarity J share a band with probability 1 - (1 - J^r)^b.  Returns each
    unordered candidate pair once (p < q) with the fraction of equal
    signature values, an estimate of J.
    """
    keys = list(keys)
    n = bands * rows_per_band
    sig = (df.where(F.col(entity).isNotNull() & F.col(item).isNotNull())
           .groupBy(*keys, entity)
           .agg(F.array(*[F.min(F.xxhash64(F.lit(seed), F.lit(i), F.col(item))) for i in range(n)]).alias("_sig")))
    sig = checkpointed(sig)
    banded = sig.select(*keys, F.col(entity).alias(p_name), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("_sig", b * rows_per_band + 1, rows_per_band)))).alias("_band", "_bucket"))
    bucket = [*keys, "_band", "_bucket"]
    a, b, extra = salt_hot_items(banded, banded.withColumnRenamed(p_name, q_name), bucket, p_name)
    pairs = (a.join(b, [*bucket, *extra]).where(F.col(p_name) < F.col(q_name))
             .groupBy(*keys, p_name, q_name).agg(F.count(F.lit(1)).alias("bands_matched"))
             .join(sig.select(*keys, F.col(entity).alias(p_name), F.col("_sig").alias("_sp")), [*keys, p_name])
             .join(sig.select(*keys, F.col(entity).alias(q_name), F.col("_sig").alias("_sq")), [*keys, q_name]))
    same = F.aggregate(F.zip_with("_sp", "_sq", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0),
                       lambda acc, v: acc + v)
    return pairs.select(*keys, p_name, q_name, "bands_matched",
                        (same / F.lit(float(n))).alias("est_jaccard"))


def candidate_probability(jaccard: float, bands: int = 16, rows_per_band: int = 2) -> float:
    """Probability that two sets with the given Jaccard similarity become candidates."""
    return 1.0 - math.pow(1.0 - math.pow(jaccard, rows_per_band), bands)
