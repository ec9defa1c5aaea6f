"""Approximate queries over the site deliveries, for monitoring at a fraction of the exact cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.operators import shares as sh
from skewlens.operators import sketches as sk
from skewlens.plans import similarity as sim
from skewlens.sources.tables import SITE_PLAYTIME, read_table

SITE_DAY = ["steering_site_name", "country_iso_code", "country_dateint"]


def _site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SITE_PLAYTIME).where(F.col("steering_site_name").isNotNull())


def approx_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct titles each site serves per country and day."""
    return sk.approx_distinct(_site_rows(spark, base_dir), SITE_DAY, "title_id", "n_titles")


def approx_title_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sites serving each title per country over the whole span (minutes > 0)."""
    rows = _site_rows(spark, base_dir).where(F.col("playtime_minutes_steered") > 0)
    return sk.approx_distinct(rows, ["country_iso_code", "title_id"], "steering_site_name", "n_sites")


def approx_site_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-title minutes at each site and snapshot."""
    rows = _site_rows(spark, base_dir).where(F.col("playtime_minutes_steered").isNotNull())
    return sk.approx_quantiles(rows, SITE_DAY, "playtime_minutes_steered", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_titles(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    """Titles with at least 1% of a country's site minutes over the whole span."""
    return sk.heavy_items(_site_rows(spark, base_dir), ["country_iso_code"], "title_id",
                          "playtime_minutes_steered", fraction)


def approx_pairwise_skew(spark: SparkSession, base_dir: str, rate: float = 0.25) -> DataFrame:
    """Skew for every ordered site pair of every snapshot, estimated from a coordinated title sample."""
    return sk.sampled_pair_skew(sim.snapshot_title_shares(spark, base_dir), sim.KEYS, sh.SITE, sh.TITLE,
                                "share", rate=rate)


def sampled_skew_error(spark: SparkSession, base_dir: str, rate: float = 0.25) -> DataFrame:
    """Per snapshot, how far the sampled pair skew lies from the exact one, to choose a sample rate.

    Both estimates read the same materialised title shares.  ``n_pairs``
    counts the ordered pairs either side reports, ``n_compared`` those with a
    value on both sides; the errors are absolute differences over the latter.
    """
    shares = sim.snapshot_title_shares(spark, base_dir)
    pair = [*sim.KEYS, "site_p", "site_q"]
    exact = sim.divergence_pairs(shares, measures=("skew",)).select(*pair, F.col("skew").alias("_exact"))
    approx = sk.sampled_pair_skew(shares, sim.KEYS, sh.SITE, sh.TITLE, "share", rate=rate).select(
        *pair, F.col("skew").alias("_approx"))
    err = F.abs(F.col("_approx") - F.col("_exact"))
    return (exact.join(approx, pair, "full_outer").groupBy(*sim.KEYS)
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.count(err).alias("n_compared"),
                 F.avg(err).alias("mean_abs_error"), F.max(err).alias("max_abs_error")))


def approx_similar_site_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site pairs with similar title sets per snapshot, found by MinHash banding."""
    return sk.minhash_candidates(_site_rows(spark, base_dir), sim.KEYS, sh.SITE, sh.TITLE)
