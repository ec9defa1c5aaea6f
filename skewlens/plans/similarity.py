"""Site-similarity queries: shares, pairwise divergences, rankings and layouts.

Each public function takes a SparkSession and the folder holding the input
tables and returns a lazy DataFrame.  Snapshots are (country_iso_code,
country_dateint); every query covers all snapshots in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlens.functions.scalar import mix
from skewlens.operators import divergence as dv
from skewlens.operators import ranking as rk
from skewlens.operators import shares as sh
from skewlens.session import checkpointed, folder_tag, output_path
from skewlens.sources.sinks import replace_table
from skewlens.sources.tables import (REGION_PLAYTIME, SITE_PLAYTIME, STEERING_SITES, read_table)

KEYS = list(sh.SNAPSHOT)
ALPHA = 0.99
RANK_LIMIT = sh.DEFAULT_RANK_LIMIT
HUB_SITE = "hubcore.ix001.transit"


def _site(spark, base_dir):
    return read_table(spark, base_dir, SITE_PLAYTIME)


def _region(spark, base_dir):
    return read_table(spark, base_dir, REGION_PLAYTIME)


def share_table_of(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    return sh.share_table(_site(spark, base_dir), _region(spark, base_dir), rank_limit)


def snapshot_title_shares(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT, country: str | None = None,
                          dateint: int | None = None) -> DataFrame:
    """(country, day, site, title, share) with distinct share rows summed per title, of one country or day if given.

    Materialised once in the checkpoint folder: the divergence plans read it
    on several branches (per-site totals, both sides of the title join, the
    site index), and a checkpoint guarantees the inputs are scanned once.
    """
    site, region = _site(spark, base_dir), _region(spark, base_dir)
    if country is not None:
        site, region = site.where(F.col(sh.COUNTRY) == country), region.where(F.col(sh.REGION) == country)
    if dateint is not None:
        site, region = site.where(F.col(sh.DAY) == dateint), region.where(F.col(sh.DAY) == dateint)
    return checkpointed(sh.snapshot_title_shares(site, region, rank_limit))


def divergence_pairs(title_shares: DataFrame, measures=("skew", "kl"), anchors: DataFrame | None = None,
                     alpha: float = ALPHA) -> DataFrame:
    return dv.pair_divergence(title_shares, KEYS, sh.SITE, sh.TITLE, "share", alpha=alpha,
                              measures=measures, anchors=anchors)


def snapshot_sites(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """The sites of each snapshot's share table, the benchmark included, without computing any share."""
    sites = sh.site_rows_on_kept_titles(_site(spark, base_dir), _region(spark, base_dir), rank_limit).select(*KEYS, sh.SITE)
    regions = _region(spark, base_dir).where(F.col(sh.RANK) <= rank_limit).select(F.col(sh.REGION).alias(sh.COUNTRY), sh.DAY, F.lit(sh.BENCHMARK).alias(sh.SITE))
    return sites.unionByName(regions).distinct()


def snapshot_site_index(share_rows: DataFrame) -> DataFrame:
    return rk.index_entities(share_rows, KEYS, sh.SITE)


# --- extraction -----------------------------------------------------------------------------------

def country_day_snapshot(spark: SparkSession, base_dir: str, country: str = "MX",
                         dateint: int = 20260914) -> DataFrame:
    """Site playtime rows of one viewer country and day, codes compared as stored."""
    return sh.snapshot(_site(spark, base_dir), country, dateint)


def top_ranked_titles(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Titles each region ranks within the limit on each day."""
    return sh.top_ranked_titles(_region(spark, base_dir), rank_limit)


def site_rows_on_kept_titles(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Site rows restricted to the titles their region ranks within the limit that day."""
    return sh.site_rows_on_kept_titles(_site(spark, base_dir), _region(spark, base_dir), rank_limit)


def site_kept_totals(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Minutes and rows of each site per snapshot over the kept titles."""
    return sh.site_kept_totals(_site(spark, base_dir), _region(spark, base_dir), rank_limit)


def site_playtime_shares(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Each kept title's share of a site's minutes per snapshot."""
    return sh.site_playtime_shares(_site(spark, base_dir), _region(spark, base_dir), rank_limit)


def benchmark_playtime_shares(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Each kept title's share of its region's minutes, the region labelled 'benchmark'."""
    return sh.benchmark_playtime_shares(_region(spark, base_dir), rank_limit)


def share_table(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Site and benchmark shares of every snapshot in one table, written by country and day and read back."""
    return replace_table(share_table_of(spark, base_dir, rank_limit), output_path(spark, "share_table", folder_tag(base_dir, rank_limit)), KEYS)


def all_snapshot_shares(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Per (country, day, site, title): the summed share used by the divergence work."""
    return sh.snapshot_title_shares(_site(spark, base_dir), _region(spark, base_dir), rank_limit).select(*KEYS, sh.SITE, sh.TITLE, "share")


def site_share_vector(spark: SparkSession, base_dir: str, site: str = HUB_SITE) -> DataFrame:
    """One site's share distribution over titles for every snapshot."""
    return sh.site_share_vector(share_table_of(spark, base_dir), site)


def share_mass_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share mass of each site's distinct share rows per snapshot."""
    return sh.share_mass_check(share_table_of(spark, base_dir))


def distinct_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct sites per snapshot, the benchmark included."""
    return sh.distinct_sites(share_table_of(spark, base_dir))


def title_coverage_by_site(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """How many of the region's kept titles each site reports per snapshot."""
    return sh.title_coverage_by_site(_site(spark, base_dir), _region(spark, base_dir), rank_limit)


# --- pairs ----------------------------------------------------------------------------------------

def site_pair_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of sites of each snapshot's share table, diagonal included."""
    return dv.pair_grid(snapshot_sites(spark, base_dir), KEYS, sh.SITE)


def aligned_pair_shares(spark: SparkSession, base_dir: str, country: str = "MX", dateint: int = 20260914,
                        site_p: str = sh.BENCHMARK, site_q: str = HUB_SITE) -> DataFrame:
    """Two sites' summed shares side by side, title by title, for one snapshot."""
    shares = snapshot_title_shares(spark, base_dir, country=country, dateint=dateint)
    return dv.aligned_pair_shares(shares, sh.TITLE, sh.SITE, "share", site_p, site_q)


def min_nonzero_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair and title: p/q ratio (0 where q is 0) and its zero-filled value."""
    return dv.pair_item_ratios(snapshot_title_shares(spark, base_dir), KEYS, sh.SITE, sh.TITLE, "share")


def pairwise_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew divergence for every ordered site pair of every snapshot."""
    return divergence_pairs(snapshot_title_shares(spark, base_dir), measures=("skew",))


def pairwise_kl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor-rule KL divergence for every ordered site pair of every snapshot."""
    return divergence_pairs(snapshot_title_shares(spark, base_dir), measures=("kl",))


def pairwise_kl_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Textbook KL divergence, +Infinity where p covers a title q lacks."""
    pairs = divergence_pairs(snapshot_title_shares(spark, base_dir), measures=("kl_strict",))
    return pairs.withColumnRenamed("kl_strict", "kl")


def pairwise_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair table: floor-rule KL and skew for all n² ordered pairs of each snapshot, written by country and day and read back."""
    pairs = divergence_pairs(snapshot_title_shares(spark, base_dir), measures=("kl", "skew"))
    return replace_table(pairs, output_path(spark, "pairwise_divergence", folder_tag(base_dir)), KEYS)


def site_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site ids per snapshot, 1 for the greatest name in code-point order."""
    return snapshot_site_index(snapshot_sites(spark, base_dir))


def skew_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew as one row per first site with values in second-site index order."""
    shares = snapshot_title_shares(spark, base_dir)
    pairs = divergence_pairs(shares, measures=("skew",))
    return rk.divergence_matrix(pairs, snapshot_site_index(shares), KEYS, sh.SITE, "skew")


def kl_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor-rule KL as one row per first site with values in second-site index order."""
    shares = snapshot_title_shares(spark, base_dir)
    pairs = divergence_pairs(shares, measures=("kl",))
    return rk.divergence_matrix(pairs, snapshot_site_index(shares), KEYS, sh.SITE, "kl")


def pair_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites missing from either side of an upper-triangle pair table (p index < q index)."""
    shares = snapshot_title_shares(spark, base_dir)
    index = snapshot_site_index(shares)
    pairs = divergence_pairs(shares, measures=("kl", "skew"))
    points = rk.pair_points(pairs, index, KEYS, sh.SITE, "skew")
    triangle = points.where(F.col("p_index") < F.col("q_index"))
    return rk.pair_coverage(triangle, index, KEYS, sh.SITE)


def pair_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ordered pair as (p index, q index, skew), the input of pair clustering."""
    shares = snapshot_title_shares(spark, base_dir)
    pairs = divergence_pairs(shares, measures=("skew",))
    return rk.pair_points(pairs, snapshot_site_index(shares), KEYS, sh.SITE, "skew")


# --- ranking --------------------------------------------------------------------------------------

def benchmark_anchors(title_shares: DataFrame) -> DataFrame:
    return (title_shares.where(F.col(sh.SITE) == F.lit(sh.BENCHMARK))
            .select(*KEYS, F.col(sh.SITE).alias("site_p")).distinct())


def skew_against_benchmark(title_shares: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Skew of every site against its snapshot's benchmark; only the benchmark rows form the p side."""
    return divergence_pairs(title_shares, measures=("skew",), anchors=benchmark_anchors(title_shares), alpha=alpha)


def rank_against_benchmark(spark: SparkSession, base_dir: str, country: str | None = None, dateint: int | None = None) -> DataFrame:
    """Which sites' viewing differs most from their region's, least similar first, per snapshot.

    Only the given country and day are read, if any are given.
    """
    pairs = skew_against_benchmark(snapshot_title_shares(spark, base_dir, country=country, dateint=dateint))
    return rk.rank_position(pairs, KEYS).select(*KEYS, "site_q", "skew", "position")


def skew_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title's part in each site's skew against its region; the parts of a site add up to its skew.

    A part is positive where the site watches the title more than its region
    does.  Titles are placed from the largest part on; a site with a NULL
    share is left out.
    """
    shares = snapshot_title_shares(spark, base_dir)
    region = shares.where(F.col(sh.SITE) == sh.BENCHMARK).select(*KEYS, sh.TITLE, F.col("share").alias("region_share"))
    sites = shares.where(F.col(sh.SITE) != sh.BENCHMARK)
    unknown = sites.where(F.col("share").isNull()).select(*KEYS, sh.SITE).distinct()
    both = (sites.where("share > 0").join(unknown, [*KEYS, sh.SITE], "left_anti").join(region, [*KEYS, sh.TITLE], "left")
            .withColumn("region_share", F.coalesce("region_share", F.lit(0.0))))
    part = F.col("share") * F.log(F.col("share") / mix("region_share", "share", ALPHA))
    parts = both.select(*KEYS, sh.SITE, sh.TITLE, F.col("share").alias("site_share"), "region_share", part.alias("contribution"))
    return rk.rank_position(parts, KEYS, sh.SITE, sh.TITLE, "contribution")


def all_snapshot_skew_vs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew of every site against its benchmark for every snapshot, without the full grid."""
    pairs = skew_against_benchmark(snapshot_title_shares(spark, base_dir))
    return pairs.select(*KEYS, F.col("site_q").alias(sh.SITE), "skew")


def top_divergent_sites(spark: SparkSession, base_dir: str, k: int = 9) -> DataFrame:
    """The k sites least similar to the region benchmark in each snapshot."""
    return rk.top_divergent(rank_against_benchmark(spark, base_dir), k)


def busiest_site_of(totals: DataFrame) -> DataFrame:
    """Per snapshot, the site with the largest kept-title total; ties to the smaller name."""
    best = (totals.where(F.col("total_minutes").isNotNull() & (F.col(sh.SITE) != F.lit(sh.BENCHMARK)))
            .groupBy(*KEYS)
            .agg(F.min(F.struct((-F.col("total_minutes")).alias("neg"), F.col(sh.SITE).alias("name")))
                 .alias("_best")))
    return best.select(*KEYS, F.col("_best.name").alias(sh.SITE), (-F.col("_best.neg")).alias("total_minutes"))


def busiest_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site with the most minutes on kept titles in each snapshot."""
    return busiest_site_of(sh.site_kept_totals(_site(spark, base_dir), _region(spark, base_dir)))


def rank_against_busiest_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites ranked by skew against each snapshot's busiest site, least similar first."""
    anchors = busiest_site(spark, base_dir).select(*KEYS, F.col(sh.SITE).alias("site_p"))
    pairs = divergence_pairs(snapshot_title_shares(spark, base_dir), measures=("skew",), anchors=anchors)
    return (rk.rank_position(pairs, KEYS)
            .select(*KEYS, F.col("site_p").alias("anchor"), "site_q", "skew", "position"))


def rank_against_site(spark: SparkSession, base_dir: str, anchor: str = HUB_SITE) -> DataFrame:
    """Sites ranked by skew against one chosen site in every snapshot where it appears."""
    shares = snapshot_title_shares(spark, base_dir)
    anchors = (shares.where(F.col(sh.SITE) == F.lit(anchor))
               .select(*KEYS, F.col(sh.SITE).alias("site_p")).distinct())
    pairs = divergence_pairs(shares, measures=("skew",), anchors=anchors)
    return rk.rank_position(pairs, KEYS).select(*KEYS, "site_q", "skew", "position")


def anchor_rank_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every site as anchor, each site's 0-based position by skew, largest first."""
    return rk.rank_position(pairwise_skew(spark, base_dir), KEYS)


def nearest_sites(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every site, the k other sites with the lowest skew."""
    return rk.nearest(pairwise_skew(spark, base_dir), KEYS, k)


def daily_skew_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's skew against its benchmark day by day, with the change from its previous day."""
    ranked = all_snapshot_skew_vs_benchmark(spark, base_dir).where(F.col(sh.SITE) != F.lit(sh.BENCHMARK))
    w = Window.partitionBy(sh.COUNTRY, sh.SITE).orderBy(sh.DAY)
    return ranked.select(
        sh.COUNTRY, sh.SITE, sh.DAY, "skew",
        F.lag(sh.DAY).over(w).alias("prev_dateint"),
        (F.col("skew") - F.lag("skew").over(w)).alias("change"))


def provider_skew_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider and snapshot: how far its sites' viewing sits from the region benchmark."""
    skews = all_snapshot_skew_vs_benchmark(spark, base_dir).where(F.col(sh.SITE) != F.lit(sh.BENCHMARK))
    sites = read_table(spark, base_dir, STEERING_SITES).select(sh.SITE, "provider_name")
    return (skews.join(sites, sh.SITE, "left")
            .groupBy("provider_name", *KEYS)
            .agg(F.count(F.lit(1)).alias("n_sites"),
                 F.avg("skew").alias("mean_skew"),
                 F.max("skew").alias("max_skew")))


def provider_pair_skew(spark: SparkSession, base_dir: str, rank_limit: int = RANK_LIMIT) -> DataFrame:
    """Skew between every ordered pair of network providers per snapshot, on their sites' pooled minutes.

    Each provider's sites are pooled over the region's kept titles; sites
    with no directory row have no provider and are left out (they are listed
    by ``sites_missing_metadata``).
    """
    rows = sh.site_rows_on_kept_titles(_site(spark, base_dir), _region(spark, base_dir), rank_limit)
    sites = read_table(spark, base_dir, STEERING_SITES).select(sh.SITE, "provider_name")
    shares = checkpointed(sh.pooled_title_shares(rows, sites, sh.SITE, "provider_name"))
    return dv.pair_divergence(shares, KEYS, "provider_name", sh.TITLE, "share", ALPHA, measures=("skew",),
                              p_name="provider_p", q_name="provider_q")


# --- movement over time and across regions --------------------------------------------------------

def _previous_day_pairs(entities: DataFrame, keys, day: str = sh.DAY) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(day)
    return (entities.select(*keys, day).distinct()
            .select(*keys, F.lag(day).over(w).alias("entity_p"), F.col(day).alias("entity_q"))
            .where(F.col("entity_p").isNotNull()))


def benchmark_day_over_day_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each region's title shares moved from its previous day."""
    shares = checkpointed(sh.title_shares(sh.benchmark_playtime_shares(_region(spark, base_dir))))
    pairs = _previous_day_pairs(shares, [sh.COUNTRY])
    out = dv.listed_pair_divergence(shares, pairs, [sh.COUNTRY], sh.DAY, sh.TITLE, "share", ALPHA)
    return out.select(sh.COUNTRY, F.col("entity_q").alias(sh.DAY), F.col("entity_p").alias("prev_dateint"), "skew")


def site_day_over_day_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each site's title shares moved from its previous day in the same country."""
    shares = snapshot_title_shares(spark, base_dir).where(F.col(sh.SITE) != F.lit(sh.BENCHMARK))
    keys = [sh.COUNTRY, sh.SITE]
    pairs = _previous_day_pairs(shares, keys)
    out = dv.listed_pair_divergence(shares, pairs, keys, sh.DAY, sh.TITLE, "share", ALPHA)
    return out.select(sh.COUNTRY, sh.SITE, F.col("entity_q").alias(sh.DAY),
                      F.col("entity_p").alias("prev_dateint"), "skew")


def region_pair_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew between every ordered pair of regions' title shares on each day."""
    shares = checkpointed(sh.title_shares(sh.benchmark_playtime_shares(_region(spark, base_dir))))
    return dv.pair_divergence(shares, [sh.DAY], sh.COUNTRY, sh.TITLE, "share", ALPHA, measures=("skew",),
                              p_name="region_p", q_name="region_q")
