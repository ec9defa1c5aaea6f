"""Playtime share extraction.

A site's *share* of a title is the title's minutes divided by the site's
minutes over the titles its region ranks within a limit that day.  The region
itself becomes one more site, ``'benchmark'``, whose shares come from the
region table alone.

Plan shape: the kept titles are a filter on the region table; the site rows
are restricted to them with a left-semi join on (country, day, title), which
never multiplies site rows however often a region row repeats.  Totals are a
partial + final hash aggregate joined back on (site, country, day); the totals
table has one row per site and snapshot, so adaptive execution broadcasts it
when it is small and splits skewed keys (the hub site) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.functions.scalar import share_ratio, sum_or_null

SITE = "steering_site_name"
TITLE = "title_id"
MINUTES = "playtime_minutes_steered"
RANK = "rank_by_playtime_minutes_steered"
COUNTRY = "country_iso_code"
DAY = "country_dateint"
REGION = "region_code"
SHARE = "playtime_minutes_share"
SNAPSHOT = (COUNTRY, DAY)
BENCHMARK = "benchmark"
DEFAULT_RANK_LIMIT = 10000

SHARE_COLUMNS = (SITE, TITLE, SHARE, RANK, COUNTRY, DAY)


def snapshot(df: DataFrame, country: str, dateint: int, country_col: str = COUNTRY, date_col: str = DAY) -> DataFrame:
    """Rows of one country and day; codes are compared exactly as stored."""
    return df.where((F.col(country_col) == F.lit(country)) & (F.col(date_col) == F.lit(dateint)))


def top_ranked_titles(region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """Distinct region rows ranked within ``rank_limit`` (a rank at the limit is kept)."""
    return (region.where(F.col(RANK) <= F.lit(rank_limit))
            .select(REGION, DAY, TITLE, MINUTES, RANK)
            .distinct())


def site_rows_on_kept_titles(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """Site rows with a non-NULL site whose title the region ranks within the limit that day.

    One output row per matching input row; the rank carried is the site's own.
    """
    kept = region.where(F.col(RANK) <= F.lit(rank_limit)).select(
        F.col(REGION).alias("_k_country"), F.col(DAY).alias("_k_day"), F.col(TITLE).alias("_k_title"))
    rows = site.where(F.col(SITE).isNotNull()).select(SITE, TITLE, MINUTES, RANK, COUNTRY, DAY)
    cond = ((rows[COUNTRY] == kept["_k_country"]) & (rows[DAY] == kept["_k_day"])
            & (rows[TITLE] == kept["_k_title"]))
    return rows.join(kept, cond, "left_semi")


def site_kept_totals(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """Minutes and row count of each site per snapshot over the kept titles only."""
    return totals_of(site_rows_on_kept_titles(site, region, rank_limit))


def totals_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy(SITE, COUNTRY, DAY).agg(
        F.sum(MINUTES).cast("bigint").alias("total_minutes"),
        F.count(F.lit(1)).alias("n_rows"))


def _site_share_rows(site: DataFrame, region: DataFrame, rank_limit: int) -> DataFrame:
    return shares_of(site_rows_on_kept_titles(site, region, rank_limit))


def shares_of(rows: DataFrame) -> DataFrame:
    """Each row's share of its site's minutes in ``rows``, one output row per input row."""
    totals = totals_of(rows).select(SITE, COUNTRY, DAY, "total_minutes")
    return (rows.join(totals, [SITE, COUNTRY, DAY])
            .select(SITE, TITLE, share_ratio(MINUTES, "total_minutes").alias(SHARE), RANK, COUNTRY, DAY))


def _benchmark_share_rows(region: DataFrame, rank_limit: int, label: str) -> DataFrame:
    kept = region.where(F.col(RANK) <= F.lit(rank_limit)).select(REGION, DAY, TITLE, MINUTES, RANK)
    totals = kept.groupBy(REGION, DAY).agg(F.sum(MINUTES).alias("_total"))
    return (kept.join(totals, [REGION, DAY])
            .select(F.lit(label).alias(SITE), TITLE, share_ratio(MINUTES, "_total").alias(SHARE), RANK,
                    F.col(REGION).alias(COUNTRY), DAY))


def site_playtime_shares(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """Distinct (site, title, share, site rank, country, day) rows of the real sites.

    Totals count repeated and restated rows, so a site with repeats has
    distinct shares summing below 1 and a restated title appears twice.
    """
    return _site_share_rows(site, region, rank_limit).distinct()


def benchmark_playtime_shares(region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT,
                              label: str = BENCHMARK) -> DataFrame:
    """The region as one more site, with shares of its own total (never a sum over sites)."""
    return _benchmark_share_rows(region, rank_limit, label).distinct()


def share_table(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT,
                label: str = BENCHMARK) -> DataFrame:
    """The full share extraction: site and benchmark shares of every snapshot, identical rows once.

    One ``distinct`` over the union replaces a deduplication per branch.
    """
    return (_site_share_rows(site, region, rank_limit)
            .unionByName(_benchmark_share_rows(region, rank_limit, label))
            .distinct())


def title_shares(shares: DataFrame) -> DataFrame:
    """Per (country, day, site, title): the sum of its distinct share rows, NULL if any is NULL.

    Identical rows are collapsed inside the aggregate (a set of (share, rank)
    per title, normally one element), so share rows that still carry repeats
    need no separate ``distinct`` shuffle.
    """
    agg = shares.groupBy(COUNTRY, DAY, SITE, TITLE).agg(
        F.collect_set(F.struct(F.col(SHARE).alias("s"), F.col(RANK).alias("r"))).alias("_rows"))
    total = F.aggregate("_rows", F.lit(0.0), lambda acc, x: acc + x["s"])
    return agg.select(COUNTRY, DAY, SITE, TITLE, total.alias("share"))


def snapshot_title_shares(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT,
                          label: str = BENCHMARK) -> DataFrame:
    """Per-title summed shares of every site and the benchmark, straight from the share rows."""
    return title_shares(_site_share_rows(site, region, rank_limit)
                        .unionByName(_benchmark_share_rows(region, rank_limit, label)))


def pooled_title_shares(rows: DataFrame, members: DataFrame, member: str, pool: str) -> DataFrame:
    """Per (country, day, pool, title): the pool's share of its members' pooled minutes.

    ``rows`` are site rows on kept titles; ``members`` maps ``member`` (a
    site) to ``pool`` (e.g. its network provider).  Members without a pool are
    left out.  Minutes are summed per pool and title before the share is
    taken, so a pool with one member gets exactly that member's shares.
    """
    mapped = rows.join(members.where(F.col(pool).isNotNull()).select(member, pool), member)
    per_title = mapped.groupBy(COUNTRY, DAY, pool, TITLE).agg(F.sum(MINUTES).alias("_m"))
    totals = per_title.groupBy(COUNTRY, DAY, pool).agg(F.sum("_m").alias("_t"))
    return (per_title.join(totals, [COUNTRY, DAY, pool])
            .select(COUNTRY, DAY, pool, TITLE, share_ratio("_m", "_t").alias("share")))


def site_share_vector(shares: DataFrame, site_name: str) -> DataFrame:
    """One site's share distribution over titles in every snapshot; absent titles mean 0."""
    return (title_shares(shares.where(F.col(SITE) == F.lit(site_name)))
            .select(COUNTRY, DAY, TITLE, "share"))


def share_mass_check(shares: DataFrame) -> DataFrame:
    """Mass held by each site's distinct share rows per snapshot; below 1 exposes repeated deliveries."""
    return shares.groupBy(SITE, COUNTRY, DAY).agg(
        sum_or_null(SHARE).alias("mass"),
        F.count_distinct(TITLE).alias("n_titles"),
        F.count(F.lit(1)).alias("n_share_rows"))


def distinct_sites(shares: DataFrame) -> DataFrame:
    """Exact number of distinct sites per snapshot, the benchmark included."""
    return (shares.where(F.col(SITE).isNotNull())
            .groupBy(COUNTRY, DAY).agg(F.count_distinct(SITE).alias("n_sites")))


def order_shares(shares: DataFrame) -> DataFrame:
    """Presentation order: site, then title, both descending.  Not used inside jobs."""
    return shares.orderBy(F.col(SITE).desc(), F.col(TITLE).desc())


def title_coverage_by_site(site: DataFrame, region: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """How many of the snapshot's kept titles each site reports."""
    kept = (region.where(F.col(RANK) <= F.lit(rank_limit))
            .groupBy(F.col(REGION).alias(COUNTRY), DAY)
            .agg(F.count_distinct(TITLE).alias("n_kept")))
    per_site = (site_rows_on_kept_titles(site, region, rank_limit)
                .groupBy(SITE, COUNTRY, DAY).agg(F.count_distinct(TITLE).alias("n_site")))
    return (per_site.join(kept, [COUNTRY, DAY])
            .select(SITE, COUNTRY, DAY, "n_kept", "n_site",
                    (F.col("n_site") / F.col("n_kept")).alias("coverage")))
