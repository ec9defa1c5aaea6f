"""Titles that a site should take on, judged by the sites whose viewing is most like its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlens.operators import divergence as dv
from skewlens.operators import ranking as rk
from skewlens.operators import shares as sh
from skewlens.plans.similarity import snapshot_title_shares
from skewlens.session import folder_tag, output_path
from skewlens.sources.sinks import replace_table

KEYS = list(sh.SNAPSHOT)


def suggested_titles(shares: DataFrame, neighbours: int = 5, titles: int = 20, alpha: float = 0.99) -> DataFrame:
    """The ``titles`` that each site lacks and its nearest ``neighbours`` watch most, by their mean share.

    ``shares`` are summed per title, as :func:`sh.title_shares` gives them.
    The region itself and sites with a NULL share take no part.  A site
    alone in its snapshot has no neighbours and gets no titles.
    """
    unknown = shares.where("share IS NULL").select(*KEYS, sh.SITE).distinct()
    sites = shares.where(F.col(sh.SITE) != sh.BENCHMARK).join(unknown, [*KEYS, sh.SITE], "left_anti")
    watched = sites.where("share > 0")
    near = rk.nearest(dv.pair_divergence(sites, KEYS, sh.SITE, sh.TITLE, "share", alpha, ("skew",)), KEYS, neighbours)
    near = near.select(*KEYS, "site_p", F.col("site_q").alias(sh.SITE), F.count("*").over(Window.partitionBy(*KEYS, "site_p")).alias("of"))
    theirs = (near.join(watched, [*KEYS, sh.SITE]).groupBy(*KEYS, F.col("site_p").alias(sh.SITE), sh.TITLE)
              .agg((F.sum("share") / F.max("of")).alias("score"), F.count("*").cast("int").alias("n_neighbours")))
    lacking = theirs.join(watched, [*KEYS, sh.SITE, sh.TITLE], "left_anti")
    best = rk.rank_position(lacking, KEYS, sh.SITE, sh.TITLE, "score").where(F.col("position") < titles)
    return best.withColumn("position", F.col("position") + 1)


def with_next_share(suggested: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds the title's share at the site on the next day that the site has: 0 if it lacks the title then, NULL without such a day."""
    next_day = F.lead(sh.DAY).over(Window.partitionBy(sh.COUNTRY, sh.SITE).orderBy(sh.DAY))
    days = shares.select(*KEYS, sh.SITE).distinct().withColumn("next_day", next_day)
    later = shares.select(sh.COUNTRY, F.col(sh.DAY).alias("next_day"), sh.SITE, sh.TITLE, F.struct("share").alias("later"))
    found = suggested.join(days, [*KEYS, sh.SITE]).join(later, [sh.COUNTRY, "next_day", sh.SITE, sh.TITLE], "left")
    share = F.when(F.col("later").isNotNull(), F.col("later.share")).when(F.col("next_day").isNotNull(), 0.0)
    return found.withColumn("next_share", share)


def similar_site_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 titles each site should take on next, by what its five most similar sites watch, beside what it watched afterwards.

    The lists are written by country and day.
    """
    shares = snapshot_title_shares(spark, base_dir)
    found = with_next_share(suggested_titles(shares), shares)
    found = found.select(*KEYS, sh.SITE, sh.TITLE, "position", "score", "n_neighbours", "next_share")
    return replace_table(found, output_path(spark, "similar_site_titles", folder_tag(base_dir)), KEYS)
