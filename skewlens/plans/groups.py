"""Groups of sites that watch alike, and whether a group's titles describe its sites better than their region's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.functions.scalar import mix
from skewlens.operators import medoids as md
from skewlens.operators import shares as sh
from skewlens.plans import similarity as sim
from skewlens.session import checkpointed, folder_tag, output_path
from skewlens.sources.sinks import replace_table
from skewlens.sources.tables import REGION_PLAYTIME, SITE_PLAYTIME, read_table

KEYS = sim.KEYS
SITE, TITLE = sh.SITE, sh.TITLE


def site_group_popularity_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Split each snapshot's sites into ``k`` groups by the skew between them, and judge each site by its group's title shares.

    A group's share of a title is the mean of its members' shares, weighted by
    their minutes.  ``group_skew`` compares the site with the rest of its group,
    so that it does not describe itself; it is NULL for a site that is alone.
    The groups' titles and shares are written by country and day.
    """
    shares = sim.snapshot_title_shares(spark, base_dir)
    unknown = shares.where(F.col("share").isNull() & (F.col(SITE) != sh.BENCHMARK)).select(*KEYS, SITE).distinct()
    shares = checkpointed(shares.join(unknown, [*KEYS, SITE], "left_anti"))
    pairs = checkpointed(sim.divergence_pairs(shares, measures=("skew",)))
    region = pairs.where((F.col("site_p") == sh.BENCHMARK) & (F.col("site_q") != sh.BENCHMARK)).select(*KEYS, "site_q", F.col("skew").alias("region_skew"))
    pairs = pairs.where((F.col("site_p") != sh.BENCHMARK) & (F.col("site_q") != sh.BENCHMARK))
    groups = md.grouped_kmedoids(pairs, md.evenly_ranked(region, KEYS, "site_q", "region_skew", k), KEYS)

    minutes = sh.site_kept_totals(read_table(spark, base_dir, SITE_PLAYTIME), read_table(spark, base_dir, REGION_PLAYTIME))
    members = checkpointed(groups.withColumnRenamed("site_q", SITE).join(minutes.select(*KEYS, SITE, "total_minutes"), [*KEYS, SITE]))
    watched = shares.where("share > 0").join(members, [*KEYS, SITE]).withColumn("weighted", F.col("share") * F.col("total_minutes"))
    weights = members.groupBy(*KEYS, "medoid").agg(F.sum("total_minutes").alias("group_minutes"), F.count("*").alias("group_sites"))
    titles = checkpointed(watched.groupBy(*KEYS, "medoid", TITLE).agg(F.sum("weighted").alias("group_weighted")).join(weights, [*KEYS, "medoid"]))
    replace_table(titles.select(*KEYS, "medoid", TITLE, (F.col("group_weighted") / F.col("group_minutes")).alias("share")),
                  output_path(spark, "site_groups", folder_tag(base_dir, k)), KEYS)

    others = F.greatest(F.col("group_weighted") - F.col("weighted"), F.lit(0.0)) / F.nullif(F.col("group_minutes") - F.col("total_minutes"), F.lit(0))
    part = F.col("share") * F.log(F.col("share") / mix(others, "share", sim.ALPHA))
    group_skew = watched.join(titles, [*KEYS, "medoid", TITLE]).groupBy(*KEYS, SITE).agg(F.sum(part).alias("group_skew"))
    own = pairs.select(*KEYS, F.col("site_p").alias("medoid"), F.col("site_q").alias(SITE), F.col("skew").alias("medoid_skew"))
    return (members.join(own, [*KEYS, "medoid", SITE]).join(group_skew, [*KEYS, SITE], "left").join(region.withColumnRenamed("site_q", SITE), [*KEYS, SITE])
            .select(*KEYS, SITE, "medoid", "medoid_skew", "group_skew", "region_skew"))
