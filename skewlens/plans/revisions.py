"""How rankings changed while late and restated deliveries came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlens.operators import divergence as dv
from skewlens.operators import ranking as rk
from skewlens.operators import shares as sh
from skewlens.session import checkpointed, folder_tag, output_path
from skewlens.sources.sinks import replace_table
from skewlens.sources.tables import REGION_PLAYTIME, SITE_PLAYTIME, read_table

KEYS = list(sh.SNAPSHOT)
#: The region's minutes are known before any delivery.
FROM_THE_START = "0001-01-01"
SECONDS_A_DAY = 86_400


def site_states(rows: DataFrame) -> DataFrame:
    """Site rows repeated for each later date on which their site delivered, named ``<date> <site>``.

    A site's skew changes only when it delivers, so it is computed for those
    dates alone, not for every revision of its snapshot.
    """
    dates = rows.groupBy(*KEYS, sh.SITE).agg(F.collect_set("arrived").alias("dates"))
    later = F.explode(F.filter("dates", lambda date: date >= F.col("arrived")))
    states = rows.join(dates, [*KEYS, sh.SITE]).withColumn("since", later)
    return states.withColumn(sh.SITE, F.concat_ws(" ", "since", sh.SITE)).drop("arrived", "dates", "since")


def ranking_revisions(site: DataFrame, region: DataFrame, rank_limit: int = sh.DEFAULT_RANK_LIMIT, alpha: float = 0.99) -> DataFrame:
    """Each snapshot's ranking of sites against their region, as of every date on which deliveries for it arrived.

    ``settled`` holds from the revision on after which no site joins the
    ranking or changes its position.  Dates are in UTC; rows without a time
    of delivery take no part.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / SECONDS_A_DAY).cast("int"))
    # the delivery date travels with the site's name through the choice of titles
    dated = site.where(F.col(sh.SITE).isNotNull() & F.col("ingested_at").isNotNull()).withColumn(sh.SITE, F.struct(arrived.alias("arrived"), sh.SITE))
    rows = sh.site_rows_on_kept_titles(dated, region, rank_limit)
    rows = checkpointed(rows.withColumns({"arrived": F.col(f"{sh.SITE}.arrived"), sh.SITE: F.col(f"{sh.SITE}.{sh.SITE}")}))

    benchmark = f"{FROM_THE_START} {sh.BENCHMARK}"
    shares = checkpointed(sh.title_shares(sh.shares_of(site_states(rows)).unionByName(sh.benchmark_playtime_shares(region, rank_limit, benchmark))))
    anchors = shares.where(F.col(sh.SITE) == benchmark).select(*KEYS, F.col(sh.SITE).alias("site_p")).distinct()
    states = dv.pair_divergence(shares, KEYS, sh.SITE, sh.TITLE, "share", alpha, ("skew",), anchors)
    states = states.select(*KEYS, F.substring("site_q", 1, 10).cast("date").alias("since"), F.expr("substring(site_q, 12)").alias("site_q"), "skew")

    until = F.lead("since").over(Window.partitionBy(*KEYS, "site_q").orderBy("since"))
    dates = rows.groupBy(*KEYS).agg(F.collect_set("arrived").alias("dates"))
    holds = F.filter("dates", lambda date: (date >= F.col("since")) & (F.col("until").isNull() | (date < F.col("until"))))
    revisions = states.withColumn("until", until).join(dates, KEYS).select(*KEYS, F.explode(holds).alias("as_of"), "site_q", "skew")
    ranked = rk.rank_position(revisions, KEYS, "as_of")

    # sites never leave a ranking, so a site's row before this one belongs to the revision before
    before = F.lag("position").over(Window.partitionBy(*KEYS, "site_q").orderBy("as_of"))
    ranked = checkpointed(ranked.withColumn("moved", ~F.col("position").eqNullSafe(before)))
    last_move = ranked.where("moved").groupBy(*KEYS).agg(F.max("as_of").alias("last_move"))
    return ranked.join(last_move, KEYS).select(*KEYS, "as_of", "site_q", "skew", "position", (F.col("as_of") >= F.col("last_move")).alias("settled"))


def ranking_revision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revision of every snapshot's ranking against its region, and whether it had settled; written by country and day."""
    found = ranking_revisions(read_table(spark, base_dir, SITE_PLAYTIME), read_table(spark, base_dir, REGION_PLAYTIME))
    return replace_table(found, output_path(spark, "ranking_revisions", folder_tag(base_dir)), KEYS)
