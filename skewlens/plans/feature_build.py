"""Input rows for the playtime network, built from raw deliveries and what is known of their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlens.plans.clusters import fixed_benchmark_skew_clusters
from skewlens.plans.maintenance import curated_playtime_upsert
from skewlens.session import checkpointed, folder_tag, output_path
from skewlens.sources.sinks import write_result
from skewlens.sources.tables import STEERING_SITES, TITLE_FEATURES, TITLE_FEATURES_SCHEMA, read_table
from skewlens.sources.versions import new_version

TITLE, SITE, COUNTRY, DAY, MINUTES = "title_id", "steering_site_name", "country_iso_code", "country_dateint", "playtime_minutes_steered"
#: Taken from the delivery, the site directory and the clustering; bytes are not known before a row is served.
NOT_OF_THE_TITLE = [TITLE, SITE, COUNTRY, DAY, MINUTES, "site_country_iso_code", "cluster_index", "bytes_steered"]
OF_THE_TITLE = [c for c in TITLE_FEATURES_SCHEMA.fieldNames() if c not in NOT_OF_THE_TITLE]
BUILT = [c for c in TITLE_FEATURES_SCHEMA.fieldNames() if c != "bytes_steered"]


def _date(dateint: Column) -> Column:
    return F.to_date(dateint.cast("string"), "yyyyMMdd")


def known_titles(features: DataFrame, asked: DataFrame) -> DataFrame:
    """What was known of each asked (title, country, day) on that day: ``known``, from the latest feature rows up to then, and their day.

    Of several sites' rows of a day, those of the smallest name count.  Days
    of a title and country are put in one line, so no pair of days is formed.
    """
    by = [TITLE, COUNTRY, DAY]
    facts = features.groupBy(*by).agg(F.min_by(F.struct(F.col(DAY).alias("known_on"), *OF_THE_TITLE), SITE).alias("known"))
    line = facts.unionByName(asked.select(*by).distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(TITLE, COUNTRY).orderBy(DAY).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return line.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("asked AND known IS NOT NULL").select(*by, "known")


def build_features(delivered: DataFrame, features: DataFrame, sites: DataFrame, clusters: DataFrame) -> DataFrame:
    """A feature row for each delivered row, with the ``reason`` if it cannot have one.

    ``sites`` gives each site's country, ``clusters`` its group per country
    and day; a site missing from either gets NULL.
    """
    rows = (delivered.select(TITLE, SITE, COUNTRY, DAY, MINUTES).join(known_titles(features, delivered), [TITLE, COUNTRY, DAY], "left")
            .join(sites.select(SITE, "site_country_iso_code"), SITE, "left").join(clusters, [COUNTRY, DAY, SITE], "left"))
    reason = F.when(F.col(MINUTES).isNull(), "no minutes").when(F.col("known").isNull(), "title not known by that day")
    age = F.col("known.days_since_launch_date") + F.date_diff(_date(F.col(DAY)), _date(F.col("known.known_on")))
    facts = {c: F.col(f"known.{c}") for c in OF_THE_TITLE} | {"days_since_launch_date": age}
    return rows.withColumns({"reason": reason, **facts}).select(*BUILT, "reason")


def feature_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows for the latest delivery of each site, title, country and day, so that delivered titles can be trained on and scored.

    They are written by country and day, together with the deliveries left
    out and why, as one new version.
    """
    clusters = fixed_benchmark_skew_clusters(spark, base_dir).select(COUNTRY, DAY, F.col("site_q").alias(SITE), F.col("cluster").alias("cluster_index"))
    built = checkpointed(build_features(curated_playtime_upsert(spark, base_dir), read_table(spark, base_dir, TITLE_FEATURES),
                                        read_table(spark, base_dir, STEERING_SITES), clusters))
    rows = built.where("reason IS NULL").drop("reason")

    def write(path: str) -> None:
        write_result(rows, f"{path}/features", [COUNTRY, DAY])
        write_result(built.where("reason IS NOT NULL").select(TITLE, SITE, COUNTRY, DAY, MINUTES, "reason"), f"{path}/left_out", [COUNTRY, DAY])

    path = new_version(spark, output_path(spark, "built_features", folder_tag(base_dir)), write)
    return spark.read.schema(rows.schema).parquet(f"{path}/features").select(*BUILT)
