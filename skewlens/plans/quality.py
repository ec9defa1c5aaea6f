"""Delivery-validation queries over the four input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.operators import quality as q
from skewlens.sources.tables import (INPUT_TABLES, REGION_PLAYTIME, SITE_PLAYTIME, STEERING_SITES,
                                     TITLE_FEATURES, read_table, table_path)

SITE_KEY = ["steering_site_name", "title_id", "country_iso_code", "country_dateint"]
REGION_KEY = ["region_code", "country_dateint", "title_id"]
FEATURE_KEY = ["title_id", "steering_site_name", "country_iso_code", "country_dateint"]


def _tables(spark, base_dir):
    return {name: read_table(spark, base_dir, name) for name in INPUT_TABLES}


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of each input table as it is stored, undeclared columns included."""
    return q.table_profile({name: spark.read.parquet(table_path(base_dir, name)) for name in INPUT_TABLES})


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and distinct counts of every column of every input table."""
    return q.column_null_profile(_tables(spark, base_dir))


def duplicate_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting repeated keys in each fact table."""
    return q.duplicate_row_audit({
        SITE_PLAYTIME: (read_table(spark, base_dir, SITE_PLAYTIME), SITE_KEY),
        REGION_PLAYTIME: (read_table(spark, base_dir, REGION_PLAYTIME), REGION_KEY),
        TITLE_FEATURES: (read_table(spark, base_dir, TITLE_FEATURES), FEATURE_KEY),
    })


def curated_rows(site: DataFrame) -> DataFrame:
    """Latest delivered row per (site, title, country, day); rows without a site are left out."""
    return q.latest_per_key(site.where(F.col("steering_site_name").isNotNull()), SITE_KEY)


def restated_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys delivered more than once with different minutes, with their first and latest values."""
    site = read_table(spark, base_dir, SITE_PLAYTIME).where(F.col("steering_site_name").isNotNull())
    return q.restated_keys(site, SITE_KEY)


def late_delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after each viewing day its site rows were delivered."""
    return q.late_delivery_profile(read_table(spark, base_dir, SITE_PLAYTIME))


def region_site_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region title's benchmark minutes beside the minutes its sites report that day."""
    region = (read_table(spark, base_dir, REGION_PLAYTIME)
              .groupBy(*REGION_KEY).agg(F.max("playtime_minutes_steered").alias("region_minutes")))
    sites = (read_table(spark, base_dir, SITE_PLAYTIME)
             .groupBy(F.col("country_iso_code").alias("region_code"), "country_dateint", "title_id")
             .agg(F.sum("playtime_minutes_steered").alias("_m"),
                  F.count_distinct("steering_site_name").alias("_n")))
    return (region.join(sites, REGION_KEY, "left")
            .select(*REGION_KEY, "region_minutes",
                    F.coalesce("_m", F.lit(0)).cast("bigint").alias("site_minutes"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_sites")))


def sites_missing_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites that deliver playtime but have no row in the site directory."""
    per_site = (read_table(spark, base_dir, SITE_PLAYTIME).where(F.col("steering_site_name").isNotNull())
                .groupBy("steering_site_name")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.min("country_dateint").alias("first_dateint"),
                     F.max("country_dateint").alias("last_dateint")))
    directory = read_table(spark, base_dir, STEERING_SITES).select("steering_site_name")
    return per_site.join(directory, "steering_site_name", "left_anti")


def rank_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered site ranks checked against the minutes they claim to order."""
    rows = (read_table(spark, base_dir, SITE_PLAYTIME)
            .where(F.col("steering_site_name").isNotNull() & F.col("playtime_minutes_steered").isNotNull()))
    max_rank = rows.agg(F.max("rank_by_playtime_minutes_steered")).first()[0] or 1
    return q.rank_consistency(rows.distinct(), ["steering_site_name", "country_iso_code", "country_dateint"],
                              "rank_by_playtime_minutes_steered", "playtime_minutes_steered", "title_id",
                              max_rank)
