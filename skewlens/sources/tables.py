"""Declared schemas and readers for the four input tables.

Tables are read with a declared schema rather than an inferred one, so a
delivery with a drifted type fails at the scan instead of deep inside a job.
Column selection and filters written downstream are pushed into the Parquet
scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITE_PLAYTIME = "site_title_playtime"
REGION_PLAYTIME = "region_title_playtime"
TITLE_FEATURES = "title_features"
STEERING_SITES = "steering_sites"

SITE_PLAYTIME_SCHEMA = T.StructType([
    T.StructField("steering_site_name", T.StringType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("playtime_minutes_steered", T.LongType()),
    T.StructField("rank_by_playtime_minutes_steered", T.IntegerType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_dateint", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REGION_PLAYTIME_SCHEMA = T.StructType([
    T.StructField("title_id", T.LongType()),
    T.StructField("playtime_minutes_steered", T.LongType()),
    T.StructField("rank_by_playtime_minutes_steered", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("country_dateint", T.IntegerType()),
])

TITLE_FEATURES_SCHEMA = T.StructType([
    T.StructField("title_id", T.LongType()),
    T.StructField("season_title_id", T.LongType()),
    T.StructField("show_title_id", T.LongType()),
    T.StructField("is_season_finale", T.BooleanType()),
    T.StructField("is_kids", T.BooleanType()),
    T.StructField("is_original", T.BooleanType()),
    T.StructField("site_country_iso_code", T.StringType()),
    T.StructField("bytes_steered", T.LongType()),
    T.StructField("steering_site_name", T.StringType()),
    T.StructField("cluster_index", T.IntegerType()),
    T.StructField("days_since_launch_date", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("mylist_add_7d", T.LongType()),
    T.StructField("imdb_user_rating_avg", T.DoubleType()),
    T.StructField("imdb_user_rating_cnt", T.LongType()),
    T.StructField("imdb_user_review_cnt", T.LongType()),
    T.StructField("imdb_critic_review_cnt", T.LongType()),
    T.StructField("title_type", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("playtime_minutes_steered", T.LongType()),
    T.StructField("country_dateint", T.IntegerType()),
    T.StructField("country_iso_code", T.StringType()),
])

STEERING_SITES_SCHEMA = T.StructType([
    T.StructField("steering_site_name", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("site_country_iso_code", T.StringType()),
    T.StructField("site_kind", T.StringType()),
    T.StructField("capacity_gbps", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("retired_at", T.TimestampType()),
])

SCHEMAS = {
    SITE_PLAYTIME: SITE_PLAYTIME_SCHEMA,
    REGION_PLAYTIME: REGION_PLAYTIME_SCHEMA,
    TITLE_FEATURES: TITLE_FEATURES_SCHEMA,
    STEERING_SITES: STEERING_SITES_SCHEMA,
}

INPUT_TABLES = (SITE_PLAYTIME, REGION_PLAYTIME, TITLE_FEATURES, STEERING_SITES)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, name: str, base_dir: str | None = None) -> DataFrame:
    """Read a table from a folder of Parquet tables, or from the catalog when no folder is given."""
    if base_dir is None:
        return spark.table(name)
    return read_table(spark, base_dir, name)


def register_views(spark: SparkSession, base_dir: str, names=INPUT_TABLES) -> None:
    """Register the input tables as temporary views under their own names."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def parameterized_query(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL with named ``:markers`` bound to ``params`` by Spark, never by string formatting."""
    return spark.sql(text, args=params)
