"""Readers and writers: declared schemas, catalog scans, bound parameters, partitioned round trips."""

from pyspark.sql import functions as F

from skewlens.operators import shares as sh
from skewlens.sources.sinks import read_result, write_result
from skewlens.sources.tables import (SCHEMAS, SITE_PLAYTIME, parameterized_query, read_table, register_views,
                                     scan_table)


def test_tables_read_with_declared_schemas(spark, sf0001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf0001, name).schema == schema


def test_catalog_scan_and_bound_parameters(spark, sf0001):
    register_views(spark, sf0001)
    assert scan_table(spark, SITE_PLAYTIME).count() == read_table(spark, sf0001, SITE_PLAYTIME).count()
    day = read_table(spark, sf0001, SITE_PLAYTIME).select("country_dateint").first()[0]
    bound = parameterized_query(
        spark, "SELECT * FROM site_title_playtime WHERE country_iso_code = :country AND country_dateint = :day",
        country="MX", day=day)
    expected = sh.snapshot(read_table(spark, sf0001, SITE_PLAYTIME), "MX", day)
    assert bound.exceptAll(expected).count() == 0 and expected.exceptAll(bound).count() == 0


def test_snapshot_pushes_filters_to_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = sh.snapshot(read_table(spark, sf0001, SITE_PLAYTIME), "MX", 20260914).select("title_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country_iso_code,MX)" in plan and "EqualTo(country_dateint,20260914)" in plan
    assert "ReadSchema: struct<title_id:bigint,country_iso_code:string,country_dateint:int>" in plan


def test_partitioned_write_replaces_only_its_partitions(spark, sf0001, scratch_dir):
    site = read_table(spark, sf0001, SITE_PLAYTIME)
    path = f"{scratch_dir}/rows"
    keys = ["country_iso_code", "country_dateint"]
    write_result(site, path, keys)
    first = site.select(*keys).first()
    in_part = (F.col("country_iso_code") == first[0]) & (F.col("country_dateint") == first[1])
    write_result(site.where(in_part).limit(3), path, keys)
    back = read_result(spark, path, site.schema)
    assert back.where(in_part).count() == min(3, site.where(in_part).count())
    assert back.where(~in_part).count() == site.where(~in_part).count()
