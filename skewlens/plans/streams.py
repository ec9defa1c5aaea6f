"""Streaming queries: each streams a delivery table from its folder, drains it, and returns the result table.

Outputs and stream checkpoints go to a folder under the output root that is
named after the input folder, so a later run resumes where the last one ended
and takes in only new files.  If a file that was read is replaced or withdrawn,
the stream begins anew, so its result always covers the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewlens.session import folder_tag, output_path
from skewlens.sources.tables import SITE_PLAYTIME, SITE_PLAYTIME_SCHEMA, table_path
from skewlens.streaming import deliveries as ds


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ds.table_stream(spark, base_dir, SITE_PLAYTIME, SITE_PLAYTIME_SCHEMA, max_bytes_per_trigger=ds.BATCH_BYTES)


def _folder(spark: SparkSession, base_dir: str, name: str) -> str:
    return ds.stream_folder(spark, output_path(spark, name, folder_tag(base_dir)), table_path(base_dir, SITE_PLAYTIME))


def streaming_site_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minutes and rows per site, country and day as deliveries stream in, late rows included."""
    run = _folder(spark, base_dir, "streaming_site_totals")
    ds.stream_site_totals(_stream(spark, base_dir), f"{run}/totals", f"{run}/checkpoint")
    return ds.read_site_totals(spark, f"{run}/totals")


def streaming_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of rows by days between viewing day and delivery."""
    run = _folder(spark, base_dir, "streaming_delivery_lag")
    ds.stream_delivery_lag(_stream(spark, base_dir), f"{run}/lag", f"{run}/checkpoint")
    return ds.read_delivery_lag(spark, f"{run}/lag")


def streaming_latest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated latest row per (site, title, country, day), merged batch by batch."""
    run = _folder(spark, base_dir, "streaming_latest_delivery")
    ds.stream_latest_delivery(spark, _stream(spark, base_dir), f"{run}/curated", f"{run}/checkpoint")
    return ds.read_curated(spark, f"{run}/curated")


def streaming_share_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share table kept current while site deliveries stream in."""
    run = _folder(spark, base_dir, "streaming_share_table")
    ds.stream_share_table(spark, _stream(spark, base_dir), base_dir, f"{run}/shares", f"{run}/checkpoint")
    return ds.read_share_table(spark, f"{run}/shares")


def streaming_benchmark_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's skew against its region benchmark, kept current as deliveries stream in."""
    run = _folder(spark, base_dir, "streaming_benchmark_skew")
    ds.stream_benchmark_skew(spark, _stream(spark, base_dir), base_dir, f"{run}/skew", f"{run}/checkpoint")
    return ds.read_benchmark_skew(spark, f"{run}/skew")
