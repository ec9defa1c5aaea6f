"""Streaming jobs over site deliveries.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently, so a restart after a stop replays at most the last
batch and the replay overwrites exactly what the first attempt wrote:

* running sums (site totals, delivery lag) write the batch's partial
  aggregate under ``batch_id=N``; the current table is the sum over batches;
* the latest row per key is merged into the stored table on write; a
  max-by-key merge gives the same table however often a batch is applied;
* shares and skews land the raw rows per (country, day, batch); once all files
  are landed, every snapshot that the new batches touched is recomputed, one
  time, from all of its landed rows and its partition replaced whole, so late
  rows revise their snapshot.  The last batch taken in is noted afterwards, so
  after a stop the next run recomputes what is still due.

No watermark is set: late rows must still count, and no state is kept in the
stream itself, so nothing grows without bound in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlens.operators import divergence as dv
from skewlens.operators import quality as q
from skewlens.operators import shares as sh
from skewlens.session import checkpointed, folder_tag, path_exists
from skewlens.sources.sinks import write_result
from skewlens.sources.tables import REGION_PLAYTIME, SITE_PLAYTIME_SCHEMA, read_table, table_path
from skewlens.sources.versions import last_version, new_version, read_json, source_files, up_to_date, write_json

#: Files of one micro-batch.  Each one is merged into stored results, so many small batches would rewrite these many times.
BATCH_BYTES = 1 << 30
SITE_KEY = ["steering_site_name", "title_id", "country_iso_code", "country_dateint"]
SNAPSHOT = list(sh.SNAPSHOT)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as a stream of files with a declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder by name.  A micro-batch takes
    at most so many files, or as many as hold so many bytes, but at least one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(base_dir, name)
    if f"{name}.parquet" not in {file.rsplit("/", 1)[-1] for file in source_files(spark, path)}:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def stream_folder(spark: SparkSession, folder: str, source: str) -> str:
    """Where a stream over the table at ``source`` keeps its results and progress.

    Each run logs the files that it finds.  While they are all still there as
    they were, the next run goes on in the same folder and takes in new files
    only.  If one was replaced or withdrawn, a new folder begins, as a stream
    does not read a file twice and cannot take back what it read.
    """
    files, last = source_files(spark, source), last_version(spark, folder)
    if not last or not read_json(spark, f"{last_version(spark, f'{last}/sources')}/files").items() <= files.items():
        last = new_version(spark, folder, lambda path: _log_files(spark, path, files))
    _log_files(spark, last, files)
    return last


def _log_files(spark: SparkSession, run: str, files: dict[str, str]) -> None:
    up_to_date(spark, f"{run}/sources", folder_tag(sorted(files.items())), lambda version: write_json(spark, f"{version}/files", files))


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, one micro-batch at a time, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- running sums -----------------------------------------------------------------------------------

SITE_TOTALS_SCHEMA = T.StructType([
    T.StructField("steering_site_name", T.StringType()), T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_dateint", T.IntegerType()), T.StructField("total_minutes", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("batch_id", T.LongType())])

LAG_SCHEMA = T.StructType([
    T.StructField("country_dateint", T.IntegerType()), T.StructField("days_after", T.IntegerType()),
    T.StructField("n_rows", T.LongType()), T.StructField("minutes", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def _partial_sums_writer(out: str, aggregate: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_result(aggregate(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), out, ["batch_id"])
    return handle


def site_totals_of_batch(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("steering_site_name").isNotNull())
            .groupBy("steering_site_name", "country_iso_code", "country_dateint")
            .agg(F.sum("playtime_minutes_steered").alias("total_minutes"), F.count(F.lit(1)).alias("n_rows")))


def stream_site_totals(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep running minutes and rows per (site, country, day); late rows add to their day."""
    run_until_drained(stream, _partial_sums_writer(out, site_totals_of_batch), checkpoint)


def read_site_totals(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.schema(SITE_TOTALS_SCHEMA).parquet(out)
    return (parts.groupBy("steering_site_name", "country_iso_code", "country_dateint")
            .agg(F.sum("total_minutes").cast("bigint").alias("total_minutes"),
                 F.sum("n_rows").cast("bigint").alias("n_rows")))


def lag_of_batch(batch: DataFrame) -> DataFrame:
    return q.late_delivery_profile(batch)


def stream_delivery_lag(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep running row and minute counts per (viewing day, days late)."""
    run_until_drained(stream, _partial_sums_writer(out, lag_of_batch), checkpoint)


def read_delivery_lag(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.schema(LAG_SCHEMA).parquet(out)
    return (parts.groupBy("country_dateint", "days_after")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("minutes").cast("bigint").alias("minutes")))


# --- latest row per key -------------------------------------------------------------------------------

VERSIONED_SCHEMA = T.StructType([*SITE_PLAYTIME_SCHEMA.fields, T.StructField("version", T.StringType())])
MANIFEST_SCHEMA = T.StructType([*(f for f in SITE_PLAYTIME_SCHEMA.fields if f.name in SNAPSHOT), T.StructField("version", T.StringType())])


def merge_latest(spark: SparkSession, deliveries: DataFrame, table: str) -> None:
    """Merge deliveries into a curated table of the latest row per (site, title, country, day).

    Only the snapshots that the deliveries touch are read and written, under a
    new version.  A manifest that names the version of each snapshot is
    written last, so a stop at any point leaves the table as it was.  Applying
    the same deliveries again, in any batches and order, leaves it unchanged.
    """
    rows = deliveries.where(F.col("steering_site_name").isNotNull()).select(*SITE_PLAYTIME_SCHEMA.fieldNames())
    touched = checkpointed(rows.select(*SNAPSHOT).distinct())
    manifest = _manifest(spark, table)
    merged = q.latest_per_key(rows.unionByName(_versioned_rows(spark, table, manifest.join(touched, SNAPSHOT, "left_semi"))), SITE_KEY)

    def write(path: str) -> None:
        version = path.rsplit("/", 1)[-1]
        write_result(merged.withColumn("version", F.lit(version)), f"{table}/rows", ["version", *SNAPSHOT])
        kept = manifest.join(touched, SNAPSHOT, "left_anti").unionByName(touched.withColumn("version", F.lit(version)))
        write_result(kept, f"{path}/snapshots")

    new_version(spark, f"{table}/manifests", write)


def _manifest(spark: SparkSession, table: str) -> DataFrame:
    last = last_version(spark, f"{table}/manifests")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{last}/snapshots") if last else spark.createDataFrame([], MANIFEST_SCHEMA)


def _versioned_rows(spark: SparkSession, table: str, manifest: DataFrame) -> DataFrame:
    """The rows of the versions that ``manifest`` names."""
    if not path_exists(spark, f"{table}/rows"):
        return spark.createDataFrame([], SITE_PLAYTIME_SCHEMA)
    stored = spark.read.schema(VERSIONED_SCHEMA).parquet(f"{table}/rows")
    return stored.join(manifest, [*SNAPSHOT, "version"], "left_semi").select(*SITE_PLAYTIME_SCHEMA.fieldNames())


def stream_latest_delivery(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> None:
    run_until_drained(stream, lambda batch, _id: merge_latest(spark, batch, table), checkpoint)


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    return _versioned_rows(spark, table, _manifest(spark, table))


# --- shares and skew per snapshot ----------------------------------------------------------------------

LANDED_SCHEMA = T.StructType([*SITE_PLAYTIME_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def land(batch: DataFrame, batch_id: int, landed: str) -> None:
    """Store a batch's raw rows under (country, day, batch); a replay overwrites the same partitions."""
    write_result(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), landed,
                 [*SNAPSHOT, "batch_id"])


def landed_rows(spark: SparkSession, landed: str, touched: DataFrame | None = None) -> DataFrame:
    rows = spark.read.schema(LANDED_SCHEMA).parquet(landed)
    if touched is not None:
        rows = rows.join(touched, SNAPSHOT, "left_semi")
    return rows.drop("batch_id")


def _land_and_recompute(spark: SparkSession, stream: DataFrame, region: DataFrame, out: str, checkpoint: str,
                        compute: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Land all new files, then replace the results of the snapshots that they touch."""
    landed = f"{out}/landed"
    run_until_drained(stream, lambda batch, batch_id: land(batch, batch_id, landed), checkpoint)
    if not path_exists(spark, landed):
        return
    last = last_version(spark, f"{out}/taken_in")
    due = spark.read.schema(LANDED_SCHEMA).parquet(landed).where(F.col("batch_id") > (read_json(spark, f"{last}/batch") if last else -1))
    touched = checkpointed(due.groupBy(*SNAPSHOT).agg(F.max("batch_id").alias("batch_id")))
    newest = touched.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    touched = touched.select(*SNAPSHOT)
    region_touched = region.join(touched.withColumnRenamed("country_iso_code", "region_code"), ["region_code", "country_dateint"], "left_semi")
    write_result(checkpointed(compute(landed_rows(spark, landed, touched), region_touched)), f"{out}/sites", SNAPSHOT)
    new_version(spark, f"{out}/taken_in", lambda version: write_json(spark, f"{version}/batch", newest))


def site_share_rows(site: DataFrame, region: DataFrame) -> DataFrame:
    return sh.site_playtime_shares(site, region)


def stream_share_table(spark: SparkSession, stream: DataFrame, base_dir: str, out: str, checkpoint: str) -> None:
    """Keep the share table current: benchmark shares from the static region table, site shares per
    snapshot recomputed from all landed rows whenever new files touch it."""
    region = read_table(spark, base_dir, REGION_PLAYTIME)
    write_result(sh.benchmark_playtime_shares(region), f"{out}/benchmark", SNAPSHOT)
    _land_and_recompute(spark, stream, region, out, checkpoint, site_share_rows)


def read_share_table(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField(sh.SITE, T.StringType()), T.StructField(sh.TITLE, T.LongType()),
                           T.StructField(sh.SHARE, T.DoubleType()), T.StructField(sh.RANK, T.IntegerType()),
                           T.StructField(sh.COUNTRY, T.StringType()), T.StructField(sh.DAY, T.IntegerType())])
    parts = [spark.read.schema(schema).parquet(f"{out}/{p}") for p in ("benchmark", "sites")
             if path_exists(spark, f"{out}/{p}")]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df.select(*sh.SHARE_COLUMNS).distinct()


def skew_vs_benchmark(site: DataFrame, region: DataFrame, alpha: float = 0.99) -> DataFrame:
    """Skew of every site against its snapshot's benchmark, for the snapshots present in ``site``."""
    shares = checkpointed(sh.snapshot_title_shares(site, region))
    anchors = (shares.where(F.col(sh.SITE) == F.lit(sh.BENCHMARK))
               .select(*SNAPSHOT, F.col(sh.SITE).alias("site_p")).distinct())
    pairs = dv.pair_divergence(shares, SNAPSHOT, sh.SITE, sh.TITLE, "share", alpha, ("skew",), anchors)
    return pairs.select(*SNAPSHOT, F.col("site_q").alias(sh.SITE), "skew")


def stream_benchmark_skew(spark: SparkSession, stream: DataFrame, base_dir: str, out: str, checkpoint: str) -> None:
    """Keep each site's skew against its benchmark current; snapshots that new files touch are recomputed."""
    region = read_table(spark, base_dir, REGION_PLAYTIME)
    empty_sites = spark.createDataFrame([], SITE_PLAYTIME_SCHEMA)
    write_result(skew_vs_benchmark(empty_sites, region), f"{out}/benchmark", SNAPSHOT)
    _land_and_recompute(spark, stream, region, out, checkpoint, skew_vs_benchmark)


def read_benchmark_skew(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField(sh.COUNTRY, T.StringType()), T.StructField(sh.DAY, T.IntegerType()),
                           T.StructField(sh.SITE, T.StringType()), T.StructField("skew", T.DoubleType())])
    base = spark.read.schema(schema).parquet(f"{out}/benchmark")
    if not path_exists(spark, f"{out}/sites"):
        return base.select(*SNAPSHOT, sh.SITE, "skew")
    sites = spark.read.schema(schema).parquet(f"{out}/sites")
    # snapshots with site rows carry their own benchmark row; the static row fills the rest
    base = base.join(sites.select(*SNAPSHOT).distinct(), SNAPSHOT, "left_anti")
    return base.unionByName(sites).select(*SNAPSHOT, sh.SITE, "skew")
