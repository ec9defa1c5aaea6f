"""End-to-end jobs that write their tables, and scoring jobs that reuse a saved model.

Each job writes under one output folder, with tables partitioned by (country,
day), and a rerun replaces its tables whole.  Intermediate results are read back
from what was written, which both reuses them across steps and cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlens.operators import clustering as cl
from skewlens.operators import divergence as dv
from skewlens.operators import features as fe
from skewlens.operators import ranking as rk
from skewlens.operators import shares as sh
from skewlens.plans import prediction as pr
from skewlens.plans.clusters import fixed_benchmark_skew_clusters
from skewlens.plans.similarity import busiest_site_of
from skewlens.session import checkpointed, folder_tag, output_path
from skewlens.sources.sinks import replace_table, write_result
from skewlens.sources.tables import (REGION_PLAYTIME, SITE_PLAYTIME, TITLE_FEATURES, TITLE_FEATURES_SCHEMA,
                                     read_table, table_path)
from skewlens.sources.versions import new_version, source_tag, up_to_date
from skewlens.streaming.deliveries import BATCH_BYTES, stream_folder, table_stream

KEYS = list(sh.SNAPSHOT)
KEY = fe.KEY
RANKED_BY_INDEX = ["p_index", "q_index", "skew"]


def write_similarity_tables(site: DataFrame, region: DataFrame, out: str, rank_limit: int = sh.DEFAULT_RANK_LIMIT,
                            alpha: float = 0.99) -> dict[str, DataFrame]:
    """Shares, the n² pair table, ranking against the benchmark and both clusterings, written below ``out`` and read back."""
    shares = replace_table(sh.share_table(site, region, rank_limit), f"{out}/shares", KEYS)
    title_shares = checkpointed(sh.title_shares(shares))
    pairs = dv.pair_divergence(title_shares, KEYS, sh.SITE, sh.TITLE, "share", alpha, ("kl", "skew"))
    pairs = replace_table(pairs.select(*KEYS, "site_p", "site_q", "kl", "skew"), f"{out}/pairs", KEYS)
    ranked = replace_table(rk.rank_against(pairs, KEYS, sh.BENCHMARK).select(*KEYS, "site_q", "skew", "position"),
                           f"{out}/rank_against_benchmark", KEYS)
    site_clusters = cl.grouped_kmeans(ranked.where(F.col("skew").isNotNull()), KEYS, ["skew"], 5, mode="converge", task_points=cl.TASK_POINTS)
    site_clusters = replace_table(site_clusters.select(*KEYS, "site_q", "skew", "cluster"), f"{out}/site_clusters", KEYS)
    index = checkpointed(rk.index_entities(title_shares, KEYS, sh.SITE))
    points = rk.pair_points(pairs, index, KEYS, sh.SITE, "skew").where(F.col("skew").isNotNull())
    pair_clusters = cl.grouped_kmeans(points, KEYS, RANKED_BY_INDEX, 10, mode="converge", task_points=cl.TASK_POINTS)
    pair_clusters = replace_table(pair_clusters.select(*KEYS, "site_p", "site_q", *RANKED_BY_INDEX, "cluster"), f"{out}/pair_clusters", KEYS)
    return {"shares": shares, "pairs": pairs, "ranking": ranked, "site_clusters": site_clusters, "pair_clusters": pair_clusters, "index": index}


def site_similarity_job(spark: SparkSession, base_dir: str, out: str | None = None,
                        rank_limit: int = sh.DEFAULT_RANK_LIMIT, alpha: float = 0.99) -> DataFrame:
    """Write the similarity tables of all snapshots as a new version below ``out``, and return the pair table."""
    return _similarity_tables(spark, base_dir, out, rank_limit, alpha, new_version_of=True)["pairs"]


SIMILARITY_TABLES = {
    "shares": ("shares", "steering_site_name string, title_id long, playtime_minutes_share double, rank_by_playtime_minutes_steered int"),
    "pairs": ("pairs", "site_p string, site_q string, kl double, skew double"),
    "ranking": ("rank_against_benchmark", "site_q string, skew double, position int"),
    "site_clusters": ("site_clusters", "site_q string, skew double, cluster int"),
    "pair_clusters": ("pair_clusters", "site_p string, site_q string, p_index int, q_index int, skew double, cluster int"),
}


def _similarity_tables(spark: SparkSession, base_dir: str, out: str | None = None, rank_limit: int = sh.DEFAULT_RANK_LIMIT,
                       alpha: float = 0.99, new_version_of: bool = False) -> dict[str, DataFrame]:
    """The job's tables as written; they are computed only if asked for, or if a source file has changed since."""
    out = out or output_path(spark, "site_similarity", folder_tag(base_dir, rank_limit, alpha))
    make = new_version if new_version_of else up_to_date

    def write(path: str) -> None:
        write_similarity_tables(read_table(spark, base_dir, SITE_PLAYTIME), read_table(spark, base_dir, REGION_PLAYTIME), path, rank_limit, alpha)

    tag = source_tag(spark, base_dir, SITE_PLAYTIME, REGION_PLAYTIME)
    path = make(spark, out, tag=tag, write=write)
    snapshot = ", country_iso_code string, country_dateint int"
    tables = {name: spark.read.schema(columns + snapshot).parquet(f"{path}/{folder}") for name, (folder, columns) in SIMILARITY_TABLES.items()}
    return {name: t if name == "shares" else t.select(*KEYS, *t.columns[:-2]) for name, t in tables.items()}


def site_similarity_job_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows each of the similarity job's tables has per snapshot."""
    counts = [t.groupBy(*KEYS).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), *KEYS, "n_rows")
              for name, t in _similarity_tables(spark, base_dir).items()]
    return reduce(DataFrame.unionByName, counts)


def site_similarity_job_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share table that the similarity job wrote."""
    return _similarity_tables(spark, base_dir)["shares"]


def site_similarity_job_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair table that the similarity job wrote."""
    return _similarity_tables(spark, base_dir)["pairs"]


def site_similarity_job_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking of sites against their region that the similarity job wrote."""
    return _similarity_tables(spark, base_dir)["ranking"]


def site_similarity_job_site_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clusters of sites by skew against their region that the similarity job wrote."""
    return _similarity_tables(spark, base_dir)["site_clusters"]


def site_similarity_job_pair_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clusters of site pairs that the similarity job wrote."""
    return _similarity_tables(spark, base_dir)["pair_clusters"]


def country_day_similarity_job(spark: SparkSession, base_dir: str, country: str = "MX", dateint: int = 20260914,
                               out: str | None = None) -> DataFrame:
    """The similarity flow for one country and day: each site's index, skew against the region, position and cluster.

    All tables of the snapshot, also the ranking against its busiest site and
    the centres of its pair clusters, are written as one new version in a
    folder of the snapshot's own.  A rerun replaces them together and leaves
    other snapshots alone.
    """
    out = out or output_path(spark, "country_day_similarity", folder_tag(base_dir))
    site = sh.snapshot(read_table(spark, base_dir, SITE_PLAYTIME), country, dateint)
    region = sh.snapshot(read_table(spark, base_dir, REGION_PLAYTIME), country, dateint, sh.REGION)

    def write(path: str) -> None:
        tables = write_similarity_tables(site, region, path)
        missing = rk.pair_coverage(tables["pairs"], tables["index"], KEYS, sh.SITE).count()
        if missing:
            raise RuntimeError(f"{missing} sites are missing from a side of the pair table")
        busiest = busiest_site_of(sh.site_kept_totals(site, region)).select(*KEYS, F.col(sh.SITE).alias("site_p"))
        write_result(rk.rank_position(tables["pairs"].join(busiest, [*KEYS, "site_p"], "left_semi"), KEYS), f"{path}/rank_against_busiest_site")
        write_result(cl.centroids(tables["pair_clusters"], KEYS, RANKED_BY_INDEX, ["centre_p", "centre_q", "centre_skew"], "n_pairs"),
                     f"{path}/pair_cluster_centres")
        ranked = tables["ranking"].join(tables["site_clusters"].select(*KEYS, "site_q", "cluster"), [*KEYS, "site_q"], "left")
        sites = tables["index"].join(ranked.withColumnRenamed("site_q", sh.SITE), [*KEYS, sh.SITE])
        write_result(sites.select(*KEYS, sh.SITE, "site_index", "skew", "position", "cluster"), f"{path}/sites")

    path = new_version(spark, f"{out}/{country}/{dateint}", write)
    return spark.read.schema("country_iso_code string, country_dateint int, steering_site_name string, site_index int, skew double, position int, "
                             "cluster int").parquet(f"{path}/sites")


def feature_cluster_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give each feature row its site's present skew cluster (0: most like the region) instead of the site group it was delivered with.

    The whole feature table is written with the new ``cluster_index``; returned
    are each row's key and both groups.  A site without a cluster on that day gets NULL.
    """
    clusters = fixed_benchmark_skew_clusters(spark, base_dir).select(*KEYS, F.col("site_q").alias(sh.SITE), F.col("cluster").alias("_cluster"))
    rows = read_table(spark, base_dir, TITLE_FEATURES).distinct().withColumnRenamed("cluster_index", "old_cluster_index")
    refreshed = rows.join(clusters, [*KEYS, sh.SITE], "left").withColumnRenamed("_cluster", "cluster_index")
    out = output_path(spark, "refreshed_features", folder_tag(base_dir))
    written = replace_table(refreshed.select("old_cluster_index", *TITLE_FEATURES_SCHEMA.fieldNames()), out, KEYS)
    return written.select(*KEY, "old_cluster_index", "cluster_index")


def playtime_prediction_job(spark: SparkSession, base_dir: str, out: str | None = None, country: str | None = None,
                            dateint: int | None = None, epochs: int = pr.EPOCHS) -> DataFrame:
    """Correlation matrix, encoders and scaler, training history, weights, test predictions and the error
    report, written as tables, for one country or day if given.  Returns the test predictions.

    A network trained on all rows becomes the one that scoring uses.  Without
    rows to train on, nothing is trained and predictions are NULL.
    """
    out = out or output_path(spark, "playtime_prediction", folder_tag(base_dir, country, dateint))
    replace_table(pr.correlation_of(pr.loaded_features(spark, base_dir, country, dateint)), f"{out}/feature_correlation")
    test = pr.labelled_test_rows(spark, base_dir, country, dateint)
    if pr.training_rows_exist(spark, base_dir, country, dateint):
        model = pr.trained_model(spark, base_dir, country=country, dateint=dateint, epochs=epochs)
        if country is None and dateint is None:
            pr.make_current(spark, base_dir, model.path)
        write_result(spark.createDataFrame(model.history, "epoch int, loss double, val_loss double").coalesce(1), f"{out}/loss_history")
        pr.save_model(spark, model, f"{out}/model")
        scored = pr.score_rows(spark, model, test)
    else:
        scored = fe.complete_rows(test).withColumn("prediction", F.lit(None).cast("double"))
    scored = replace_table(scored.select(*KEY, "label", "prediction"), f"{out}/test_predictions", KEYS)
    baseline = pr.median_predictor_error(spark, base_dir, country, dateint).first()
    report = scored.agg(F.count(F.lit(1)).alias("n_test"),
                        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")).select(
        "n_test", "mae", F.lit(baseline["mae"]).cast("double").alias("median_mae"))
    replace_table(report, f"{out}/test_error")
    return scored


def country_day_prediction_job(spark: SparkSession, base_dir: str, country: str = "MX", dateint: int = 20260914,
                               epochs: int = pr.EPOCHS) -> DataFrame:
    """The prediction flow on the rows of one country and day alone, with all its tables and the model in a folder of the snapshot's own."""
    return playtime_prediction_job(spark, base_dir, country=country, dateint=dateint, epochs=epochs)


# --- scoring with the saved model -------------------------------------------------------------------

def scoring_rule_failures():
    """The first numeric or flag input that is NULL after the load fills, per row."""
    expr = F.lit(None).cast("string")
    for c in reversed(fe.NUMERIC_ORDER):
        expr = F.when(F.col(c).isNull(), F.lit(f"{c} missing")).otherwise(expr)
    return expr


def score_deliveries(spark: SparkSession, model: pr.TrainedModel, features: DataFrame, use_best: bool = False) -> DataFrame:
    """Loaded feature rows with ``status`` ('valid' or 'quarantine'), ``reason`` and ``prediction``.

    Every input row is kept, repeats included; a row's prediction depends
    only on its own inputs and the model, with the weights of its last epoch or its best one.
    """
    loaded = fe.load_features(features).withColumn("reason", scoring_rule_failures())
    pred = F.when(F.col("reason").isNull(), pr.prediction_column(spark, model, use_best))
    return loaded.select(*KEY, "reason", F.when(F.col("reason").isNull(), F.lit("valid"))
                      .otherwise(F.lit("quarantine")).alias("status"), pred.alias("prediction"))


SCORED_SCHEMA = T.StructType([
    T.StructField("title_id", T.LongType()), T.StructField("steering_site_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()), T.StructField("country_dateint", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("prediction", T.DoubleType())])


def batch_score_snapshot(spark: SparkSession, base_dir: str, countries: list[str] | None = None,
                         dateints: list[int] | None = None, out: str | None = None, use_best: bool = False) -> DataFrame:
    """Score the chosen snapshots with the folder's current network, encoders and scaler; write predictions by
    (country, day) and unscorable rows to a quarantine with the column at fault.  New rows start no training."""
    model = pr.current_model(spark, base_dir)
    feats = read_table(spark, base_dir, TITLE_FEATURES)
    if countries:
        feats = feats.where(F.col("country_iso_code").isin(list(countries)))
    if dateints:
        feats = feats.where(F.col("country_dateint").isin(list(dateints)))
    out = out or output_path(spark, "batch_scores", folder_tag(base_dir, countries, dateints))
    replace_table(score_deliveries(spark, model, feats, use_best), out, ["status", *KEYS])
    stored = spark.read.schema(SCORED_SCHEMA).parquet(out).where(F.col("status") == "valid")
    return stored.select(*KEY, "prediction")


def streaming_score_features(spark: SparkSession, base_dir: str, use_best: bool = False) -> DataFrame:
    """Score title feature rows as they arrive in a stream, each prediction written once.

    The stream goes through Spark's file sink, whose commit log makes every
    micro-batch land exactly once even across restarts; unscorable rows land
    in the same sink under ``status=quarantine`` with their reason.  The
    folder's current network scores them; a later run scores new files only,
    until another network is made current.
    """
    model = pr.current_model(spark, base_dir)
    run = stream_folder(spark, output_path(spark, "streaming_scores", folder_tag(base_dir, model.path, use_best)), table_path(base_dir, TITLE_FEATURES))
    stream = table_stream(spark, base_dir, TITLE_FEATURES, TITLE_FEATURES_SCHEMA, max_bytes_per_trigger=BATCH_BYTES)
    query = (score_deliveries(spark, model, stream, use_best).writeStream.format("parquet")
             .partitionBy("status").option("path", f"{run}/scores")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    scored = spark.read.schema(SCORED_SCHEMA).parquet(f"{run}/scores")
    return scored.where(F.col("status") == "valid").select(*KEY, "prediction")
