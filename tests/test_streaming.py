"""Streaming jobs: results equal the batch queries, however the input is split and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from skewlens.plans import quality as qa
from skewlens.plans import similarity as sim
from skewlens.plans import streams
from skewlens.sources.tables import SITE_PLAYTIME, SITE_PLAYTIME_SCHEMA, read_table
from skewlens.streaming import deliveries as ds
from tests.compare import assert_same_rows


def _split_deliveries(spark, base, folder, parts=4):
    """Write the site table as several files ordered by delivery time, to stream them in batches."""
    site = read_table(spark, base, SITE_PLAYTIME)
    ranked = site.withColumn("_b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "title_id")))
    target = os.path.join(folder, f"{SITE_PLAYTIME}.parquet")
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(target)
    return folder


def _stream(spark, folder):
    return ds.table_stream(spark, folder, SITE_PLAYTIME, SITE_PLAYTIME_SCHEMA, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def split_folder(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    base = f"{data_root}/odd"
    _split_deliveries(spark, base, folder)
    for name in ("region_title_playtime", "steering_sites"):
        os.symlink(f"{base}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    return folder


def test_site_totals_match_batch(spark, data_root, split_folder, scratch_dir):
    ds.stream_site_totals(_stream(spark, split_folder), f"{scratch_dir}/t", f"{scratch_dir}/c")
    expected = (read_table(spark, f"{data_root}/odd", SITE_PLAYTIME).where("steering_site_name IS NOT NULL")
                .groupBy("steering_site_name", "country_iso_code", "country_dateint")
                .agg(F.sum("playtime_minutes_steered").alias("total_minutes"), F.count("*").alias("n_rows")))
    assert_same_rows(ds.read_site_totals(spark, f"{scratch_dir}/t"), expected.toPandas())


def test_restart_does_not_double_count(spark, data_root, split_folder, scratch_dir):
    out, ckpt = f"{scratch_dir}/lag", f"{scratch_dir}/c"
    ds.stream_delivery_lag(_stream(spark, split_folder), out, ckpt)
    ds.stream_delivery_lag(_stream(spark, split_folder), out, ckpt)
    total = read_table(spark, f"{data_root}/odd", SITE_PLAYTIME).count()
    assert ds.read_delivery_lag(spark, out).agg(F.sum("n_rows")).first()[0] == total
    # a batch replayed after a stop overwrites what its first attempt wrote
    replay = read_table(spark, split_folder, SITE_PLAYTIME).limit(100)
    writer = ds._partial_sums_writer(out, ds.lag_of_batch)
    writer(replay, 99)
    writer(replay, 99)
    assert ds.read_delivery_lag(spark, out).agg(F.sum("n_rows")).first()[0] == total + 100


def test_delivery_lag_matches_batch(spark, data_root, split_folder, scratch_dir):
    ds.stream_delivery_lag(_stream(spark, split_folder), f"{scratch_dir}/lag", f"{scratch_dir}/c")
    assert_same_rows(ds.read_delivery_lag(spark, f"{scratch_dir}/lag"),
                     qa.late_delivery_profile(spark, f"{data_root}/odd").toPandas())


def test_latest_delivery_matches_batch_and_is_idempotent(spark, data_root, split_folder, scratch_dir):
    table = f"{scratch_dir}/curated"
    ds.stream_latest_delivery(spark, _stream(spark, split_folder), table, f"{scratch_dir}/c")
    expected = qa.curated_rows(read_table(spark, f"{data_root}/odd", SITE_PLAYTIME)).toPandas()
    assert_same_rows(ds.read_curated(spark, table), expected)
    ds.merge_latest(spark, read_table(spark, split_folder, SITE_PLAYTIME), table)
    assert_same_rows(ds.read_curated(spark, table), expected)


def test_share_table_matches_batch(spark, data_root, split_folder, scratch_dir):
    ds.stream_share_table(spark, _stream(spark, split_folder), split_folder, f"{scratch_dir}/s", f"{scratch_dir}/c")
    assert_same_rows(ds.read_share_table(spark, f"{scratch_dir}/s"),
                     sim.share_table(spark, f"{data_root}/odd").toPandas())


def test_snapshots_are_recomputed_once_for_many_files(spark, data_root, split_folder, scratch_dir, monkeypatch):
    computed, shares = [], ds.site_share_rows
    monkeypatch.setattr(ds, "site_share_rows", lambda site, region: computed.append(1) or shares(site, region))
    with monkeypatch.context() as stop:  # all files are landed, but the run stops before it has recomputed anything
        stop.setattr(ds, "site_share_rows", lambda site, region: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ds.stream_share_table(spark, _stream(spark, split_folder), split_folder, f"{scratch_dir}/s", f"{scratch_dir}/c")
    for _ in range(2):
        ds.stream_share_table(spark, _stream(spark, split_folder), split_folder, f"{scratch_dir}/s", f"{scratch_dir}/c")
    assert len(computed) == 1
    assert_same_rows(ds.read_share_table(spark, f"{scratch_dir}/s"), sim.share_table(spark, f"{data_root}/odd").toPandas())


def test_benchmark_skew_matches_batch(spark, data_root, split_folder, scratch_dir):
    ds.stream_benchmark_skew(spark, _stream(spark, split_folder), split_folder, f"{scratch_dir}/k",
                             f"{scratch_dir}/c")
    assert_same_rows(ds.read_benchmark_skew(spark, f"{scratch_dir}/k"),
                     sim.all_snapshot_skew_vs_benchmark(spark, f"{data_root}/odd").toPandas())


def test_streams_follow_a_replaced_file(spark, small_playtime, tmp_path):
    """The table is one file; after it is replaced, and after a further delivery, each stream equals its batch query."""
    made, base = small_playtime(str(tmp_path / "made"), days=(20260901,)), str(tmp_path / "base")
    os.mkdir(base)

    def deliver():
        for name in ("site_title_playtime", "region_title_playtime"):
            (file,) = (tmp_path / "made" / f"{name}.parquet").glob("part-*")
            os.replace(file, f"{base}/{name}.parquet")

    def check():
        site = read_table(spark, base, SITE_PLAYTIME)
        totals = (site.where("steering_site_name IS NOT NULL").groupBy("steering_site_name", "country_iso_code", "country_dateint")
                  .agg(F.sum("playtime_minutes_steered").alias("total_minutes"), F.count("*").alias("n_rows")))
        assert_same_rows(streams.streaming_site_totals(spark, base), totals.toPandas())
        assert_same_rows(streams.streaming_delivery_lag(spark, base), qa.late_delivery_profile(spark, base).toPandas())
        assert_same_rows(streams.streaming_latest_delivery(spark, base), qa.curated_rows(site).toPandas())
        assert_same_rows(streams.streaming_share_table(spark, base), sim.share_table(spark, base).toPandas())
        assert_same_rows(streams.streaming_benchmark_skew(spark, base), sim.all_snapshot_skew_vs_benchmark(spark, base).toPandas())

    deliver()
    check()
    small_playtime(made, days=(20260902,), sites=3)
    deliver()
    check()


def test_a_stopped_merge_leaves_the_curated_table(spark, small_playtime, scratch_dir, monkeypatch):
    base, table = small_playtime(scratch_dir), f"{scratch_dir}/curated"
    site = read_table(spark, base, SITE_PLAYTIME)
    ds.merge_latest(spark, site.where("title_id < 6"), table)
    before = ds.read_curated(spark, table).toPandas()
    with monkeypatch.context() as stop:
        write = ds.write_result
        stop.setattr(ds, "write_result", lambda df, path, *rest: 1 / 0 if path.endswith("/snapshots") else write(df, path, *rest))
        with pytest.raises(ZeroDivisionError):
            ds.merge_latest(spark, site, table)
    assert_same_rows(ds.read_curated(spark, table), before)
    ds.merge_latest(spark, site, table)
    assert_same_rows(ds.read_curated(spark, table), qa.curated_rows(site).toPandas())


def test_small_files_are_merged_together(spark, data_root, split_folder, monkeypatch):
    """Several small files make one micro-batch, so the curated table is written once, with the rows that all files give."""
    merges, merge = [], ds.merge_latest
    monkeypatch.setattr(ds, "merge_latest", lambda *args: merges.append(1) or merge(*args))
    got = streams.streaming_latest_delivery(spark, split_folder)
    assert len(ds.source_files(spark, f"{split_folder}/site_title_playtime.parquet")) > 1 == len(merges)
    assert_same_rows(got, qa.curated_rows(read_table(spark, f"{data_root}/odd", SITE_PLAYTIME)).toPandas())
