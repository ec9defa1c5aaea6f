"""Ingest, curated upsert and incremental share table: round trips, reruns and order independence."""

import pytest
from skewlens.plans import quality as qa
from skewlens.sources.tables import (SITE_PLAYTIME,
                                     read_table)
from skewlens.streaming.deliveries import merge_latest, read_curated
from tests.compare import assert_same_rows


def test_curated_upsert_is_order_independent(spark, data_root, scratch_dir):
    site = read_table(spark, f"{data_root}/odd", SITE_PLAYTIME)
    expected = qa.curated_rows(site).toPandas()
    late, early = site.where("ingested_at >= '2026-09-25'"), site.where("ingested_at < '2026-09-25'")
    t1, t2 = f"{scratch_dir}/a", f"{scratch_dir}/b"
    merge_latest(spark, early, t1)
    merge_latest(spark, late, t1)
    merge_latest(spark, late, t2)
    merge_latest(spark, early, t2)
    merge_latest(spark, early, t2)
    assert_same_rows(read_curated(spark, t1), expected)
    assert_same_rows(read_curated(spark, t2), expected)
