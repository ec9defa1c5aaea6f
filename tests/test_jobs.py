"""Whole jobs: the similarity job's tables agree with the queries, and reruns replace partitions."""

import os

import pytest
from pyspark.sql import functions as F

from skewlens.plans import jobs
from skewlens.plans import similarity as sim
from skewlens.session import folder_tag, output_path
from skewlens.sources.versions import last_version, new_version
from tests.compare import assert_same_rows


def test_written_similarity_tables_follow_their_sources(spark, small_playtime, scratch_dir):
    base = small_playtime(scratch_dir)
    counts = {(r.table_name, r.country_dateint): r.n_rows for r in jobs.site_similarity_job_outputs(spark, base).collect()}
    for day in (20260901, 20260902):
        assert counts["pairs", day] == counts["ranking", day] ** 2 and counts["site_clusters", day] == counts["ranking", day] - 1  # one skew is unknown
    assert_same_rows(jobs.site_similarity_job_shares(spark, base), sim.share_table(spark, base).toPandas())
    assert_same_rows(jobs.site_similarity_job_ranking(spark, base), sim.rank_against_benchmark(spark, base).toPandas())
    assert jobs.site_similarity_job_pair_clusters(spark, base).count() == jobs.site_similarity_job_pairs(spark, base).where("skew IS NOT NULL").count()
    assert jobs.site_similarity_job_site_clusters(spark, base).agg(F.min("cluster"), F.max("cluster")).first()[0] == 0
    small_playtime(scratch_dir, days=(20260902,))  # one day is withdrawn
    assert {r.country_dateint for r in jobs.site_similarity_job_outputs(spark, base).collect()} == {20260902}
    small_playtime(scratch_dir, days=())
    assert jobs.site_similarity_job(spark, base).count() == 0 and jobs.site_similarity_job_outputs(spark, base).count() == 0


def test_one_country_and_day(spark, small_playtime, scratch_dir):
    base = small_playtime(scratch_dir)
    first = jobs.country_day_similarity_job(spark, base, "MX", 20260901)
    expected = {(r.site_q, r.position): r.skew for r in sim.rank_against_benchmark(spark, base, "MX", 20260901).collect()}
    rows = first.collect()
    assert {(r.steering_site_name, r.position): r.skew for r in rows} == pytest.approx(expected)
    assert [r.steering_site_name for r in sorted(rows, key=lambda r: r.site_index)] == sorted((r.steering_site_name for r in rows), reverse=True)
    by_skew = [r.cluster for r in sorted((r for r in rows if r.skew is not None), key=lambda r: r.skew)]
    assert by_skew == sorted(by_skew) and by_skew[0] == 0 and [r.cluster for r in rows if r.skew is None] == [None]
    out = output_path(spark, "country_day_similarity", folder_tag(base))
    other = jobs.country_day_similarity_job(spark, base, "MX", 20260902)
    kept = last_version(spark, f"{out}/MX/20260902")
    with pytest.raises(ZeroDivisionError):  # a stop in the middle of a new version leaves the old one
        new_version(spark, f"{out}/MX/20260901", lambda path: 1 / 0)
    assert sorted(map(str, jobs.country_day_similarity_job(spark, base, "MX", 20260901).collect())) == sorted(map(str, rows))
    assert last_version(spark, f"{out}/MX/20260902") == kept and other.count() > 0
    assert jobs.country_day_similarity_job(spark, base, "XX", 20260901).count() == 0
