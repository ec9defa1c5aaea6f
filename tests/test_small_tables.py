"""Similarity and quality queries on small made-up tables, with values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from skewlens.functions import scalar
from skewlens.operators import divergence as dv
from skewlens.operators import features as fe
from skewlens.operators import quality as q
from skewlens.operators import shares as sh
from skewlens.plans import quality, similarity
from skewlens.sources.tables import REGION_PLAYTIME_SCHEMA, SITE_PLAYTIME_SCHEMA, STEERING_SITES_SCHEMA

DAYS = (20260901, 20260902)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Region: titles 1 and 2 share MX's viewing 3 : 1 on both days.  Site a has the same shares on day 1 and the
    reverse on day 2; site b watches only title 2 and is busiest; title 9 is unknown to the region."""
    folder = str(tmp_path_factory.mktemp("small"))
    site = [("a", 1, 30, 1, "MX", DAYS[0]), ("a", 2, 10, 2, "MX", DAYS[0]), ("a", 9, 99, 1, "MX", DAYS[0]), ("b", 2, 200, 1, "MX", DAYS[0]),
            ("a", 1, 10, 2, "MX", DAYS[1]), ("a", 2, 30, 1, "MX", DAYS[1]), ("b", 2, 200, 1, "MX", DAYS[1])]
    region = [(title, minutes, rank, "MX", day) for day in DAYS for title, minutes, rank in ((1, 300, 1), (2, 100, 2))]
    spark.createDataFrame([(*r, None) for r in site], SITE_PLAYTIME_SCHEMA).write.parquet(f"{folder}/site_title_playtime.parquet")
    spark.createDataFrame(region, REGION_PLAYTIME_SCHEMA).write.parquet(f"{folder}/region_title_playtime.parquet")
    spark.createDataFrame([(s, "net", "MX", "edge", 1.0, None, None) for s in "ab"], STEERING_SITES_SCHEMA).write.parquet(f"{folder}/steering_sites.parquet")
    return folder


def skew(q_shares, p_shares, alpha=0.99):
    return sum(b * math.log(b / (alpha * a + (1 - alpha) * b)) for a, b in zip(p_shares, q_shares) if b)


def test_ranking_against_the_benchmark(spark, base):
    found = {(r.country_dateint, r.site_q): (r.skew, r.position) for r in similarity.rank_against_benchmark(spark, base).collect()}
    assert found[DAYS[0], "a"][0] == pytest.approx(0, abs=1e-12)
    assert found[DAYS[0], "b"] == (pytest.approx(skew((0, 1), (0.75, 0.25))), 0)
    assert found[DAYS[1], "a"][0] == pytest.approx(skew((0.25, 0.75), (0.75, 0.25)))
    one_day = similarity.rank_against_benchmark(spark, base, "MX", DAYS[1]).collect()
    assert {(r.country_dateint, r.site_q): (r.skew, r.position) for r in one_day} == {k: v for k, v in found.items() if k[0] == DAYS[1]}


def test_day_over_day_and_busiest_site(spark, base):
    moved = {r.steering_site_name: r.asDict() for r in similarity.site_day_over_day_skew(spark, base).collect() if r.steering_site_name in "ab"}
    values = {site: [v for k, v in row.items() if "skew" in k][0] for site, row in moved.items()}
    assert values["b"] == pytest.approx(0, abs=1e-12) and values["a"] == pytest.approx(skew((0.25, 0.75), (0.75, 0.25)))
    assert "b" in {v for r in similarity.busiest_site(spark, base).collect() for v in r}


def test_aligned_shares_of_one_pair(spark, base):
    found = similarity.aligned_pair_shares(spark, base, "MX", DAYS[0], "a", "b").collect()
    assert {r.title_id: (r.p_share, r.q_share) for r in found} == {1: (0.75, 0.0), 2: (0.25, 1.0)}


def test_country_and_day_reach_the_scans(spark, base):
    site, region = similarity._site(spark, base), similarity._region(spark, base)
    assert len(similarity.snapshot_title_shares(spark, base, country="MX", dateint=DAYS[0]).select("country_dateint").distinct().collect()) == 1
    plan = sh.snapshot_title_shares(site.where("country_dateint = 20260901"), region.where("country_dateint = 20260901"))._jdf.queryExecution().toString()
    assert plan.count("EqualTo(country_dateint,20260901)") >= 2


def test_written_tables_are_replaced(spark, base):
    for query in (similarity.share_table, similarity.pairwise_divergence):
        first = sorted(map(str, query(spark, base).collect()))
        assert first and sorted(map(str, query(spark, base).collect())) == first


def test_ratio_is_zero_where_the_second_share_is(spark):
    shares = spark.createDataFrame([("g", "a", 1, None), ("g", "a", 2, 1.0), ("g", "b", 2, 0.5)], "g string, s string, t int, share double")
    found = {(r.site_p, r.site_q, r.t): r.ratio for r in dv.pair_item_ratios(shares, ["g"], "s", "t").collect()}
    assert found["a", "b", 1] == 0 and found["b", "a", 1] is None and found["a", "b", 2] == 2


def test_ratios_of_all_pairs_are_formed_without_shuffling_them(spark, monkeypatch):
    monkeypatch.setattr(dv, "FIRST_SIDES", 2)
    held = {"a": {1: 0.5, 2: 0.5}, "b": {2: 0.2, 3: 0.8}, "c": {4: 1.0}, "d": {1: 0.0, 3: 1.0}, "e": {2: 1.0}}
    shares = spark.createDataFrame([("g", s, t, x) for s, of in held.items() for t, x in of.items()], "g string, s string, t int, share double")
    expected = {}
    for p, q in ((p, q) for p in held for q in held):
        ratios = {t: held[p].get(t, 0.0) / held[q][t] if held[q].get(t) else 0.0 for t in held[p].keys() | held[q].keys()}
        least = min((r for r in ratios.values() if r), default=None)
        expected |= {(p, q, t): (r, r or least) for t, r in ratios.items()}
    ratios = dv.pair_item_ratios(shares, ["g"], "s", "t")
    found = ratios.collect()
    assert len(found) == len(expected) and {(r.site_p, r.site_q, r.t): (r.ratio, r.filled) for r in found} == expected
    plan = ratios._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")


def test_anchored_pairs_copy_no_side(spark, monkeypatch):
    monkeypatch.setattr(dv, "HOT_ITEM_ENTITIES", 2)
    shares = spark.createDataFrame([("g", f"s{i}", t, (i + t) / 10) for i in range(8) for t in (1, 2)], "g string, s string, t int, share double")
    anchors = spark.createDataFrame([("g", "s0")], "g string, site_p string")
    every = dv.pair_divergence(shares, ["g"], "s", "t")
    anchored = dv.pair_divergence(shares, ["g"], "s", "t", anchors=anchors)
    assert "_block" in every._jdf.queryExecution().toString() and "_block" not in anchored._jdf.queryExecution().toString()
    assert sorted(map(str, anchored.collect())) == sorted(map(str, every.where("site_p = 's0'").collect()))


def test_profiles_count_stored_columns_and_empty_tables(spark, base, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wide"))
    for name in ("site_title_playtime", "region_title_playtime", "steering_sites"):
        spark.read.parquet(f"{base}/{name}.parquet").withColumn("undeclared", F.lit(1)).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], "title_id long").write.parquet(f"{folder}/title_features.parquet")
    found = {r.table_name: (r.n_rows, r.n_columns) for r in quality.table_profile(spark, folder).collect()}
    assert found == {"site_title_playtime": (7, 8), "region_title_playtime": (4, 6), "steering_sites": (2, 8), "title_features": (0, 1)}
    audit = q.duplicate_row_audit({"none": (spark.createDataFrame([], "k int, v int"), ["k"])}).first()
    assert tuple(audit) == ("none", 0, 0, 0)


def test_scalar_functions_and_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, True), (1.0, 0.0, None), (None, 0.0, False)], "a double, b double, f boolean")
    assert [r[0] for r in df.select(scalar.safe_ratio("a", "b")).collect()] == [0.5, 0.0, 0.0]
    assert df.select(scalar.mix("a", "b", 0.75)).first()[0] == 1.25
    assert [r.f for r in scalar.bool_to_int(df, ["f"]).collect()] == [1, None, 0]
    shares = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "steering_site_name string, title_id int")
    assert [tuple(r) for r in sh.order_shares(shares).collect()] == [("b", 2), ("b", 1), ("a", 1)]


def test_kept_titles_and_share_vectors(spark, base):
    assert {(r.title_id, r.country_dateint) for r in similarity.top_ranked_titles(spark, base, rank_limit=1).collect()} == {(1, d) for d in DAYS}
    vector = {(r.country_dateint, r.title_id): r.share for r in similarity.site_share_vector(spark, base, "a").collect()}
    assert vector == {(DAYS[0], 1): 0.75, (DAYS[0], 2): 0.25, (DAYS[1], 1): 0.25, (DAYS[1], 2): 0.75}
    assert {r.mass for r in similarity.share_mass_check(spark, base).collect()} == {1.0}
    coverage = {(r.steering_site_name, r.country_dateint): r.coverage for r in similarity.title_coverage_by_site(spark, base).collect()}
    assert coverage == {("a", DAYS[0]): 1.0, ("a", DAYS[1]): 1.0, ("b", DAYS[0]): 0.5, ("b", DAYS[1]): 0.5}


def test_rankings_name_the_least_and_the_most_similar(spark, base):
    assert {(r.country_dateint, r.site_q) for r in similarity.top_divergent_sites(spark, base, k=1).collect()} == {(d, "b") for d in DAYS}
    nearest = {(r.country_dateint, r.site_p): r.site_q for r in similarity.nearest_sites(spark, base, k=1).collect()}
    assert nearest[DAYS[0], "a"] == "benchmark" and nearest[DAYS[1], "b"] == "a"
    trend = {(r.steering_site_name, r.country_dateint): (r.prev_dateint, r.change) for r in similarity.daily_skew_trend(spark, base).collect()}
    assert trend["a", DAYS[0]] == (None, None) and trend["a", DAYS[1]] == (DAYS[0], pytest.approx(skew((0.25, 0.75), (0.75, 0.25))))
    summary = {r.country_dateint: (r.n_sites, r.max_skew) for r in similarity.provider_skew_summary(spark, base).collect()}
    assert summary[DAYS[0]] == (2, pytest.approx(skew((0, 1), (0.75, 0.25))))
    ranked = {(r.country_dateint, r.site_q): (r.anchor, r.position) for r in similarity.rank_against_busiest_site(spark, base).collect()}
    assert ranked[DAYS[0], "b"] == ("b", 2) and ranked[DAYS[0], "a"] == ("b", 0)
    moved = similarity.benchmark_day_over_day_skew(spark, base).first()
    assert (moved.country_dateint, moved.prev_dateint, moved.skew) == (DAYS[1], DAYS[0], pytest.approx(0, abs=1e-12))


def test_sites_are_listed_without_title_shares(spark, base):
    indexed = {(r.country_dateint, r.steering_site_name): r.site_index for r in similarity.site_index(spark, base).collect()}
    assert indexed == {(d, s): i for d in DAYS for i, s in enumerate(("benchmark", "b", "a"), 1)}
    assert similarity.site_pair_grid(spark, base).count() == 18
    assert "collect_set" not in similarity.site_pair_grid(spark, base)._jdf.queryExecution().toString()


def test_too_many_categories_are_refused(spark):
    many = spark.range(3000).selectExpr("cast(id as string) AS genre", "'en' AS language")
    with pytest.raises(ValueError, match="genre"):
        fe.fit_one_hots(many, ["genre", "language"], most_classes=100)
