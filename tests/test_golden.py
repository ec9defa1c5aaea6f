"""Golden divergences and edge cases on small tables built by the test."""

import math

import pytest
from pyspark.sql import functions as F

from skewlens.operators import divergence as dv
from skewlens.operators import ranking as rk
from skewlens.operators import shares as sh
from skewlens.sources.tables import REGION_PLAYTIME_SCHEMA, SITE_PLAYTIME_SCHEMA

KEYS = list(sh.SNAPSHOT)
SITES = ["A", "B", "C", "D", "benchmark"]
# minutes per title 1, 2, 3; None means the site has no row
MINUTES = {"A": [50, 30, 20], "B": [20, 30, 50], "C": [100, None, None], "D": [None, 50, 50]}
REGION = [170, 110, 120]
# skew(p, q) with alpha 0.99 and floor-rule KL(p, q), rows p and columns q in SITES order
SKEW = [[0, 0.268647, 0.683197, 0.702792, 0.028012],
        [0.268647, 0, 1.570217, 0.252091, 0.139854],
        [1.958518, 3.363855, 0, 4.605170, 2.286766],
        [1.968485, 0.768989, 4.605170, 0, 1.641987],
        [0.025783, 0.128229, 0.842227, 0.546935, 0]]
KL = [[0, 0.274887, -0.693147, -0.794651, 0.026270],
      [0.274887, 0, -1.609438, -0.255413, 0.130762],
      [0.693147, 1.609438, 0, None, 0.855666],
      [0.713558, 0.255413, None, 0, 0.554331],
      [0.028641, 0.143177, -0.855666, -0.571734, 0]]


def _tables(spark, minutes=MINUTES, region=REGION, extra_site_rows=()):
    site_rows = []
    for site, values in minutes.items():
        for t, m in enumerate(values, start=1):
            if m is not None:
                site_rows.append((site, t, m, t, "XX", 20260101, None))
    site_rows += list(extra_site_rows)
    region_rows = [(t, m, t, "XX", 20260101) for t, m in enumerate(region, start=1)]
    return (spark.createDataFrame(site_rows, SITE_PLAYTIME_SCHEMA),
            spark.createDataFrame(region_rows, REGION_PLAYTIME_SCHEMA))


def _pairs(spark, **kw):
    site, region = _tables(spark, **kw)
    shares = sh.snapshot_title_shares(site, region)
    return dv.pair_divergence(shares, KEYS, sh.SITE, sh.TITLE, "share", 0.99, ("skew", "kl", "kl_strict"))


def test_golden_skew_and_kl(spark):
    got = {(r.site_p, r.site_q): r for r in _pairs(spark).collect()}
    assert len(got) == 25
    for i, p in enumerate(SITES):
        for j, q in enumerate(SITES):
            r = got[(p, q)]
            assert r.skew == pytest.approx(SKEW[i][j], abs=1e-6)
            if KL[i][j] is None:
                assert r.kl is None
            else:
                assert r.kl == pytest.approx(KL[i][j], abs=1e-6)


def test_explicit_zero_equals_missing_row(spark):
    zeros = {k: [0 if v is None else v for v in vals] for k, vals in MINUTES.items()}
    a = {(r.site_p, r.site_q): (r.skew, r.kl) for r in _pairs(spark).collect()}
    b = {(r.site_p, r.site_q): (r.skew, r.kl) for r in _pairs(spark, minutes=zeros).collect()}
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or x == pytest.approx(y, abs=1e-12)


def test_strict_kl_is_infinite_when_p_covers_more(spark):
    got = {(r.site_p, r.site_q): r.kl_strict for r in _pairs(spark).collect()}
    assert got[("C", "D")] == math.inf and got[("A", "C")] == math.inf
    assert got[("C", "A")] == pytest.approx(0.693147, abs=1e-6)


def test_ranking_and_index(spark):
    pairs = _pairs(spark)
    ranked = rk.rank_against(pairs, KEYS, "benchmark").orderBy("position").collect()
    assert [r.site_q for r in ranked] == ["C", "D", "B", "A", "benchmark"]
    site, region = _tables(spark)
    index = rk.index_entities(sh.share_table(site, region), KEYS, sh.SITE)
    assert {r.steering_site_name: r.site_index for r in index.collect()} == \
        {"benchmark": 1, "D": 2, "C": 3, "B": 4, "A": 5}


def test_rank_limit_keeps_the_limit(spark):
    site, region = _tables(spark)
    kept = sh.site_rows_on_kept_titles(site, region, rank_limit=2)
    assert sorted({r.title_id for r in kept.collect()}) == [1, 2]
    totals = {r.steering_site_name: r.total_minutes for r in sh.totals_of(kept).collect()}
    assert totals["A"] == 80


def test_repeated_rows_leave_mass_below_one(spark):
    rows = [("S", 1, 10, 1, "XX", 20260101, None), ("S", 1, 10, 1, "XX", 20260101, None),
            ("S", 2, 20, 2, "XX", 20260101, None), (None, 1, 99, 1, "XX", 20260101, None)]
    site = spark.createDataFrame(rows, SITE_PLAYTIME_SCHEMA)
    region = spark.createDataFrame([(1, 5, 1, "XX", 20260101), (2, 4, 2, "XX", 20260101)], REGION_PLAYTIME_SCHEMA)
    got = sorted(r.playtime_minutes_share for r in sh.site_playtime_shares(site, region).collect())
    assert got == [0.25, 0.5]


def test_all_zero_site_gives_null(spark):
    zero = dict(MINUTES, Z=[0, 0, 0])
    got = {(r.site_p, r.site_q): r for r in _pairs(spark, minutes=zero).collect()}
    assert got[("Z", "A")].skew is None and got[("A", "Z")].kl is None
    site, region = _tables(spark, minutes=zero)
    shares = sh.site_playtime_shares(site, region).where("steering_site_name = 'Z'").collect()
    assert len(shares) == 3 and all(r.playtime_minutes_share is None for r in shares)


def test_replace_zeroes(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 2.0), ("g", 5.0), ("h", 0.0), ("h", None)], "k string, v double")
    got = sorted((r.k, r.v, r.filled) for r in dv.replace_zeroes(df, "v", ["k"]).collect()
                 if r.v is not None)
    assert got == [("g", 0.0, 2.0), ("g", 2.0, 2.0), ("g", 5.0, 5.0), ("h", 0.0, None)]


def test_pair_coverage_of_upper_triangle(spark):
    site, region = _tables(spark)
    shares = sh.share_table(site, region)
    index = rk.index_entities(shares, KEYS, sh.SITE)
    points = rk.pair_points(_pairs(spark), index, KEYS, sh.SITE, "skew").where("p_index < q_index")
    got = {(r.side, r.steering_site_name, r.site_index) for r in rk.pair_coverage(points, index, KEYS, sh.SITE).collect()}
    assert got == {("p", "A", 5), ("q", "benchmark", 1)}


def test_skew_matrix_layout(spark):
    site, region = _tables(spark)
    index = rk.index_entities(sh.share_table(site, region), KEYS, sh.SITE)
    matrix = {r.site_p: (r.p_index, r.values) for r in
              rk.divergence_matrix(_pairs(spark), index, KEYS, sh.SITE, "skew").collect()}
    order = ["benchmark", "D", "C", "B", "A"]
    p_index, values = matrix["A"]
    assert p_index == 5
    assert values == pytest.approx([SKEW[0][SITES.index(q)] for q in order], abs=1e-6)


def test_scalar_rules(spark):
    from skewlens.functions.scalar import flag_title_type, log_target
    df = spark.createDataFrame([("SERIES CHILD", 0.0), ("MOVIE", 1.0), (None, 0.5)], "t string, m double")
    got = [(r.f, r.l) for r in df.select(flag_title_type("t").alias("f"), log_target("m").alias("l")).collect()]
    assert got[0] == (0, 0.0) and got[1] == (1, 0.0)
    assert got[2][0] == 1 and got[2][1] == pytest.approx(-0.693147, abs=1e-6)


def test_salting_hot_titles_keeps_results(spark, monkeypatch):
    before = {(r.site_p, r.site_q): (r.skew, r.kl) for r in _pairs(spark).collect()}
    monkeypatch.setattr(dv, "HOT_ITEM_ENTITIES", 1)
    p, q, extra = dv.salt_hot_items(
        spark.createDataFrame([("k", 1, "A", 0.5), ("k", 1, "B", 0.5)], "g string, t int, site_p string, _p double"),
        spark.createDataFrame([("k", 1, "A", 0.5), ("k", 1, "B", 0.5)], "g string, t int, site_q string, _q double"),
        ["g", "t"], "site_p", hot_entities=1)
    assert extra == ["_block"] and q.count() == 4 and p.join(q, ["g", "t", "_block"]).count() == 4
    site, region = _tables(spark)
    shares = sh.snapshot_title_shares(site, region)
    pairs = dv.pair_divergence(shares, KEYS, sh.SITE, sh.TITLE, "share", 0.99, ("skew", "kl"))
    after = {(r.site_p, r.site_q): (r.skew, r.kl) for r in pairs.collect()}
    for k, (s0, k0) in before.items():
        assert after[k][0] == pytest.approx(s0, abs=1e-12)
        assert (after[k][1] is None and k0 is None) or after[k][1] == pytest.approx(k0, abs=1e-12)


def _brute_skew(p, q, alpha=0.99):
    return sum(qi * math.log(qi / (alpha * pi + (1 - alpha) * qi)) for pi, qi in zip(p, q) if qi > 0)


def test_provider_pooled_skew(spark):
    # made-up directory: A and B share provider P1; E has no directory row and
    # must be left out; the repeated row of A counts its minutes twice
    extra = [("E", 1, 999, 1, "XX", 20260101, None), ("A", 3, 20, 3, "XX", 20260101, None)]
    site, region = _tables(spark, extra_site_rows=extra)
    directory = spark.createDataFrame([("A", "P1"), ("B", "P1"), ("C", "P2"), ("D", "P3")],
                                      "steering_site_name string, provider_name string")
    rows = sh.site_rows_on_kept_titles(site, region)
    shares = sh.pooled_title_shares(rows, directory, sh.SITE, "provider_name")
    pairs = dv.pair_divergence(shares, KEYS, "provider_name", sh.TITLE, "share", 0.99, ("skew",),
                               p_name="provider_p", q_name="provider_q")
    pooled = {"P1": [70, 60, 90], "P2": [100, 0, 0], "P3": [0, 50, 50]}
    dist = {k: [m / sum(v) for m in v] for k, v in pooled.items()}
    got = {(r.provider_p, r.provider_q): r.skew for r in pairs.collect()}
    assert set(got) == {(p, q) for p in dist for q in dist}
    for (p, q), v in got.items():
        assert v == pytest.approx(_brute_skew(dist[p], dist[q]), abs=1e-9)
    assert got[("P2", "P3")] == pytest.approx(SKEW[2][3], abs=1e-6)
