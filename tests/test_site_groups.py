"""Groups of sites, and the parts of a site's skew, against brute force over small made-up tables."""

import math
from collections import defaultdict

import pytest

from skewlens.operators import medoids as md
from skewlens.plans import groups
from skewlens.plans import similarity as sim
from skewlens.session import folder_tag, output_path

DAY = 20260901


@pytest.fixture(scope="module")
def base(small_playtime, tmp_path_factory):
    return small_playtime(str(tmp_path_factory.mktemp("groups")))


@pytest.fixture(scope="module")
def shares(spark, base):
    found = defaultdict(dict)
    for r in sim.snapshot_title_shares(spark, base, country="MX", dateint=DAY).collect():
        if r.steering_site_name != "unknown":
            found[r.steering_site_name][r.title_id] = r.share
    return found


def skew(p, q):
    return sum(v * math.log(v / (0.99 * p.get(t, 0) + 0.01 * v)) for t, v in q.items() if v)


@pytest.mark.parametrize("k", [3, 5, 20])
def test_groups_are_a_local_optimum(spark, base, shares, k):
    rows = groups.site_group_popularity_job(spark, base, k).where(f"country_dateint = {DAY}").collect()
    assert {r.steering_site_name for r in rows} == set(shares) - {"benchmark"}
    medoid = {r.steering_site_name: r.medoid for r in rows}
    members = defaultdict(list)
    for site, m in medoid.items():
        members[m].append(site)
    assert len(members) == min(k, len(rows)) and all(medoid[m] == m for m in members)
    total = {s: t for s, t in ((r.steering_site_name, r.total_minutes) for r in sim.site_kept_totals(spark, base).where(f"country_dateint = {DAY}").collect())}
    for r in rows:
        site, group = r.steering_site_name, members[r.medoid]
        assert r.medoid_skew == pytest.approx(skew(shares[r.medoid], shares[site]), abs=1e-9)
        assert r.region_skew == pytest.approx(skew(shares["benchmark"], shares[site]), abs=1e-9)
        if site != r.medoid:
            assert all(skew(shares[m], shares[site]) >= r.medoid_skew - 1e-9 for m in members)
        cost = lambda m: sum(skew(shares[m], shares[s]) for s in group)
        assert cost(site) >= cost(r.medoid) - 1e-9
        others = [s for s in group if s != site]
        if others:
            weight = sum(total[s] for s in others)
            pooled = {t: sum(total[s] * shares[s].get(t, 0) for s in others) / weight for t in range(1, 14)}
            assert r.group_skew == pytest.approx(skew(pooled, shares[site]), abs=1e-9)
        else:
            assert r.group_skew is None
    written = spark.read.parquet(output_path(spark, "site_groups", folder_tag(base, k))).where(f"country_dateint = {DAY}")
    assert all(v == pytest.approx(1) for v in (r[1] for r in written.groupBy("medoid").sum("share").select("medoid", "sum(share)").collect()))


def test_equal_entities_can_be_medoids(spark):
    pairs = spark.createDataFrame([("g", a, b, 0.0) for a in "abc" for b in "abc"], "g string, site_p string, site_q string, skew double")
    starts = spark.createDataFrame([("g", "a"), ("g", "b")], "g string, medoid string")
    assert sorted(tuple(r) for r in md.grouped_kmedoids(pairs, starts, ["g"]).collect()) == [("g", "a", "a"), ("g", "b", "b"), ("g", "c", "a")]


def test_parts_add_up_to_the_skew(spark, base, shares):
    rows = sim.skew_by_title(spark, base).where(f"country_dateint = {DAY}").collect()
    by_site = defaultdict(list)
    for r in rows:
        by_site[r.steering_site_name].append(r)
    assert set(by_site) == set(shares) - {"benchmark"}
    for site, parts in by_site.items():
        assert {r.title_id: r.site_share for r in parts} == {t: v for t, v in shares[site].items() if v}
        assert sum(r.contribution for r in parts) == pytest.approx(skew(shares["benchmark"], shares[site]), abs=1e-9)
        assert all((r.contribution > 0) == (r.site_share > r.region_share) for r in parts if r.contribution)
        placed = sorted(parts, key=lambda r: r.position)
        assert placed == sorted(parts, key=lambda r: (-round(r.contribution, 9), r.title_id)) and [r.position for r in placed] == list(range(len(parts)))
