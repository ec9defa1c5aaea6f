"""Revised rankings, suggested titles and built feature rows against brute force over small made-up tables."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skewlens.plans import feature_build, revisions, suggestions
from skewlens.sources.tables import REGION_PLAYTIME_SCHEMA, SITE_PLAYTIME_SCHEMA, TITLE_FEATURES_SCHEMA

DAYS = (20260901, 20260902, 20260904)


def deliveries(seed=3):
    """Made-up rows: sites deliver on up to four dates, with repeated, restated and unknown minutes."""
    rng, rows = random.Random(seed), []
    for day in DAYS:
        for site in ("a", "b", "c", "d", "e", "f", "g", None):
            for title in rng.sample(range(1, 15), 7):
                at = datetime(2026, 9, day % 100, 23, 59, tzinfo=timezone.utc) + timedelta(days=rng.choice([0, 0, 0, 1, 3, 4]), seconds=rng.choice([0, 90]))
                row = (site, title, rng.randint(0, 300), rng.randint(1, 9), "MX", day, at)
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [("late", 1, None, 1, "MX", DAYS[0], datetime(2026, 9, 9, tzinfo=timezone.utc))]


REGION = [(t, 1000 // t, t, "MX", day) for day in DAYS for t in range(1, 13)]  # titles 13 and 14 are unknown to the region


def title_shares(rows):
    """Summed distinct shares per site and title of one day's (site, title, minutes, rank); None if a minute count is."""
    totals, found = defaultdict(int), defaultdict(lambda: defaultdict(set))
    for site, _, minutes, _ in rows:
        totals[site] += minutes or 0
    for site, title, minutes, rank in rows:
        found[site][title].add((minutes / totals[site] if minutes is not None and totals[site] else None, rank))
    return {site: {t: None if any(s is None for s, _ in shares) else sum(s for s, _ in shares) for t, shares in titles.items()} for site, titles in found.items()}


def skew(p, q):
    if None in q.values():
        return None
    return sum(v * math.log(v / (0.99 * p.get(t, 0) + 0.01 * v)) for t, v in q.items() if v)


def shares_of_day(rows, day):
    kept = [r[:4] for r in rows if r[0] is not None and r[5] == day and r[1] <= 12]
    return title_shares(kept + [("benchmark", t, m, r) for t, m, r, _, d in REGION if d == day])


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_each_revision_is_the_ranking_of_what_had_arrived(spark, zone):
    rows = deliveries()
    site, region = spark.createDataFrame(rows, SITE_PLAYTIME_SCHEMA), spark.createDataFrame(REGION, REGION_PLAYTIME_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = revisions.ranking_revisions(site, region).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    lists = defaultdict(dict)
    for r in found:
        lists[r.country_dateint, r.as_of][r.site_q] = r
    expected = {(r[5], r[6].date()) for r in rows if r[0] is not None and r[1] <= 12}
    assert set(lists) == expected
    for (day, as_of), ranked in lists.items():
        shares = shares_of_day([r for r in rows if r[6].date() <= as_of], day)
        skews = {s: skew(shares["benchmark"], q) for s, q in shares.items()}
        order = sorted(skews, key=lambda s: (skews[s] is None, -round(skews[s] or 0, 9), s))
        assert {s: r.position for s, r in ranked.items()} == {s: i for i, s in enumerate(order)}
        assert all(r.skew == (None if skews[s] is None else pytest.approx(skews[s], abs=1e-9)) for s, r in ranked.items())
        places = lambda at: {s: r.position for s, r in lists[day, at].items()}
        settled = all(places(later) == places(as_of) for d, later in lists if d == day and later > as_of)
        assert {r.settled for r in ranked.values()} == {settled}
    assert any(not r.settled for r in found)


def test_no_deliveries_give_no_revisions(spark):
    none = spark.createDataFrame([], SITE_PLAYTIME_SCHEMA)
    assert revisions.ranking_revisions(none, spark.createDataFrame(REGION, REGION_PLAYTIME_SCHEMA)).count() == 0


@pytest.mark.parametrize("neighbours, titles", [(5, 20), (2, 3)])
def test_suggested_titles_match_brute_force(spark, neighbours, titles):
    rows = deliveries(8)
    by_day = {day: shares_of_day(rows, day) for day in DAYS}
    table = spark.createDataFrame([("MX", d, s, t, v) for d, sites in by_day.items() for s, q in sites.items() for t, v in q.items()],
                                  "country_iso_code string, country_dateint int, steering_site_name string, title_id long, share double")
    found = {(r.country_dateint, r.steering_site_name, r.title_id): r for r in suggestions.with_next_share(suggestions.suggested_titles(table, neighbours, titles), table).collect()}
    expected = {}
    for day, shares in by_day.items():
        sites = {s: q for s, q in shares.items() if s != "benchmark" and None not in q.values()}
        for site, own in sites.items():
            near = sorted((s for s in sites if s != site), key=lambda s: (round(skew(own, sites[s]), 9), s))[:neighbours]
            scores = {t: sum(sites[s].get(t, 0) for s in near) / len(near) for s in near for t, v in sites[s].items() if v and not own.get(t)}
            later = next((d for d in DAYS if d > day and site in by_day[d]), None)
            for i, t in enumerate(sorted(scores, key=lambda t: (-round(scores[t], 9), t))[:titles]):
                expected[day, site, t] = (i + 1, pytest.approx(scores[t]), sum(bool(sites[s].get(t)) for s in near), later and by_day[later][site].get(t, 0.0))
    assert expected and {k: (r.position, r.score, r.n_neighbours, r.next_share and pytest.approx(r.next_share)) for k, r in found.items()} == expected


def test_built_features_use_what_was_known_by_the_day(spark):
    """Made-up titles: each feature row's id columns tell which row was taken."""
    def feature(title, site, day, mark, country="MX"):
        values = {"title_id": title, "steering_site_name": site, "country_dateint": day, "country_iso_code": country, "show_title_id": mark, "days_since_launch_date": mark}
        return tuple(values.get(c) for c in TITLE_FEATURES_SCHEMA.fieldNames())

    features = spark.createDataFrame([feature(1, "b", 20260830, 10), feature(1, "a", 20260830, 11), feature(1, "a", 20260902, 12), feature(1, "B", 20260902, 13),
                                      feature(2, "a", 20260903, 20), feature(3, "a", 20260901, 30, "BR")], TITLE_FEATURES_SCHEMA)
    delivered = spark.createDataFrame([(t, s, "MX", d, m) for t, s, d, m in [
        (1, "a", 20260829, 5), (1, "a", 20260901, 6), (1, "x", 20260902, 7), (1, "a", 20260905, 0), (1, "b", 20260905, None), (2, "a", 20260902, 8), (2, "a", 20260903, 9),
        (3, "a", 20260903, 9)]], "title_id long, steering_site_name string, country_iso_code string, country_dateint int, playtime_minutes_steered long")
    sites = spark.createDataFrame([("a", "US")], "steering_site_name string, site_country_iso_code string")
    clusters = spark.createDataFrame([("MX", 20260905, "a", 4)], "country_iso_code string, country_dateint int, steering_site_name string, cluster_index int")
    built = feature_build.build_features(delivered, features, sites, clusters)
    found = {(r.title_id, r.steering_site_name, r.country_dateint): (r.reason, r.show_title_id, r.days_since_launch_date, r.site_country_iso_code, r.cluster_index)
             for r in built.collect()}
    unknown = "title not known by that day"
    assert found == {
        (1, "a", 20260829): (unknown, None, None, "US", None), (1, "a", 20260901): (None, 11, 13, "US", None), (1, "x", 20260902): (None, 13, 13, None, None),
        (1, "a", 20260905): (None, 13, 16, "US", 4), (1, "b", 20260905): ("no minutes", 13, 16, None, None), (2, "a", 20260902): (unknown, None, None, "US", None),
        (2, "a", 20260903): (None, 20, 20, "US", None), (3, "a", 20260903): (unknown, None, None, "US", None)}
    assert built.where(F.col("playtime_minutes_steered") == 0).count() == 1
