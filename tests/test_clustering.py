"""Per-snapshot k-means: the fixed mode against unrolled SQL, the converging mode against its laws."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewlens.operators import clustering as cl


def _check_fixed_point(rows, feats, k):
    groups = defaultdict(list)
    for r in rows:
        groups[r["g"]].append(r)
    for members in groups.values():
        points = [tuple(float(m[f]) for f in feats) for m in members]
        clusters = sorted({m["cluster"] for m in members})
        assert clusters == list(range(len(clusters)))
        assert len(clusters) == min(k, len(set(points)))
        centres = {}
        for c in clusters:
            own = [p for p, m in zip(points, members) if m["cluster"] == c]
            centres[c] = tuple(sum(v) / len(own) for v in zip(*own))
        assert [centres[c] for c in clusters] == sorted(centres[c] for c in clusters)
        for p, m in zip(points, members):
            d = {c: sum((a - b) ** 2 for a, b in zip(p, centres[c])) for c in clusters}
            assert d[m["cluster"]] <= min(d.values()) + 1e-9


def test_converging_mode_reaches_a_fixed_point(spark):
    rows = [("g1", i, v) for i, v in enumerate([0.0, 0.1, 0.2, 1.0, 1.1, 2.0, 2.05, 3.0, 3.3, 4.0, 4.1, 4.2])]
    rows += [("g2", i, v) for i, v in enumerate([1.0, 1.0, 2.0])]
    df = spark.createDataFrame(rows, "g string, id int, x double")
    out = cl.grouped_kmeans(df, ["g"], ["x"], 5, mode="converge").collect()
    _check_fixed_point([r.asDict() for r in out], ["x"], 5)
    g2 = {r.id: r.cluster for r in out if r.g == "g2"}
    assert g2[0] == g2[1] != g2[2]


def test_planted_groups_are_recovered(spark):
    rows = []
    for grp, base in enumerate([0.0, 10.0, 20.0, 30.0, 40.0]):
        rows += [("s", grp * 100 + i, base + i * 0.01) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, id int, x double")
    out = cl.grouped_kmeans(df, ["g"], ["x"], 5, mode="converge").collect()
    assert {r.id: r.cluster for r in out} == {r.id: r.id // 100 for r in out}


def test_initial_centres_are_evenly_ranked_distinct_points(spark):
    # a hot group spread over many range partitions, small groups of at most k
    # distinct points, and repeated points that must count once
    rows = [("hot", float(i % 997), float((i * 7) % 13)) for i in range(5000)]
    rows += [("small", 1.0, 2.0), ("small", 1.0, 2.0), ("small", 0.5, 9.0)]
    rows += [("edge", float(i), 0.0) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(7)
    pts = df.select("g", F.array("a", "b").alias("_x"))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r.g, r.cluster): tuple(r._c) for r in cl.initial_centres(pts, ["g"], 5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for g in ("hot", "small", "edge"):
        distinct = sorted({(a, b) for gg, a, b in rows if gg == g})
        m = len(distinct)
        if m <= 5:
            want.update({(g, j): p for j, p in enumerate(distinct)})
        else:
            want.update({(g, j): distinct[j * (m - 1) // 4] for j in range(5)})
    assert got == want


def test_converging_mode_never_returns_before_a_fixed_point(spark):
    """Ever wider gaps let centres creep: the result is a fixed point, and a limit that is too low is an error."""
    df = spark.createDataFrame([("g", i, float(1.1 ** i)) for i in range(60)], "g string, id int, x double")
    with pytest.raises(RuntimeError, match="fixed point"):
        cl.grouped_kmeans(df, ["g"], ["x"], 5, max_iter=2)
    _check_fixed_point([r.asDict() for r in cl.grouped_kmeans(df, ["g"], ["x"], 5).collect()], ["x"], 5)


def test_rounding_noise_is_no_movement(spark):
    row = spark.sql("SELECT 0.1D + 0.2D AS a, 0.3D AS b, 0.3000001D AS c, 0D AS z").select(
        cl._differ(F.col("a"), F.col("b")), cl._differ(F.col("a"), F.col("c")), cl._differ(F.col("z"), F.col("z"))).first()
    assert tuple(row) == (False, True, False)


def test_centres_reach_every_block_of_points(spark):
    points = spark.range(500).select(F.lit("g").alias("g"), F.array(F.col("id").cast("double")).alias("_x"))
    centres = spark.createDataFrame([("g", 0, [100.0]), ("g", 1, [400.0])], "g string, cluster int, _c array<double>")
    near, split = (cl.assign(points, centres, ["g"], broadcast).select("_x", "cluster") for broadcast in (True, False))
    assert split.count() == 500 and near.exceptAll(split).count() == 0


def test_resting_groups_leave_the_iteration(spark, monkeypatch):
    """Many groups that rest at once and one that takes many steps: later steps see the slow group's points only."""
    rows = [(g, float(x)) for g in range(6) for x in (0, 10, 20, 30, 40)] + [(9, float(i ** 3 % 997)) for i in range(200)]
    seen, assign = [], cl.assign
    monkeypatch.setattr(cl, "assign", lambda points, *rest: seen.append(points.count()) or assign(points, *rest))
    out = cl.grouped_kmeans(spark.createDataFrame(rows, "g int, x double"), ["g"], ["x"], 5).collect()
    assert len(seen) > 3 and seen[0] == seen[-1] == len(rows) and set(seen[1:-1]) == {200}
    _check_fixed_point([r.asDict() for r in out if r.g == 9], ["x"], 5)
    assert all(r.cluster == r.x / 10 for r in out if r.g != 9)


def test_tasks_find_the_clusters_that_spark_steps_find(spark, monkeypatch):
    """Groups within the limit are solved without a Spark job per step, larger ones with; both give the same clusters, also where one empties."""
    rows = [(g, float(i ** 3 % (97 + g)), float((i * 7) % 13)) for g in range(4) for i in range(60 + 100 * (g == 3))]
    rows += [(7, 1.0, 2.0), (7, 1.0, 2.0), (7, 0.5, 9.0)] + [(8, float(1.1 ** i), 0.0) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    want = cl.grouped_kmeans(df, ["g"], ["x", "y"], 5)
    seen, assign = [], cl.assign
    monkeypatch.setattr(cl, "assign", lambda points, *rest: seen.append(points.count()) or assign(points, *rest))
    got = cl.grouped_kmeans(df, ["g"], ["x", "y"], 5, task_points=1000).collect()
    assert seen == [len(rows)] and sorted(got) == sorted(want.collect())
    seen.clear()
    mixed = cl.grouped_kmeans(df, ["g"], ["x", "y"], 5, task_points=100).collect()
    assert set(seen[:-1]) == {160} and seen[-1] == len(rows) and sorted(mixed) == sorted(got)
    _check_fixed_point([r.asDict() for r in got], ["x", "y"], 5)
    with pytest.raises(RuntimeError, match="fixed point"):
        cl.grouped_kmeans(df, ["g"], ["x", "y"], 5, max_iter=2, task_points=1000)


def test_an_emptied_cluster_moves_to_the_farthest_point():
    """Made-up points and starts on which a cluster loses all its points on the way: five clusters remain, at a fixed point."""
    rng = np.random.default_rng(0)
    for _ in range(200):
        x = np.round(rng.normal(size=(14, 2)) ** 3, 1)
        centres = cl._resting_centres(x, 5, 1000)
        own = cl._nearest(list(x.T), centres)[0]
        assert set(own) == set(range(5))
        assert np.allclose(centres, [x[own == j].mean(axis=0) for j in range(5)], rtol=0, atol=1e-9)
