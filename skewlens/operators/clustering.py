"""k-means for every group (snapshot) at once, as Spark iterations.

Each Lloyd step is a join of the points to their group's k centres, gathered
as one small array per group, a nearest-centre choice with ``array_min`` over
(distance, cluster) structs (ties go to the lower cluster), and a partial +
final ``avg`` per (group, cluster).  No group is ever gathered into one task
for the iteration itself, and the centres table, k rows per group, is
checkpointed each step so the lineage stays short and a lost executor costs
one step at most.

A group of moderate size needs no Spark job per step: in ``converge`` mode,
callers may let groups of up to ``task_points`` points take the same steps
within one task each.  Only their centres come back; all points are then
assigned as above, and larger groups iterate as above.

Two modes:

* ``fixed``: start from k evenly ranked distinct points (or every distinct
  point when there are at most k), run exactly ``steps`` steps, round
  centres to ``round_to`` decimals and leave empty clusters in place.  The
  result is reproducible in any engine.
* ``converge``: the same start, iterated until no centre moves by more than
  rounding noise, however many steps that takes; a group whose centres rest
  takes no part in later steps, so these shrink to the slowest groups; an emptied
  cluster is re-seeded at the point farthest from its centre, and clusters
  are finally numbered by ascending centre.  Every point then lies at least
  as near its own centre as any other and each centre is its members' mean.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlens.session import checkpointed


def _sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _differ(a: Column, b: Column) -> Column:
    return F.abs(a - b) > SAME_CENTRE * F.greatest(F.abs(a), F.abs(b))


def initial_centres(points: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """k evenly ranked distinct points per group: rank floor(j (m-1) / (k-1)) for j = 0..k-1.

    The ranks are found without gathering a group into one task: a range
    partition on (group, point) splits even a hot group over many tasks, each
    task numbers its sorted rows, and per-(group, task) counts, a table of at
    most groups + tasks rows, give each piece its offset within the group.
    """
    group = list(group)
    distinct = points.select(*group, "_x").distinct()
    parted = checkpointed(distinct.repartitionByRange(*group, "_x").sortWithinPartitions(*group, "_x")
                          .select(*group, "_x", F.spark_partition_id().alias("_p"),
                                  F.monotonically_increasing_id().alias("_i")))
    before = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (parted.groupBy(*group, "_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_i0"))
              .select(*group, "_p", "_i0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                      F.sum("_n").over(Window.partitionBy(*group)).alias("_m")))
    ranked = parted.join(pieces, [*group, "_p"]).select(
        *group, "_x", (F.col("_i") - F.col("_i0") + F.col("_off")).alias("_r"), "_m")
    # With m > k the k start ranks are distinct, so rank r starts cluster
    # j = ceil(r (k-1) / (m-1)) exactly when floor(j (m-1) / (k-1)) == r.
    j = F.expr(f"(_r * {k - 1} + _m - 2) div (_m - 1)")
    cluster = F.when(F.col("_m") <= k, F.col("_r")).otherwise(j)
    starts = ranked.withColumn("cluster", cluster).where(
        (F.col("_m") <= k) | (F.expr(f"(cluster * (_m - 1)) div {k - 1}") == F.col("_r")))
    return starts.select(*group, F.col("cluster").cast("int").alias("cluster"), F.col("_x").alias("_c"))


BROADCAST_CENTRE_ROWS = 200_000
POINT_BLOCKS = 64
#: A centre whose coordinates change by less than this share has not moved: sums of doubles differ that much by their order.
SAME_CENTRE = 1e-12


#: Points of one group that a single task takes, as about 100 bytes each.
TASK_POINTS = 2_000_000


def _nearest(cols: list[np.ndarray], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centre (ties go to the lower cluster), and its squared distances to that and to the next one."""
    own = np.zeros(len(cols[0]), np.int64)
    best, second = np.full(len(own), np.inf), np.full(len(own), np.inf)
    for j, centre in enumerate(centres):
        d = sum((col - c) ** 2 for col, c in zip(cols, centre))
        nearer = d < best
        second = np.where(nearer, best, np.minimum(second, d))
        own[nearer], best = j, np.minimum(best, d)
    return own, best, second


def _resting_centres(x: np.ndarray, k: int, max_iter: int) -> np.ndarray | None:
    """Centres at a fixed point of one group's points, from the same start and by the same steps as larger groups take.

    A point is compared with the centres again only if these have moved so far
    that another one may be nearer (Hamerly's bounds).  None if ``max_iter``
    steps do not suffice.
    """
    ranked = x[np.lexsort(x.T[::-1])]
    distinct = ranked[np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)])]
    if len(distinct) <= k:
        return distinct
    centres = distinct[np.arange(k) * (len(distinct) - 1) // (k - 1)]
    cols = [np.ascontiguousarray(c) for c in x.T]
    own, near, next_near = np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.zeros(len(x))
    for _ in range(max_iter):
        unsure = np.flatnonzero(near * (1 + 1e-9) + 1e-9 >= next_near)
        own[unsure], best, second = _nearest([c[unsure] for c in cols], centres)
        near[unsure], next_near[unsure] = np.sqrt(best), np.sqrt(second)
        sizes = np.bincount(own, minlength=k)
        sums = np.column_stack([np.bincount(own, weights=c, minlength=k) for c in cols])
        new = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if (sizes == 0).any():
            away = sum((c - centres[own, i]) ** 2 for i, c in enumerate(cols))
            new[np.argmin(sizes > 0)] = max(map(tuple, x[away == away.max()]))
        if not (np.abs(new - centres) > SAME_CENTRE * np.maximum(np.abs(new), np.abs(centres))).any():
            return centres
        moved = np.sqrt(((new - centres) ** 2).sum(axis=1))
        near += moved[own]
        next_near -= moved.max()
        centres = new
    return None


def centres_by_task(points: DataFrame, group: Sequence[str], dims: int, k: int, max_iter: int) -> DataFrame:
    """The resting centres of each group, found by one task per group; a group without any gets one row with a NULL centre."""
    group = list(group)
    schema = T.StructType([*(points.schema[g] for g in group), T.StructField("cluster", T.IntegerType()), T.StructField("_c", T.ArrayType(T.DoubleType()))])

    def solve(key, table):
        x = np.column_stack([table.column(f"_x{i}").to_numpy() for i in range(dims)])
        centres = _resting_centres(x, k, max_iter)
        found = [None] if centres is None else centres.tolist()
        keys = [pa.array([v.as_py()] * len(found), v.type) for v in key]
        return pa.table([*keys, pa.array(range(len(found)), pa.int32()), pa.array(found, pa.list_(pa.float64()))], names=schema.fieldNames())

    flat = points.select(*group, *(F.col("_x")[i].alias(f"_x{i}") for i in range(dims)))
    return flat.groupBy(*group).applyInArrow(solve, schema)


def assign(points: DataFrame, centres: DataFrame, group: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Attach the nearest centre's cluster and the squared distance to it.

    With ``broadcast`` the centres (one small array per group) are shipped to
    every task, so the points are never shuffled; callers set it only after
    checking that groups × k is below :data:`BROADCAST_CENTRE_ROWS`.  Otherwise
    each group's points are spread over :data:`POINT_BLOCKS` blocks, to each of
    which its centres are copied.
    """
    group = list(group)
    packed = centres.groupBy(*group).agg(F.collect_list(F.struct("cluster", "_c")).alias("_cs"))
    if broadcast:
        packed, spread, by = F.broadcast(packed), points, group
    else:
        packed = packed.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(POINT_BLOCKS - 1))))
        spread, by = points.withColumn("_block", F.pmod(F.hash("_x"), F.lit(POINT_BLOCKS))), [*group, "_block"]
    best = F.array_min(F.transform("_cs", lambda c: F.struct(_sq_distance(c["_c"], F.col("_x")).alias("d"),
                                                            c["cluster"].alias("cluster"))))
    return (spread.join(packed, by).withColumn("_best", best)
            .select(*[c for c in points.columns], F.col("_best.cluster").alias("cluster"),
                    F.col("_best.d").alias("_d")))


def _means(assigned: DataFrame, group: Sequence[str], dims: int, round_to: int | None) -> DataFrame:
    aggs = [F.avg(F.col("_x")[i]).alias(f"_m{i}") for i in range(dims)]
    means = assigned.groupBy(*group, "cluster").agg(*aggs)
    coords = [F.round(F.col(f"_m{i}"), round_to) if round_to is not None else F.col(f"_m{i}") for i in range(dims)]
    return means.select(*group, "cluster", F.array(*coords).alias("_new"))


def grouped_kmeans(points: DataFrame, group: Sequence[str], features: Sequence[str], k: int,
                   mode: str = "converge", steps: int = 20, max_iter: int = 10_000,
                   round_to: int | None = 9, task_points: int = 0) -> DataFrame:
    """Cluster each group's points; returns ``points`` with ``cluster`` added.

    ``features`` are numeric columns, combined into one point; rows with a
    NULL feature must be removed beforehand.  In ``fixed`` mode features and
    centres are rounded to ``round_to`` decimals.  ``converge`` mode returns a
    fixed point, or raises an error after ``max_iter`` steps without one; there,
    groups of at most ``task_points`` points take their steps in one task each.
    """
    if mode not in ("fixed", "converge"):
        raise ValueError("mode must be 'fixed' or 'converge'")
    if k < 2:
        raise ValueError("k must be at least 2")
    group = list(group)
    dims = len(features)
    fixed = mode == "fixed"
    coords = [F.col(c).cast("double") for c in features]
    if fixed and round_to is not None:
        coords = [F.round(c, round_to) for c in coords]
    pts = checkpointed(points.withColumn("_x", F.array(*coords)))
    moving, resting = pts, None
    if task_points and not fixed:
        sizes = checkpointed(pts.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")))
        resting = checkpointed(centres_by_task(pts.join(sizes.where(F.col("_n") <= task_points), group, "left_semi"), group, dims, k, max_iter))
        if not resting.where("_c IS NULL").isEmpty():
            raise RuntimeError(f"k-means has not reached a fixed point after {max_iter} steps")
        large = sizes.where(F.col("_n") > task_points)
        if large.isEmpty():
            return _numbered(pts, resting, group, resting.count() <= BROADCAST_CENTRE_ROWS)
        moving = checkpointed(pts.join(large, group, "left_semi"))
    centres = checkpointed(initial_centres(moving, group, k))
    small = centres.count() + (resting.count() if resting else 0) <= BROADCAST_CENTRE_ROWS
    if fixed:
        for _ in range(steps):
            assigned = assign(pts, centres, group, small)
            new = _means(assigned, group, dims, round_to)
            centres = checkpointed(centres.join(new, [*group, "cluster"], "left")
                                   .select(*group, "cluster", F.coalesce("_new", "_c").alias("_c")))
        final = assign(pts, centres, group, small) if steps == 0 else assigned
        return final.drop("_x", "_d")

    n_distinct = checkpointed(moving.select(*group, "_x").distinct().groupBy(*group)
                              .agg(F.count(F.lit(1)).alias("_m")))
    centres = centres.withColumn("_active", F.lit(True))
    n_moving = n_active = n_distinct.count()
    for _ in range(max_iter):
        active = centres.where("_active").drop("_active")
        if 2 * n_active <= n_moving:
            moving, n_moving = checkpointed(moving.join(active.select(*group).distinct(), group, "left_semi")), n_active
        assigned = assign(moving, active, group, small).persist()
        new = _means(assigned, group, dims, None)
        moved = active.join(new, [*group, "cluster"], "left").select(
            *group, "cluster", F.coalesce("_new", "_c").alias("_c"), F.col("_new").isNull().alias("_empty"))
        moved = _reseed_empty(moved, assigned, group, n_distinct)
        moved = (moved.join(active.withColumnRenamed("_c", "_old"), [*group, "cluster"])
                 .withColumn("_moved", F.exists(F.zip_with("_c", "_old", _differ), lambda d: d)))
        moved = moved.select(*group, "cluster", "_c", F.max("_moved").over(Window.partitionBy(*group)).alias("_active"))
        centres = checkpointed(moved.unionByName(centres.where("NOT _active")))
        assigned.unpersist()
        n_active = centres.where("_active").select(*group).distinct().count()
        if n_active == 0:
            break
    else:
        raise RuntimeError(f"k-means has not reached a fixed point after {max_iter} steps")
    centres = centres.drop("_active")
    return _numbered(pts, centres.unionByName(resting) if resting else centres, group, small)


def _numbered(points: DataFrame, centres: DataFrame, group: list[str], small: bool) -> DataFrame:
    """The points with their nearest centre's number, counted by ascending centre."""
    final = assign(points, centres, group, small)
    order = Window.partitionBy(*group).orderBy("_c")
    numbering = centres.select(*group, "cluster", (F.row_number().over(order) - 1).cast("int").alias("_n"))
    return (final.join(numbering, [*group, "cluster"])
            .withColumn("cluster", F.col("_n")).drop("_n", "_x", "_d"))


def _reseed_empty(moved: DataFrame, assigned: DataFrame, group: Sequence[str], n_distinct: DataFrame) -> DataFrame:
    """Move the lowest-numbered empty cluster of each group to the point farthest from its centre."""
    group = list(group)
    empty = (moved.where("_empty").groupBy(*group).agg(F.min("cluster").alias("_target"))
             .join(n_distinct, group)
             .join(moved.where(~F.col("_empty")).groupBy(*group).agg(F.count(F.lit(1)).alias("_live")), group)
             .where(F.col("_live") < F.col("_m")))
    far = assigned.groupBy(*group).agg(F.max_by("_x", F.struct("_d", "_x")).alias("_far"))
    repl = empty.join(far, group).select(*group, F.col("_target").alias("cluster"), "_far")
    return (moved.join(repl, [*group, "cluster"], "left")
            .select(*group, "cluster", F.coalesce("_far", "_c").alias("_c")))


def centroids(assigned: DataFrame, group: Sequence[str], features: Sequence[str], names: Sequence[str],
              count_name: str) -> DataFrame:
    """Centre (member mean per feature) and size of each cluster."""
    return assigned.groupBy(*group, "cluster").agg(
        *[F.avg(c).alias(n) for c, n in zip(features, names)], F.count(F.lit(1)).alias(count_name))
