"""k-medoids for every group of entities at once, on distances that need not be symmetric.

Each step is a join with the medoids and a minimum per entity, then a sum per
possible medoid within its cluster and a minimum per cluster.  The pair table
is spread over all tasks; only k medoids per group move between steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewlens.session import checkpointed

#: A medoid gives way only to one whose cluster has a lower sum by more than this: sums of doubles differ by their order.
LEAST_GAIN = 1e-10


def assign_to_medoids(pairs: DataFrame, medoids: DataFrame, keys: Sequence[str], p: str, q: str, distance: str) -> DataFrame:
    """(keys, q, medoid): each entity with the medoid that has the least distance to it, ties to the smaller name; a medoid keeps to itself."""
    near = pairs.join(medoids.select(*keys, F.col("medoid").alias(p)), [*keys, p])
    own_first = F.struct((F.col(p) != F.col(q)).alias("other"), F.col(distance).alias("d"), F.col(p).alias("medoid"))
    own = F.struct(F.lit(False).alias("other"), F.lit(0.0).alias("d"), F.col(p).alias("medoid"))
    return near.groupBy(*keys, q).agg(F.min(F.when(F.col(p) == F.col(q), own).otherwise(own_first)).alias("best")).select(*keys, q, "best.medoid")


def grouped_kmedoids(pairs: DataFrame, starts: DataFrame, keys: Sequence[str], p: str = "site_p", q: str = "site_q", distance: str = "skew") -> DataFrame:
    """(keys, q, medoid) of a local optimum, from the ``starts`` (keys, medoid).

    ``pairs`` has the distance of every ordered pair of each group's entities.
    At the end no other member as medoid lowers its cluster's sum of distances
    from the medoid, and no entity is nearer to another cluster's medoid.
    Every change of a medoid lowers the total, so the steps come to an end.
    """
    keys = list(keys)
    medoids = checkpointed(starts.select(*keys, "medoid"))
    while True:
        members = checkpointed(assign_to_medoids(pairs, medoids, keys, p, q, distance))
        within = (pairs.join(members.select(*keys, q, "medoid"), [*keys, q])
                  .join(members.select(*keys, F.col(q).alias(p), F.col("medoid").alias("medoid_p")), [*keys, p]).where("medoid = medoid_p"))
        sums = within.groupBy(*keys, "medoid", p).agg(F.sum(F.when(F.col(p) == F.col(q), 0.0).otherwise(F.col(distance))).alias("total"))
        best = sums.groupBy(*keys, "medoid").agg(F.min(F.struct("total", p)).alias("best"), F.max(F.when(F.col("medoid") == F.col(p), F.col("total"))).alias("now"))
        better = F.col("best.total") < F.col("now") - LEAST_GAIN
        moved = checkpointed(best.select(*keys, F.when(better, F.col(f"best.{p}")).otherwise(F.col("medoid")).alias("medoid"), better.alias("moved")))
        if moved.where("moved").isEmpty():
            return members
        medoids = moved.drop("moved")


def evenly_ranked(entities: DataFrame, keys: Sequence[str], name: str, by: str, k: int) -> DataFrame:
    """(keys, medoid): k entities of each group, or all if there are fewer, at even steps in the order of ``by``."""
    order = Window.partitionBy(*keys).orderBy(by, name)
    ranked = entities.select(*keys, F.col(name).alias("medoid"), (F.row_number().over(order) - 1).alias("rank"), F.count("*").over(Window.partitionBy(*keys)).alias("n"))
    # of n ranks, those at which rank * k / n enters a new whole number
    return ranked.where(f"n <= {k} OR rank = 0 OR (rank * {k}) div n > ((rank - 1) * {k}) div n").select(*keys, "medoid")
