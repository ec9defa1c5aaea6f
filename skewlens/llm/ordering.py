"""Documents in ascending id order over many partitions, each of which can see the document that follows it."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(docs: DataFrame, key: str = "doc_id", with_next: bool = False) -> DataFrame:
    """Cut ``docs`` into consecutive ranges of ``key``, one sorted partition each.

    Adds ``block`` (the range, from 0) and ``peek``.  With ``with_next``, the
    first document of each range also ends the range before it, and the very
    first one the last range, marked by ``peek`` = 1; all others have 0.  Null
    keys come first; rows with equal keys follow a hash of their text.

    Only the range bounds, at most one per shuffle partition, reach the driver.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("order", F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63))).withColumn("place", F.col("order").cast("double"))
    least, cuts = keyed.agg(F.min("place"), F.percentile_approx("place", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)).first()
    cuts = sorted({c for c in cuts or [] if c > least}) if blocks > 1 else []
    # doubles are too coarse to tell large keys apart, but keep their order, so they do for the bounds of ranges
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        ranged = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(keyed).withColumn("block", F.col("block").cast("int"))
    else:
        ranged = keyed.withColumn("block", F.lit(0))
    spots = [F.struct("block", F.lit(0).alias("peek"))]
    if with_next and least is not None:
        firsts = [r[0] for r in ranged.groupBy("block").agg(F.min("order")).select("min(order)").collect()]
        before = F.when(F.col("order").isin(firsts), F.when(F.col("block") == 0, len(cuts)).otherwise(F.col("block") - 1))
        ranged = ranged.withColumn("spots", F.when(before.isNull(), F.array(*spots)).otherwise(
            F.array(*spots, F.struct(before.alias("block"), F.lit(1).alias("peek")))))
    else:
        ranged = ranged.withColumn("spots", F.array(*spots))
    return (ranged.drop("block").select("*", F.explode("spots").alias("spot")).select("*", "spot.block", "spot.peek").drop("spots", "spot", "place")
            .repartitionById(len(cuts) + 1, "block").sortWithinPartitions("peek", "order", F.xxhash64("text")).drop("order"))
