"""Mix sources to target weights that change in the course of training.

A source's weight is a curve over training, from its start (0) to its end (1).
The area under the curve is the source's share of all words.  The words that a
source has given by some moment follow the area up to there, so the area's
inverse tells when each word is due.  Documents sorted by that moment show the
weights of every stretch of training, not only those of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewlens.llm.documents import stored

#: (moment, weight) of the sources in turn, with straight lines between: one fades, one stays, one grows; the areas are 1, 2 and 3.
CURVES = [[(0.0, 1.5), (1.0, 0.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 2.0), (1.0, 4.0)]]


def mix(docs: DataFrame, curves=CURVES, most: int = 3, part_rows: int = 5_000) -> DataFrame:
    """Each time that the mix takes a document, in training order over the partitions.

    ``docs`` has doc_id, text and source.  Sources take ``curves`` in turn, by
    code point, null last.  They share as many words as all documents have; a
    source gives each document at most ``most`` times, and what it lacks then
    goes to the others by weight.

    Returns row (one number per row of ``docs``), doc_id, size (words),
    source_size, target (words due from the source), words, repeat (from 0)
    and moment.  The last document that a source gives is cut where its target
    is reached.  A document that is not taken, such as a null or empty text,
    has one row with 0 words at the end.  Within a source, documents follow a
    hash of their id and text, so a rerun gives the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    name = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))  # null comes last
    sized = stored(docs.select("doc_id", name.alias("name"), words.alias("size"), F.xxhash64("doc_id", "text").alias("turn"),
                               F.monotonically_increasing_id().alias("row")))
    sources = _with_targets(_numbered(sized.groupBy("name").agg(F.sum("size").alias("source_size"))), curves, most)

    # words of the source before each document: first those of whole parts, then those within its part
    parts = -(-sized.count() // part_rows) or 1
    sized = sized.withColumn("part", F.pmod("turn", F.lit(parts)))
    so_far = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("name", "part").agg(F.sum("size").alias("words"))
              .select("name", "part", F.coalesce(F.sum("words").over(so_far("name").orderBy("part")), F.lit(0)).alias("start")).join(sources, "name"))
    placed = (sized.withColumn("within", F.coalesce(F.sum("size").over(so_far("name", "part").orderBy("turn", "row")), F.lit(0)))
              .join(starts, ["name", "part"]).withColumn("due", F.round("target").cast("long")))
    takes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda n: F.struct(
        n.alias("repeat"), (n * F.col("source_size") + F.col("start") + F.col("within")).alias("before"))),
        lambda take: (take["before"] < F.col("due")) & (F.col("size") > 0))
    taken = placed.select("*", F.explode_outer(takes).alias("take")).select(
        "row", "doc_id", "size", "source_size", "target", F.when(F.col("take").isNull(), 0).otherwise(F.least("size", F.col("due") - F.col("take.before"))).alias("words"),
        "take.repeat", _moment(curves, F.try_divide("take.before", "due")).alias("moment"))
    order = [F.col("moment").asc_nulls_last(), F.col("row")]
    return taken.repartitionByRange(*order).sortWithinPartitions(*order)


def _numbered(sources: DataFrame) -> DataFrame:
    """Adds the place of each name in their order, from 0, without bringing all names to one task."""
    ranged = stored(sources.repartitionByRange("name").sortWithinPartitions("name").select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(ranges, "range").select("name", "source_size", (F.col("at") + F.col("shift")).alias("number"))


def _with_targets(sources: DataFrame, curves, most: int) -> DataFrame:
    """Adds number of the curve and target: the weight times a common level, at most ``most`` times the source's size.

    The level rises until the targets add up to all words; each step looks at sums over the sources only.
    """
    areas = F.array(*(F.lit(_stretches(c)[1]) for c in curves))
    sources = stored(sources.withColumn("curve", (F.col("number") % len(curves)).cast("int")).withColumn("weight", F.get(areas, F.col("curve"))))
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        above = F.col("weight") * level > limit
        total, given, free, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count_if(above)).first()
        if now_full == full or not free:
            return sources.select("name", "source_size", "curve", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))
        level, full = (total - given) / free, now_full


def _stretches(curve) -> tuple[list[tuple[float, float, float, float]], float]:
    """(begin, weight there, slope, area before) of each straight stretch, and the whole area."""
    if curve[0][0] != 0 or curve[-1][0] != 1 or min(w for _, w in curve) < 0 or any(a >= b for (a, _), (b, _) in zip(curve, curve[1:])):
        raise ValueError("a curve leads from moment 0 to moment 1 and has no negative weight")
    found, area = [], 0.0
    for (a, low), (b, high) in zip(curve, curve[1:]):
        found.append((float(a), float(low), (high - low) / (b - a), area))
        area += (b - a) * (low + high) / 2
    if not area:
        raise ValueError("a curve needs some weight")
    return found, area


def _moment(curves, share: Column) -> Column:
    """When a source has given ``share`` of its words: the inverse of the area under its curve."""
    every = F.array(*(F.array(*(F.struct(F.lit(a).alias("begin"), F.lit(w).alias("weight"), F.lit(s).alias("slope"), F.lit(before / area).alias("before"),
                                        F.lit(area).alias("area")) for a, w, s, before in pieces)) for pieces, area in map(_stretches, curves)))
    here = F.try_element_at(F.filter(F.get(every, F.col("curve")), lambda piece: piece["before"] <= share), F.lit(-1))
    rest = (share - here["before"]) * here["area"]
    # the root of weight x + slope x² / 2 = rest, in a form that also holds for slope 0
    root = F.sqrt(F.greatest(here["weight"] * here["weight"] + 2 * here["slope"] * rest, F.lit(0.0)))
    return here["begin"] + F.coalesce(F.try_divide(2 * rest, here["weight"] + root), F.lit(0.0))
