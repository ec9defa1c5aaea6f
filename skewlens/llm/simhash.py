"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, linked into groups.

To find fingerprints at most ``distance`` bits apart without comparing all of
them, each is cut into so few segments that two linked ones differ by at most
one bit in some segment.  Every segment is indexed once for each of its bits
with that bit left out; linked fingerprints then share an index key.  Keys are
joined by equality and the whole distance is verified.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.components import connected_components
from skewlens.llm.documents import map_texts, stored

SHINGLE_WORDS, DISTANCE = 4, 4
#: Frequent segment values, each of up to 32 buckets, are sent to all tasks up to this number.
BROADCAST_VALUES = 10_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over runs of ``words`` words, ASCII lower case, split at ASCII white space; 0 without words.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the runs, repeats included.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(found) - words + 1)
    starts, ends = starts[:runs].tolist(), ends[-runs:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), "<u8", runs)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the signed 64-bit ``simhash`` of each row."""
    return map_texts(docs, list(keep), "simhash long", lambda: lambda text: (int(np.uint64(fingerprint(text, words)).astype(np.int64)),))


def linked_fingerprints(prints: DataFrame, distance: int = DISTANCE, bucket_rows: int = 1_000_000) -> DataFrame:
    """Pairs (a, b) of distinct ``simhash`` values that join all fingerprints linked by at most ``distance`` bits.

    Within an index bucket, a fingerprint already reached is not compared with
    others that are reached too, so a dense group yields a tree of links, not
    all its pairs.  Each bucket that could exceed ``bucket_rows`` is cut into
    blocks, and each pair of its blocks becomes a bucket.
    """
    cuts = [round(64 * i / (distance // 2 + 1)) for i in range(distance // 2 + 2)]
    segments = list(zip(cuts, cuts[1:]))
    value = lambda a, b: F.shiftrightunsigned("simhash", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    unique = prints.select("simhash").distinct()
    bucket = lambda v, a, bit: v.bitwiseAND(F.lit(~(1 << (bit - a)))) + F.lit(bit << 48)
    keys = unique.select("simhash", F.explode(F.array(*(bucket(value(a, b), a, bit) for a, b in segments for bit in range(a, b)))).alias("key"))
    # a bucket joins two values of a segment, so one of them has half its rows
    frequent = stored(unique.select(F.explode(F.array(*(F.struct(F.lit(a).alias("a"), value(a, b).alias("v")) for a, b in segments))).alias("s"))
                      .groupBy("s.a", "s.v").count().where(F.col("count") > bucket_rows / 2))
    n_frequent = frequent.count()
    if n_frequent:
        large = reduce(DataFrame.union, (frequent.where(F.col("a") == a).select(
            F.explode(F.array(*(bucket(F.col("v"), a, bit) for bit in range(a, b)))).alias("key"), "count") for a, b in segments))
        large = large.groupBy("key").agg(F.ceil(2 * F.max("count") / bucket_rows).alias("blocks"))
        keys = keys.join(F.broadcast(large) if n_frequent <= BROADCAST_VALUES else large, "key", "left")
        own, other = F.pmod(F.xxhash64("simhash"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
        keys = keys.select("simhash", "key", own.alias("own"), other.alias("other"))
        keys = keys.select("simhash", F.when(F.col("own").isNull(), F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"))

    def run(batches):
        rest_keys, rest_prints = [], []
        for batch in batches:
            key, print_ = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(key):
                continue
            if key[0] == key[-1]:  # the bucket may go on
                if rest_keys and rest_keys[-1][-1] != key[0]:
                    yield _as_batch(_links(np.concatenate(rest_keys), np.concatenate(rest_prints), distance))
                    rest_keys, rest_prints = [], []
                rest_keys.append(key), rest_prints.append(print_)
                continue
            last = np.searchsorted(key, key[-1])
            yield _as_batch(_links(np.concatenate([*rest_keys, key[:last]]), np.concatenate([*rest_prints, print_[:last]]), distance))
            rest_keys, rest_prints = [key[last:]], [print_[last:]]
        if rest_keys:
            yield _as_batch(_links(np.concatenate(rest_keys), np.concatenate(rest_prints), distance))

    return (keys.select("key", "simhash").repartition("key").sortWithinPartitions("key", "simhash")
            .mapInArrow(run, "a long, b long").distinct())


def _as_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links(keys: np.ndarray, prints: np.ndarray, distance: int, small: int = 32) -> np.ndarray:
    """Links between fingerprints under equal, sorted ``keys``."""
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(firsts, len(keys)))
    found = [np.empty((0, 2), np.int64)]
    for first, size in zip(firsts[sizes > small].tolist(), sizes[sizes > small].tolist()):
        found.append(_spanning_links(prints[first:first + size], distance))
    left = np.repeat(sizes, sizes) - (np.arange(len(keys)) - np.repeat(firsts, sizes)) - 1  # rows of the bucket that follow
    left[np.repeat(sizes > small, sizes)] = 0
    at, step = np.flatnonzero(left > 0), 1
    while len(at):
        near = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
        found.append(np.stack([prints[at[near]], prints[at[near] + step]], axis=1))
        step += 1
        at = at[left[at] >= step]
    return np.concatenate(found)


def _spanning_links(prints: np.ndarray, distance: int) -> np.ndarray:
    """Links that hold each group of one large bucket together."""
    open_, found = prints, [np.empty((0, 2), np.int64)]
    while len(open_):
        reached, open_ = [open_[0]], open_[1:]
        while reached and len(open_):
            here = reached.pop()
            near = np.bitwise_count((open_ ^ here).view(np.uint64)) <= distance
            if near.any():
                new = open_[near]
                found.append(np.stack([np.full(len(new), here), new], axis=1))
                reached.extend(new)
                open_ = open_[~near]
    return np.concatenate(found)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` (doc_id among them), simhash, group and component_id, a row for each of ``docs``.

    ``group`` is the smallest simhash of a group, ``component_id`` its smallest
    doc_id, null if all are null.  Texts without words, nulls included, have
    fingerprint 0 and are linked like any others.
    """
    prints = stored(fingerprints(docs, words, keep))
    roots = connected_components(linked_fingerprints(prints, distance))
    unique = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    rooted = stored(unique.join(roots, unique["simhash"] == roots["node"], "left").select("simhash", "least", F.coalesce("root", "simhash").alias("group")))
    groups = rooted.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups, "group").select("simhash", "group", "component_id"), "simhash").select(*keep, "simhash", "group", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest doc_id stays.

    Null ids come first; rows that are equal in id and text count as one.
    """
    names = {name: f"_{name}" for name in docs.columns}
    keyed = docs.select(*(F.col(f"`{old}`").alias(new) for old, new in names.items()),
                        F.coalesce("doc_id", F.lit(-1 << 63)).alias("key"), F.xxhash64("text").alias("digest"))
    rows = keyed.select(F.col("key").alias("doc_id"), "digest", F.col("_text").alias("text"))
    first = (near_duplicates(rows, words, distance, ("doc_id", "digest")).groupBy("group").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
             .select(F.col("first.doc_id").alias("key"), F.col("first.digest").alias("digest")))
    kept = keyed.join(first, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"])
    return kept.select(*(F.col(f"`{new}`").alias(old) for old, new in names.items()))
