"""Pack tokenized documents into fixed-length training sequences, as few as a lower bound allows.

Documents are cut into pieces no longer than a sequence.  Groups of pieces are
packed side by side, each by best-fit decreasing.  Dual feasible functions
bound from below how many sequences a group needs: a group that meets its
bound is finished.  The other groups give up the pieces of sequences with
free space, exchange them, and pack again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skewlens.llm.byte_bpe import ByteBpe
from skewlens.llm.documents import arrow_columns, map_texts, per_worker, stored

def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``length`` (only the first may be shorter).

    ``tokenizer_json`` is the content of a tokenizer file.  Returns doc_id,
    piece, start (ids of the document before it), length and ids (little-endian
    unsigned 32-bit integers).  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def start():
        bpe = per_worker(("bpe", hash(tokenizer_json)), lambda: ByteBpe(tokenizer_json))

        def cut(text):
            ids = bpe.ids(text or "") + end
            n = len(ids) // 4
            stops = range((n - 1) % length + 1, n + 1, length)
            return ([{"piece": i, "start": max(0, e - length) if i else 0, "length": min(e, length),
                      "ids": ids[4 * max(0, e - length):4 * e]} for i, e in enumerate(stops)],)
        return cut

    pieces = map_texts(docs, ["doc_id"], "pieces array<struct<piece int, start long, length long, ids binary>>", start)
    return pieces.select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below."""
    return _least(np.bincount(lengths, minlength=capacity + 1), capacity)


def _least(count: np.ndarray, capacity: int) -> int:
    """The same from the number of pieces of each length from 0 to ``capacity``.

    Each dual feasible function maps lengths to weights such that whatever fits
    one sequence weighs at most 1, so the rounded-up total weight is a bound.
    """
    size = np.arange(capacity + 1)
    items, tokens = np.cumsum(count), np.cumsum(count * size)
    cut = np.arange(1, capacity // 2 + 1)
    # lengths over capacity - cut weigh 1, lengths below cut nothing, the others their share of a sequence
    large = items[-1] - items[capacity - cut]
    bounds = [large + -(-(tokens[capacity - cut] - tokens[cut - 1]) // capacity)]
    for k in range(1, 21):
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        bounds.append([-(-int(count @ weight) // (k * capacity))])
    return int(max(map(np.max, bounds), default=0))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, and the free space of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            at, room = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left = free[at] = room - need
        if left:
            with_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` from 1 to ``capacity`` and may have other columns.

    Groups hold about ``group_rows`` pieces, whatever the size of the table.
    Exchanges go on until every group meets its bound, or until one saves no
    sequence.  Columns named sequence_id or offset are replaced.
    """
    loose = stored(pieces.drop("sequence_id", "offset").withColumn("_spread", F.monotonically_increasing_id()))
    placed = "sequence_id long, offset long, _settled boolean"
    done, open_, turn, before = None, None, 0, float("inf")  # open_: pieces that may be exchanged, and the sequences that they take so far
    while True:
        groups = max(1, round(loose.count() / group_rows))
        grouped = loose.withColumn("_group", F.pmod(F.xxhash64("_spread", F.lit(turn)), F.lit(groups)))
        packed = stored(grouped.groupBy("_group").applyInPandas(
            _packer(capacity, turn), StructType(grouped.schema.fields + arrow_columns(placed)[0].fields)))
        begins = F.col("offset") == 0  # each sequence has one such piece
        taken, left = packed.agg(F.count_if(begins), F.count_if(begins & ~F.col("_settled"))).first()
        saved = taken < before
        settled = (packed.where("_settled") if saved else open_).drop("_spread", "_group", "_settled")
        done = settled if done is None else done.unionByName(settled)
        if not (saved and left):
            return done
        open_, turn, before = packed.where("not _settled"), turn + 1, left
        loose = open_.drop("_group", "sequence_id", "offset", "_settled")


def sequence_numbers(placed: DataFrame, capacity: int = 2048) -> tuple[int, int]:
    """How many sequences packed pieces take, and a number that no packing of them can go below; only counts per length reach the driver."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in placed.groupBy("length").count().collect():
        counts[length] = n
    return placed.where("offset = 0").count(), _least(counts, capacity)


def _packer(capacity: int, turn: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) == least_sequences(lengths, capacity)
        first = (turn << 56) + (int(group["_group"].iloc[0]) << 32)
        return group.assign(sequence_id=first + sequence, offset=offset, _settled=(free[sequence] == 0) | certified)
    return run
