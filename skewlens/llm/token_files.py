"""Token files: concatenated ids of many documents, with Elias-Fano encoded document boundaries.

A file holds shards, one per row, in ascending order of doc_id.  A shard has
the ids of its documents in one binary array and the documents' end positions
in about two bits more each than log2(mean length).
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.byte_bpe import ByteBpe
from skewlens.llm.documents import arrow_columns, per_worker
from skewlens.llm.ordering import in_order

SHARD = "block int, start long, n_ids long, width int, doc_ids array<long>, low_bits int, low binary, high binary, hints binary, ids binary"


class Boundaries(NamedTuple):
    """A rising sequence of numbers in Elias-Fano form.

    The low bits of each number are packed as they are; its high bits h put a
    one at place h + i of a bit array.  ``hints`` has the place of every 64th
    one, so that ``select`` looks at few bytes.
    """
    count: int
    low_bits: int
    low: bytes
    high: bytes
    hints: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> "Boundaries":
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n and values[-1] >= n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), places[::64].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th number."""
        place = int(np.frombuffer(self.hints, "<u4")[i // 64])
        window = np.unpackbits(np.frombuffer(self.high, np.uint8, offset=place // 8), bitorder="little")[place % 8:]
        place += int(np.flatnonzero(window)[i % 64])
        first = i * self.low_bits
        bits = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little") >> first % 8
        return (place - i) << self.low_bits | bits & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        return places << self.low_bits | bits.reshape(self.count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1, shard_ids: int = 4_000_000) -> None:
    """Encode every text, close it with ``end_id``, and write the shards to ``path`` in ascending order of doc_id.

    Ids take two bytes each if the vocabulary allows.  A shard is closed when it
    has ``shard_ids`` ids.  Null texts count as empty; null ids come first.
    """
    def run(batches):
        bpe = per_worker(("bpe", hash(tokenizer_json)), lambda: ByteBpe(tokenizer_json))
        width = 2 if max(bpe.library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, start, held, block = np.array([end_id], "<u4").tobytes(), 0, [], 0

        def shard():
            ends = list(accumulate(len(ids) // 4 for _, ids in held))
            bounds = Boundaries.of(ends)
            ids = np.frombuffer(b"".join(ids for _, ids in held), "<u4").astype(f"<u{width}").tobytes()
            row = (block, start, ends[-1], width, [d for d, _ in held], *bounds[1:], ids)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        size = 0
        for batch in batches:
            for doc_id, text, own in zip(batch.column(0), batch.column(1), batch.column(2)):
                held.append((doc_id.as_py(), bpe.ids(text.as_py() or "") + end))
                size, block = size + len(held[-1][1]) // 4, own.as_py()
                if size >= shard_ids:
                    yield shard()
                    start, size, held = start + size, 0, []
        if held:
            yield shard()

    schema, names, kinds = arrow_columns(SHARD)
    in_order(docs.select("doc_id", "text")).select("doc_id", "text", "block").mapInArrow(run, schema).write.parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit integers) of each document.

    Ranges of documents were written side by side; only the number of ids in
    each range, one per partition, reaches the driver.
    """
    totals = sorted(tuple(r) for r in files.groupBy("block").agg(F.sum("n_ids")).collect())
    before = dict(zip([b for b, _ in totals], accumulate([n for _, n in totals], initial=0)))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
                ends = Boundaries(len(row["doc_ids"]), *(row[k] for k in ("low_bits", "low", "high", "hints"))).all()
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + before[row["block"]] + row["start"]), pa.array(ends - starts),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
