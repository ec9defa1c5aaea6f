"""Shared helpers: reading text tables, mapping whole texts in Arrow batches, storing intermediate tables."""

from __future__ import annotations

import sys
import types
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from skewlens.session import checkpoint_dir
from skewlens.sources.tables import table_path

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with the columns it is stored with."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and read only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_worker(key, make):
    """``make()``, kept under ``key`` for the life of the Python worker process.

    Functions are shipped to tasks by value, so their module's globals are new
    in every task; models and word caches are worth keeping longer.
    """
    kept = sys.modules.setdefault("skewlens_worker_state", types.ModuleType("skewlens_worker_state"))
    if key not in vars(kept):
        vars(kept)[key] = make()
    return vars(kept)[key]


class Remembered(dict):
    """A dict that computes missing values, and starts anew when keys and values would take more than ``most_bytes``.

    Long ones are not kept: they hardly come again, and text without spaces has little else.
    """

    def __init__(self, compute, most_bytes: int = 64 << 20, longest: int = 1000):
        self.compute, self.most_bytes, self.longest, self.held = compute, most_bytes, longest, 0

    def __missing__(self, key):
        value = self.compute(key)
        size = sys.getsizeof(key) + sys.getsizeof(value)
        if size <= self.longest:
            self.held += size + 100  # for the dict's own entry
            if self.held > self.most_bytes:
                self.clear()
                self.held = size + 100
            self[key] = value
        return value


def arrow_columns(fields: str) -> tuple[StructType, list[str], list[pa.DataType]]:
    """The schema that ``fields`` (DDL) states, its names and their Arrow types."""
    schema = DataType.fromDDL(fields)
    return schema, schema.names, [to_arrow_type(f.dataType) for f in schema]


def map_texts(docs: DataFrame, keep: list[str], fields: str, start) -> DataFrame:
    """One row per document: its columns ``keep`` and ``fields``, a schema in DDL.

    ``start()`` runs once per task and returns the function that turns a text
    (null: None) into a tuple of the fields.  Texts are taken one at a time.
    """
    added, _, kinds = arrow_columns(fields)
    schema = StructType(docs.select(*keep).schema.fields + added.fields)
    names = schema.names

    def run(batches):
        work = start()
        for batch in batches:
            rows = [work(text.as_py()) for text in batch.column(len(keep))]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, chosen by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))
