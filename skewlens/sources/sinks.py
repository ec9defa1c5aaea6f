"""Writers that make reruns safe.

A job that recomputes a whole table replaces it whole, so partitions that its
input no longer has disappear.  A job that works snapshot by snapshot replaces
exactly the partitions it produces.  Either can simply be started again after
a stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each partition's rows together, so that it has few files; Spark splits those that are large."""
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


def write_result(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; with ``partition_by``, only the partitions present in ``df`` are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = _gathered(df, partition_by).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all that ``path`` holds by ``df``, and return the written table with the same columns."""
    _gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_result(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back, with the declared schema when one is given.

    Declaring the schema keeps partition columns at their original types
    instead of whatever partition discovery would infer from folder names.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
