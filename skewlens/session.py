"""Session helpers: durable scratch locations for checkpoints and job outputs.

Iterative jobs cut their lineage by writing each step's result to the shared
folder named by ``spark.checkpoint.dir``.  The folder is read
from the session; only a local session without one gets a private folder, so
the same code is safe on a cluster where a machine-local folder would be lost
with its executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "skewlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "that survives the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="skewlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit output path write their tables.

    ``skewlens.output.dir`` wins; otherwise a ``skewlens-output`` folder beside
    the checkpoint folder is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base.rsplit("/", 1)[0] + "/skewlens-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the output root, for one run's scratch tables."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    Later steps neither repeat its work nor depend on the executors that did
    it, read only the columns they need, and are planned by its true size:
    estimates kept over many steps of a loop would grow without bound.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed_partitions(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but with the partitions of ``df`` as they are."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def folder_tag(*parts) -> str:
    """A short folder name for a job's input folder and settings: the same for every run."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Hadoop knows."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

