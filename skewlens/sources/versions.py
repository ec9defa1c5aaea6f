"""Results that are replaced as a unit, and the source files they were made from.

A result's folder holds one sub-folder per version.  A version is written whole
and then marked as finished, and readers take the last finished one, so a job
that stops at any point leaves the old result or the new one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skewlens.session import folder_tag
from skewlens.sources.tables import SCHEMAS, table_path

FINISHED = "_finished"


def _at(spark: SparkSession, path: str):
    """The file system and Hadoop path of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def source_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and time of change of each data file of a table, by name; empty if there is no table."""
    fs, found = _at(spark, path)
    if not fs.exists(found):
        return {}
    files, listed = {}, fs.listFiles(found, True)
    while listed.hasNext():
        file = listed.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files[file.getPath().toString()] = f"{file.getLen()}:{file.getModificationTime()}"
    return files


def read_files(spark: SparkSession, base_dir: str, name: str, files: list[str]) -> DataFrame:
    """The rows of some files of a table, also with the columns that its folder names hold."""
    if not files:
        return spark.createDataFrame([], SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name])
    if not files[0].endswith(f"/{name}.parquet"):
        reader = reader.option("basePath", table_path(base_dir, name))
    return reader.parquet(*files)


def source_tag(spark: SparkSession, base_dir: str, *tables: str) -> str:
    """Changes whenever a file of the tables is added, replaced or removed."""
    return folder_tag(*(sorted(source_files(spark, table_path(base_dir, t)).items()) for t in tables))


def versions(spark: SparkSession, folder: str, finished: bool = True) -> list[str]:
    """Names of the versions below ``folder``, oldest first."""
    fs, found = _at(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(found) if s.isDirectory()) if fs.exists(found) else []
    return [n for n in names if not finished or fs.exists(_at(spark, f"{folder}/{n}/{FINISHED}")[1])]


def last_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the last finished version."""
    names = versions(spark, folder)
    return f"{folder}/{names[-1]}" if names else None


def new_version(spark: SparkSession, folder: str, write: Callable[[str], None], tag: str = "") -> str:
    """Call ``write`` with the path of a new version, mark that as finished and return it."""
    names = versions(spark, folder, finished=False)
    path = f"{folder}/{int(names[-1].split('-')[0]) + 1 if names else 1:08}-{tag}"
    write(path)
    fs, mark = _at(spark, f"{path}/{FINISHED}")
    fs.create(mark).close()
    return path


def up_to_date(spark: SparkSession, folder: str, tag: str, write: Callable[[str], None]) -> str:
    """Path of the last version if it was made with ``tag``, else of a new one."""
    last = last_version(spark, folder)
    return last if last and last.endswith(f"-{tag}") else new_version(spark, folder, write, tag)


def write_json(spark: SparkSession, path: str, payload) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "doc string").coalesce(1).write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str):
    return json.loads(spark.read.schema("doc string").json(path).first()["doc"])
