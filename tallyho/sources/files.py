"""All-or-nothing output folders.

Spark's file commit protocol creates the output folder when a job starts, so a
job stopped half-way leaves a folder that a rerun in "error if exists" mode would
refuse. Here every output is written into a hidden staging folder next to the
target and moved into place with one rename once the write has committed. A stop
before the rename leaves the target absent (the rerun writes it afresh); a stop
after it leaves one complete output. Staging folder names start with an
underscore and contain no "=", so Spark's file readers skip them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def commit_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_path)`` and move the result to ``path`` atomically.

    Raises ``FileExistsError`` when ``path`` already exists, before any work.
    Returns ``path``.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"output folder already exists: {path}")
    parent = target.getParent()
    # Spark's readers skip names starting with "_" unless they contain "=",
    # which would make the folder look like a partition.
    hidden_name = target.getName().replace("=", "-")
    staging = f"{parent.toString()}/_staging-{hidden_name}-{uuid.uuid4().hex}"
    write(staging)
    fs.mkdirs(parent)
    jvm = spark.sparkContext._jvm
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not move {staging} to {path}")
    return path
