"""Versioned table writes: a new version never overwrites the one being read.

A table is a folder; each write adds ``<table>/v=<version>/`` (Parquet) and the
committer marks a finished version with ``_SUCCESS``. Readers take the newest
finished version, so a failed or running write leaves the previous version
readable and a re-run simply adds the next version. Old versions are left for
the operator's retention policy; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import join_path

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    """Sortable version name: zero-padded epoch milliseconds plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``table_root``; return its path."""
    path = join_path(table_root, _PREFIX + new_version())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version, or None when the table has none."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return join_path(table_root, max(names)) if names else None


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version of table at {table_root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def output_root(spark: SparkSession, out: str | None) -> str:
    """Where jobs write their tables: ``out`` if given, else the session's warehouse folder."""
    return out or spark.conf.get("spark.sql.warehouse.dir")
