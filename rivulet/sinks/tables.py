"""Writing job results as parquet tables: idempotent appends keyed by an identity, good and
quarantined rows side by side, and versioned rewrites that stay readable while they happen."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def finished_folders(spark: SparkSession, root: str, column: str, finished: bool = True) -> dict[str, str]:
    """The ``<column>=<value>`` folders under ``root`` by value. Only those whose write has finished,
    which Spark marks with a file, unless ``finished`` is false."""
    top = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for f in fs.listStatus(top) if fs.exists(top) else []:
        name = f.getPath().getName()
        if name.startswith(f"{column}=") and (not finished or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))):
            found[name.partition("=")[2]] = f.getPath().toString()
    return found


def read_finished(spark: SparkSession, root: str, column: str, schema) -> DataFrame:
    """The rows of all finished ``<column>=<value>`` folders under ``root``, without that column."""
    folders = sorted(finished_folders(spark, root, column).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).drop(column)


def append_new(rows: DataFrame, path: str, keys: list[str], split_by: str | None = None) -> None:
    """Append the rows whose ``keys`` are not in the table at ``path`` yet, as one new load
    folder, divided into folders by the column ``split_by`` if given. Loading the same input again
    adds nothing."""
    spark = rows.sparkSession
    existing = read_finished(spark, path, "load", rows.schema)
    fresh = rows.join(existing.select(*keys), keys, "left_anti")
    folder = os.path.join(path, f"load={uuid.uuid4().hex}")
    if split_by:
        # Rows of one value are brought together, so that few files are written, but a large value is split.
        fresh.hint("rebalance", split_by).write.partitionBy(split_by).parquet(folder)
    else:
        fresh.write.parquet(folder)


def read_table_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by ``append_new`` (without its load column)."""
    return read_finished(spark, path, "load", schema)


def split_write(rows: DataFrame, bad: Column, good_path: str, quarantine_path: str, reason: Column | None = None) -> None:
    """Write rows where ``bad`` is false to ``good_path`` and the others, with an optional
    ``reason`` column, to ``quarantine_path``; both must not exist yet."""
    rows.where(~bad).write.parquet(good_path)
    q = rows.where(bad)
    if reason is not None:
        q = q.withColumn("reason", reason)
    q.write.parquet(quarantine_path)


def write_version(rows: DataFrame, root: str) -> int:
    """Write ``rows`` as the next version folder ``version=<k>`` under ``root`` and return k. Readers
    keep seeing the previous version until the new one is finished (see ``read_current``)."""
    k = max(map(int, finished_folders(rows.sparkSession, root, "version", finished=False)), default=0) + 1
    rows.write.parquet(os.path.join(root, f"version={k}"))
    return k


def read_current(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The rows of the latest finished version under ``root``."""
    versions = finished_folders(spark, root, "version")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[max(versions, key=int)])
