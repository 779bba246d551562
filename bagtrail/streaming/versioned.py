"""Keyed tables on plain Parquet: upserts and deletes as versioned appends.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with dynamic partition
overwrite, so a batch that is retried after a failure replaces its own output instead of adding a
second copy. Readers take the newest version of every key and drop keys whose newest version is
a tombstone. ``compact`` rewrites the current rows into a new folder; it never touches the folder
being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.operators.latest import top_one
from bagtrail.session import exists

VERSION = "batch_id"
DELETED = "_deleted"


def write_version(rows: DataFrame, batch_id: int, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as version ``batch_id`` of a keyed table (idempotent)."""
    out = rows.withColumn(VERSION, F.lit(int(batch_id)).cast("long"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(VERSION).parquet(path))


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key, without tombstones or version columns."""
    versions = spark.read.parquet(path)
    current = top_one(versions, keys, [VERSION])
    if DELETED in versions.columns:
        current = current.where(~F.col(DELETED)).drop(DELETED)
    return current.drop(VERSION)


def synchronise(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Bring a keyed table to hold just ``rows``, by upserts and by deletes of the keys that are gone; return it."""
    spark, version = rows.sparkSession, 0
    changes = rows.withColumn(DELETED, F.lit(False))
    if exists(spark, path):
        version = spark.read.parquet(path).agg(F.max(VERSION)).first()[0] + 1
        gone = read_current(spark, path, keys).join(rows, list(keys), "left_anti")
        changes = changes.unionByName(gone.withColumn(DELETED, F.lit(True)))
    write_version(changes, version, path, sort_by=keys)
    return read_current(spark, path, keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> None:
    """Write the current rows of a keyed table to ``target`` as a single version."""
    write_version(read_current(spark, path, keys), 0, target, sort_by=keys)
