"""Running results of a stream on Parquet: partial rows per micro-batch, merged by key when they are read.

Each micro-batch adds its own partial result, and a merge that works in any order and grouping (a sum, a
maximum, the latest scan) gives the result so far. So scans may arrive in any order, and a batch that is
tried again replaces its own part. From time to time the merged rows are written as a new base, and a
manifest names the newest one, so that reading costs as much as there are keys, however many batches ran.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagtrail.streaming.versioned import VERSION, write_version

# Micro-batches after which the merged rows are written as a new base.
COMPACT_AFTER = 20
MANIFEST = "until long, path string"


class MergedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        """``merge`` takes partial rows with ``schema`` and returns one row per key with the same columns."""
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge
        for name, columns in (("changes", schema), ("manifest", MANIFEST)):
            spark.createDataFrame([], columns).write.mode("append").parquet(f"{folder}/{name}")

    def _base(self, until: int) -> tuple[int, str | None]:
        """The last batch in the newest base that has none after ``until``, and the base's folder."""
        entries = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifest").where(F.col("until") <= until)
        newest = entries.orderBy(F.desc("until")).first()
        return (newest["until"], newest["path"]) if newest else (-1, None)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the partial rows of a micro-batch, one per key, and a new base if the last one is old."""
        write_version(rows.select(*self.schema.names), batch_id, f"{self.folder}/changes")
        if batch_id - self._base(batch_id)[0] > COMPACT_AFTER:
            self.compact(batch_id - 1)

    def _changes(self) -> DataFrame:
        dated = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        return self.spark.read.schema(dated).parquet(f"{self.folder}/changes")

    def last_batch(self) -> int:
        """The greatest batch that added rows, -1 before the first."""
        last = self._changes().agg(F.max(VERSION)).first()[0]
        return -1 if last is None else last

    def changed(self, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """The result after a micro-batch, of the keys that it touched."""
        own = self._changes().where(F.col(VERSION) == batch_id)
        if self._base(batch_id)[1] is None and self._changes().where(F.col(VERSION) < batch_id).isEmpty():
            return own.select(*self.schema.names)
        return self.read(batch_id, own.select(*keys))

    def read(self, until: int, keys: DataFrame | None = None) -> DataFrame:
        """The result after batch ``until``, of all keys or of those in ``keys``."""
        first, path = self._base(until)
        rows = self._changes().where((F.col(VERSION) > first) & (F.col(VERSION) <= until)).drop(VERSION)
        if path:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(path))
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return self.merge(rows).select(*self.schema.names)

    def compact(self, until: int) -> None:
        """Write the result after batch ``until`` as a base. Older bases stay for readers that use them."""
        path = f"{self.folder}/base-{until}-{uuid.uuid4().hex}"
        self.read(until).write.parquet(path)
        self.spark.createDataFrame([(until, path)], MANIFEST).write.mode("append").parquet(f"{self.folder}/manifest")
