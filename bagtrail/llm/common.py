"""What the corpus operators share: word rule, staged tables and joins that do not move texts."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from bagtrail.session import new_run_dir

# A word is a maximal run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# A list of ids is broadcast up to this many counted rows (some 20 MB); longer lists are joined by shuffle.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stage(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a table to a shared folder and read it again: cuts lineage and survives lost executors."""
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_ids(df: DataFrame, ids: DataFrame, keys: list[str], how: str, rows: int | None = None) -> DataFrame:
    """Join a wide table to a staged table of ids; nulls equal nulls.

    The ids are broadcast if they are counted to be few. Otherwise both sides are shuffled and the
    ids are hashed, so that the wide rows are never sorted.
    """
    rows = ids.count() if rows is None else rows
    ids = ids.hint("broadcast" if rows <= BROADCAST_ROWS else "shuffle_hash")
    renamed = ids.select(*[F.col(k).alias(f"__{k}") for k in keys],
                         *[c for c in ids.columns if c not in keys])
    on = [df[k].eqNullSafe(renamed[f"__{k}"]) for k in keys]
    condition = on[0]
    for other in on[1:]:
        condition = condition & other
    return df.join(renamed, condition, how).drop(*[f"__{k}" for k in keys])


def read_tasks(spark: SparkSession, items: int, size: int | None) -> int:
    """Tasks for reading stored blocks named by a small table: one per 128 MB, or per core if that is more.

    Left to itself, Spark judges the work by the size of the table that names the blocks.
    """
    return max(1, min(items, max(spark.sparkContext.defaultParallelism, (size or 0) >> 27)))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new shared folder for one run; texts go to Python in batches small enough for long ones."""
    limit_batches(spark)
    return new_run_dir(spark, job)


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def number_rows(df: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``_row``, a number that tells every row apart, repeated ones too.

    The ids serve if they are whole numbers and none is null or repeated, which needs no copy of the
    texts. Otherwise the rows are numbered and staged, so that the numbers stay with them.
    """
    if df.schema[id_col].dataType in (LongType(), IntegerType()):
        again = df.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull())
        if again.isEmpty():
            return df.withColumn("_row", F.col(id_col).cast("long"))
    return stage(df.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")


@F.pandas_udf(StringType())
def cut_words(text: pd.Series, start: pd.Series, count: pd.Series, size: pd.Series) -> pd.Series:
    """The stretch of a text that holds ``count`` of its ``size`` words from ``start`` on, spacing kept."""
    def cut(t: str, first: int, n: int, total: int) -> str:
        if t is None or (first == 0 and n >= total):
            return t
        found = itertools.islice(re.finditer(WORD, t), first, first + n)
        begin = end = None
        for m in found:
            begin, end = m.start() if begin is None else begin, m.end()
        return t[begin:end]

    return pd.Series([cut(*x) for x in zip(text, start, count, size)], dtype=object)
