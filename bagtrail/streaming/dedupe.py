"""De-duplication of the scan stream in any order of arrival.

Every copy of a scan is stored under its arrival day, with a mark whether it counts. A micro-batch can only
change what is decided about arrivals from its own first one on, so it reads the days since then and the
last 48 hours before, decides again for the event ids it holds, and writes these decisions as newer ones. In
a feed that is nearly in order this reads two days, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagtrail.operators.dedupe import COPY, MEMORY_HOURS, mark_copies
from bagtrail.operators.latest import top_one
from bagtrail.schemas import SCAN_COLUMNS
from bagtrail.session import exists
from bagtrail.streaming.jobs import REPLAY, Trigger, _start
from bagtrail.streaming.versioned import VERSION

DAY = "arrival_date"


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """The scans that count, as decided so far."""
    copies = spark.read.parquet(table)
    # Within one decision every copy stands once, so days that were decided once need no ranking.
    days = copies.select(DAY, VERSION).distinct().groupBy(DAY).count().where("count > 1").select(DAY).collect()
    again = F.col(DAY).isin([row[DAY] for row in days])
    once = copies.where(~again).select(*SCAN_COLUMNS, "kept")
    rows = once.unionByName(_decided(copies.where(again))) if days else once
    return rows.where("kept").drop("kept")


def _decided(copies: DataFrame) -> DataFrame:
    return top_one(copies, COPY, [VERSION]).select(*SCAN_COLUMNS, "kept")


def start_stream_dedupe(scans: DataFrame, table: str, checkpoint: str, trigger: Trigger = REPLAY,
                        memory_hours: int = MEMORY_HOURS) -> StreamingQuery:
    """Drop repeated deliveries on the stream: of every event id the first copy counts, and any that arrives more
    than ``memory_hours`` after the last one that counts. The result (:func:`read_deduplicated`) is that of
    :func:`bagtrail.operators.dedupe.dedupe_events` on all scans so far, whatever their order and batches."""
    spark = scans.sparkSession

    def decide(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*SCAN_COLUMNS)
        first = new.agg(F.min("ingest_time").alias("t"), (F.min("ingest_time") - F.make_interval(hours=F.lit(memory_hours))).alias("since")).first()
        if first["t"] is None:
            return
        rows = new
        if exists(spark, table):
            stored = spark.read.parquet(table).where((F.col(VERSION) < batch_id) & (F.col(DAY) >= F.lit(first["since"].date())))
            known = _decided(stored.join(new.select("event_id"), "event_id", "left_semi"))
            # Of the arrivals before this batch only those that count matter.
            later, counted = F.col("ingest_time") >= F.lit(first["t"]), F.col("kept") & (F.col("ingest_time") >= F.lit(first["since"]))
            rows = new.unionByName(known.where(later | counted).drop("kept"))
        decided = mark_copies(rows, memory_hours).where(F.col("ingest_time") >= F.lit(first["t"])).withColumns({
            DAY: F.to_date("ingest_time"), VERSION: F.lit(batch_id).cast("long")})
        (decided.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(DAY, VERSION).parquet(table))

    return _start(scans, checkpoint, trigger, "append", decide)
