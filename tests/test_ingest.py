"""Writers that keep state on disk: the scan-message ingest with its quarantine, compaction of
keyed tables, and the schedule stream."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bagtrail.sources import tables
from bagtrail.sources.topics import accepted_scans, decode_scan_messages, ingest_scan_messages
from bagtrail.streaming.source import schedule_stream
from bagtrail.streaming.versioned import compact, read_current, write_version


def test_ingest_counts_accepted_and_quarantined(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    records = tables.topic_records(spark, tables_dir)
    counts = ingest_scan_messages(records, f"{work}/scans", f"{work}/quarantine")
    scan_messages = records.where(F.col("topic") == "bag.scan.events").count()
    assert counts.accepted + counts.rejected == scan_messages
    assert spark.read.parquet(f"{work}/scans").count() == counts.accepted
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert quarantine.count() == counts.rejected
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert counts.accepted == accepted_scans(decode_scan_messages(records)).count()


def test_compaction_keeps_current_rows_and_drops_tombstones(spark):
    work = tempfile.mkdtemp(prefix="compact-")
    v0 = spark.createDataFrame([("a", 1, False), ("b", 1, False)], "k string, v int, _deleted boolean")
    v1 = spark.createDataFrame([("a", 2, False), ("b", 2, True)], "k string, v int, _deleted boolean")
    write_version(v0, 0, f"{work}/t")
    write_version(v1, 1, f"{work}/t")
    write_version(v1, 1, f"{work}/t")
    compact(spark, f"{work}/t", ["k"], f"{work}/c")
    assert [tuple(r) for r in read_current(spark, f"{work}/c", ["k"]).collect()] == [("a", 2)]


def test_schedule_stream_parses_times(spark, tables_dir):
    stream = schedule_stream(spark, tables.table_path(tables_dir, tables.SCHEDULES))
    seen = []
    query = (stream.writeStream.trigger(availableNow=True)
             .option("checkpointLocation", tempfile.mkdtemp(prefix="sched-"))
             .foreachBatch(lambda df, _: seen.append(df.where("dep_ts IS NOT NULL").count()))
             .start())
    query.awaitTermination()
    parsed = tables.schedules(spark, tables_dir).where(
        F.try_to_timestamp("dep_time").isNotNull()).count()
    assert sum(seen) == parsed
