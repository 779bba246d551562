"""Result topics and serving tables: equal to the batch results, in any portions and after a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagtrail.functions import vocab
from bagtrail.functions.columns import to_seconds, valid_scan
from bagtrail.operators import itinerary, kpis
from bagtrail.operators.latest import BAG_COLUMNS, latest_bags
from bagtrail.schemas import SCAN_COLUMNS
from bagtrail.sources import tables
from bagtrail.sources.topics import REJECT_NOT_OBJECT, decode_scan_messages
from bagtrail.streaming import results
from bagtrail.streaming.merged import MergedTable
from bagtrail.streaming.source import scan_stream
from tests.test_restart import _two_phase, same


def served_bags(scans):
    return latest_bags(scans).select(*[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c for c in BAG_COLUMNS])


def test_result_topics_give_back_the_results_after_a_restart(spark, tables_dir):
    work = _two_phase(spark, tables_dir, lambda s, c, w: results.start_result_topics(s, w, c))
    log = results.last_messages(spark, work)
    scans = tables.scans(spark, tables_dir)
    assert log.where("deleted <> (value IS NULL)").count() == 0

    def values(topic, rows):
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
        found = log.where((F.col("topic") == topic) & ~F.col("deleted"))
        return found.select(F.from_json("value", schema).alias("v")).select("v.*")

    graded = kpis.flight_kpis(scans)
    for topic, want in ((results.TOPIC_BAGS, served_bags(scans)), (results.TOPIC_KPIS, graded),
                        (results.TOPIC_FLIGHT_ALERTS, kpis.window_alerts(graded)),
                        (results.TOPIC_NOTIFICATIONS, itinerary.notifications(scans))):
        same(values(topic, want), want)
    itineraries = scans.where("itinerary_id IS NOT NULL AND event_time IS NOT NULL").select("itinerary_id").distinct().count()
    assert log.where(F.col("topic") == results.TOPIC_NOTIFICATIONS).count() == itineraries
    key = log.where(F.col("topic") == results.TOPIC_KPIS).select(F.min("key")).first()[0]
    assert key.startswith('{"flight_id":"') and key.endswith('Z"}') and '","window_start":"2026-' in key and len(key.split("T")[-1]) == 11


def test_serving_tables_equal_the_batch_results_in_any_number_of_loads(spark, tables_dir):
    records = tables.topic_records(spark, tables_dir)
    folder = tempfile.mkdtemp(prefix="serving-")
    middle = records.agg(F.percentile_approx("offset", 0.5)).first()[0]
    first = results.load_serving_tables(records.where(F.col("offset") <= middle), folder)
    second = results.load_serving_tables(records, folder)
    assert first > 0 and second > 0
    assert first + second == records.where(F.col("topic") == vocab.TOPIC_SCANS).count()

    decoded = decode_scan_messages(records)
    broken = F.coalesce(F.col("reject_reason") == REJECT_NOT_OBJECT, F.lit(False))
    scans = decoded.where(~broken).select(*SCAN_COLUMNS)
    graded = kpis.flight_kpis(scans)
    want = {"bag_events": scans.where(valid_scan()).select("bag_id", "event_type", to_seconds("event_time").alias("event_time")),
            "bag_latest": served_bags(scans), "flight_kpis": kpis.serve_kpis(graded), "alerts": kpis.serve_alerts(graded),
            "itinerary_status": itinerary.flagged_status(scans)}
    for _ in range(2):
        for name, rows in want.items():
            same(results.read_serving_table(spark, folder, name).select(*rows.columns), rows)
        assert results.load_serving_tables(records, folder) == 0
    assert spark.read.parquet(f"{folder}/rejected").count() == decoded.where(broken).count()


@pytest.mark.parametrize("compacted", [False, True])
def test_merged_table_gives_the_result_after_any_batch(spark, compacted):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = MergedTable(spark, tempfile.mkdtemp(prefix="merged-"), schema, lambda df: df.groupBy("k").agg(F.sum("n").alias("n")))
    for batch in range(4):
        table.add(spark.createDataFrame([("a", 1), (f"b{batch}", 5)], schema), batch)
        if compacted and batch == 2:
            table.compact(1)
    table.add(spark.createDataFrame([("a", 2)], schema), 3)  # tried again: replaces what it had added
    table.add(spark.createDataFrame([], schema), 4)
    assert dict(table.read(3).collect()) == {"a": 5, "b0": 5, "b1": 5, "b2": 5}
    assert dict(table.read(1).collect()) == {"a": 2, "b0": 5, "b1": 5}
    assert dict(table.changed(3, ["k"]).collect()) == {"a": 5}
    assert table.changed(4, ["k"]).count() == 0


def test_stream_of_no_scans_publishes_nothing(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="none-")
    tables.scans(spark, tables_dir).limit(0).write.parquet(f"{work}/scans")
    results.start_result_topics(scan_stream(spark, f"{work}/scans"), work, f"{work}/checkpoint").awaitTermination()


def test_first_batch_is_its_own_result_and_later_ones_are_merged(spark):
    table = MergedTable(spark, tempfile.mkdtemp(prefix="merged-"), T.StructType.fromDDL("k string, n long"),
                        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")))
    for batch, n in enumerate((1, 2)):
        table.add(spark.createDataFrame([("a", n)], "k string, n long"), batch)
    plans = [table.changed(batch, ["k"]) for batch in (0, 1)]
    assert [dict(p.collect()) for p in plans] == [{"a": 1}, {"a": 3}]
    assert ["Exchange" in p._jdf.queryExecution().executedPlan().toString() for p in plans] == [False, True]
