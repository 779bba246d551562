"""Round trips of the writers: what is written parses back to what went in."""

from __future__ import annotations

from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.plans import feeds, operations
from bagtrail.schemas import SCAN, SCAN_COLUMNS, SCAN_MESSAGE
from bagtrail.session import new_run_dir
from bagtrail.sources import changelog, sinks, tables
from tests.conftest import rows_of_spark


def _multiset(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))


def test_ndjson_lines_parse_back_to_the_scans(spark, tables_dir):
    lines = feeds.export_ndjson(spark, tables_dir)
    scans = tables.scans(spark, tables_dir).select(*SCAN_COLUMNS)
    parsed = lines.select(F.from_json("line", SCAN, {"timestampFormat":
                                                     sinks.JSON_TIMESTAMP_FORMAT}).alias("r"))
    back = parsed.select(*[F.col(f"r.{c}").alias(c) for c in SCAN_COLUMNS])
    assert lines.count() == scans.count()
    assert _multiset(back) == _multiset(scans)


def test_published_messages_parse_back_and_are_counted(spark, tables_dir):
    msgs = sinks.publish_messages(
        changelog.current_schedules(tables.schedules(spark, tables_dir)),
        changelog.current_assignments(tables.assignments(spark, tables_dir)),
        tables.scans(spark, tables_dir))
    import tempfile
    counts = sinks.write_topics(msgs, tempfile.mkdtemp(prefix="topics-"))
    scans = tables.scans(spark, tables_dir)
    assert counts[vocab.TOPIC_SCANS] == scans.count()
    assert counts[vocab.TOPIC_ASSIGNMENTS] == tables.assignments(spark, tables_dir).select(
        "bag_id").distinct().count()
    scan_values = msgs.where(F.col("topic") == vocab.TOPIC_SCANS).select(
        F.from_json("value", SCAN_MESSAGE).alias("r"))
    back = scan_values.select(*[
        F.to_timestamp(F.col(f"r.{c}")).alias(c) if c in ("event_time", "ingest_time")
        else F.col(f"r.{c}").alias(c) for c in SCAN_COLUMNS])
    want = scans.select(*[F.bround(c, 4).alias(c) if c == "confidence" else c
                          for c in SCAN_COLUMNS])
    assert _multiset(back) == _multiset(want)


def test_due_slice_writes_the_flights_and_assignments_it_refers_to(spark, tables_dir):
    folder = f"{new_run_dir(spark, 'test')}/due"
    due = feeds.write_due_slice(spark, tables_dir, folder)
    flights, bags = ({r[0] for r in due.scans.select(c).collect()} for c in ("flight_id", "bag_id"))
    known = changelog.current_schedules(tables.schedules(spark, tables_dir)).select("flight_id").collect()
    assigned = changelog.current_assignments(tables.assignments(spark, tables_dir)).select("bag_id").collect()
    assert flights and bags
    assert sorted(r.flight_id for r in due.flights.collect()) == sorted(flights & {r[0] for r in known})
    assert sorted(r.bag_id for r in due.assignments.collect()) == sorted(bags & {r[0] for r in assigned})
    assert spark.read.parquet(f"{folder}/scans").count() == due.scans.count()


def test_served_rows_are_appended(spark, tables_dir):
    table = f"{new_run_dir(spark, 'test')}/alerts"
    n = operations.serve_alerts(spark, tables_dir, table=table).count()
    assert n > 0 and operations.serve_alerts(spark, tables_dir, table=table).count() == 2 * n


def test_schedule_topic_decodes_like_the_schedule_table(spark, tables_dir):
    from bagtrail.schemas import SCHEDULE_MESSAGE
    from bagtrail.sources.topics import decode_messages

    records = tables.topic_records(spark, tables_dir)
    decoded = decode_messages(records, vocab.TOPIC_SCHEDULES, SCHEDULE_MESSAGE, key_field="flight_id")
    raw = records.where((F.col("topic") == vocab.TOPIC_SCHEDULES) & F.col("value").isNotNull())
    parsed = raw.where(F.get_json_object("value", "$.flight_id").isNotNull()
                       & (F.get_json_object("value", "$.flight_id") != ""))
    assert decoded.count() == parsed.count()
    assert decoded.where(F.col("flight_id").isNull()).count() == 0


def _written(spark, folder):
    return [r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").collect()]


def test_exported_lines_are_compressed_unless_asked_for_plain(spark, tables_dir):
    folder = new_run_dir(spark, "test")
    scans = tables.scans(spark, tables_dir).limit(100).localCheckpoint()
    sinks.export_ndjson(scans, f"{folder}/small")
    sinks.export_ndjson(scans, f"{folder}/plain", compression="none")
    assert {p.endswith(".json.gz") for p in _written(spark, f"{folder}/small") if "part-" in p} == {True}
    assert {p.endswith(".json") for p in _written(spark, f"{folder}/plain") if "part-" in p} == {True}
    assert _multiset(sinks.read_lines(spark, f"{folder}/small")) == _multiset(sinks.read_lines(spark, f"{folder}/plain"))


def test_messages_are_written_unsorted_and_compressed(spark):
    """Made-up messages: sorting them by topic would hold all messages of a task."""
    rows = spark.range(0, 300, 1, 1).select(
        F.element_at(F.array(*map(F.lit, (vocab.TOPIC_SCANS, vocab.TOPIC_SCHEDULES, vocab.TOPIC_ASSIGNMENTS))), (F.col("id") % 3 + 1).cast("int"))
        .alias("topic"), F.col("id").cast("string").alias("key"), F.lit("{}").alias("value"))
    folder = new_run_dir(spark, "test")
    assert set(sinks.write_topics(rows, folder).values()) == {100}
    files = [p for p in _written(spark, folder) if p.endswith(".parquet")]
    assert len(files) == 3 and all(".zstd." in p for p in files)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "4"
