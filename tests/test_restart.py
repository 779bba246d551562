"""Jobs stopped after part of the feed and resumed from their checkpoint give the batch result.

Spark copies the stored scans into a source folder in two arrival-ordered phases (several files
each); each job drains the first phase, stops, and is started again on the same checkpoint after
the second phase lands.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from bagtrail.functions.columns import to_seconds, valid_scan
from bagtrail.operators import itinerary, kpis
from bagtrail.operators.dedupe import dedupe_events
from bagtrail.operators.latest import BAG_COLUMNS, latest_bags
from bagtrail.schemas import SCAN
from bagtrail.sources import tables
from bagtrail.streaming import dedupe, jobs
from bagtrail.streaming.source import scan_stream
from bagtrail.streaming.versioned import read_current
from tests.conftest import rows_of_spark

# Arrival instants that cut the feed into four slices; the job restarts after the second.
CUTS = ["2026-03-11 00:00:00", "2026-03-12 12:00:00", "2026-03-14 00:00:00"]


def same(a, b):
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def _slices(scans):
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("ingest_time") > F.to_timestamp(F.lit(lo)))
        if hi:
            cond = cond & (F.col("ingest_time") <= F.to_timestamp(F.lit(hi)))
        yield scans.where(cond)


def _two_phase(spark, tables_dir, start_job):
    work = tempfile.mkdtemp(prefix="restart-")
    source, checkpoint = f"{work}/source", f"{work}/checkpoint"
    slices = list(_slices(tables.scans(spark, tables_dir)))
    # Each slice lands as its own file, in arrival order, as a feed delivers them.
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(source)
        if i in (1, len(slices) - 1):
            stream = scan_stream(spark, source, max_files_per_trigger=1)
            start_job(stream, checkpoint, work).awaitTermination()
    return work


def test_bag_latest_resumes(spark, tables_dir):
    work = _two_phase(spark, tables_dir,
                      lambda s, c, w: jobs.start_bag_latest(s, f"{w}/latest", c))
    got = read_current(spark, f"{work}/latest", ["bag_id"]).drop("updated_at")
    batch = latest_bags(tables.scans(spark, tables_dir)).select(
        *[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c for c in BAG_COLUMNS])
    same(got.select(*batch.columns), batch)


def test_flight_kpis_resume(spark, tables_dir):
    work = _two_phase(spark, tables_dir, lambda s, c, w: jobs.start_flight_kpis(
        s, f"{w}/kpis", f"{w}/alerts", c))
    got = jobs.read_flight_kpis(spark, f"{work}/kpis")
    want = kpis.flight_kpis(tables.scans(spark, tables_dir))
    same(got.select(*want.columns), want)
    alerts = read_current(spark, f"{work}/alerts", ["flight_id", "window_start"])
    same(alerts.select("flight_id", "window_start", "severity", "missing"),
         kpis.window_alerts(want).select("flight_id", "window_start", "severity", "missing"))


def test_itinerary_status_resumes_and_deletes_recovered(spark, tables_dir):
    work = _two_phase(spark, tables_dir,
                      lambda s, c, w: jobs.start_itinerary_status(s, f"{w}/status", c))
    got = read_current(spark, f"{work}/status", ["itinerary_id"])
    want = itinerary.notifications(tables.scans(spark, tables_dir))
    same(got.select(*want.columns), want)


def test_history_load_resumes_without_copies(spark, tables_dir):
    work = _two_phase(spark, tables_dir,
                      lambda s, c, w: jobs.start_history_load(s, f"{w}/events", c))
    got = spark.read.parquet(f"{work}/events").select(*jobs.HISTORY_COLUMNS)
    want = tables.scans(spark, tables_dir).where(valid_scan()).select(
        *[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c
          for c in jobs.HISTORY_COLUMNS])
    same(got, want)


def test_stream_dedupe_resumes(spark, tables_dir):
    work = _two_phase(spark, tables_dir,
                      lambda s, c, w: dedupe.start_stream_dedupe(s, f"{w}/dedupe", c))
    got = dedupe.read_deduplicated(spark, f"{work}/dedupe").select("event_id", "ingest_time")
    want = dedupe_events(tables.scans(spark, tables_dir)).select("event_id", "ingest_time")
    same(got, want)


def test_flight_kpis_count_scans_in_any_arrival_order(spark, tables_dir):
    """Files that arrive newest first, one to a micro-batch, give the batch result."""
    work = tempfile.mkdtemp(prefix="kpi-order-")
    scans = tables.scans(spark, tables_dir)
    lo, hi = scans.agg(F.unix_seconds(F.min("ingest_time")), F.unix_seconds(F.max("ingest_time"))).first()
    for k in reversed(range(4)):
        part = F.floor(4 * (F.unix_seconds("ingest_time") - lo) / (hi - lo + 1)) == k
        scans.where(part).coalesce(1).write.mode("append").parquet(f"{work}/scans")
        jobs.start_flight_kpis(scan_stream(spark, f"{work}/scans"), f"{work}/kpis", f"{work}/alerts",
                               f"{work}/checkpoint").awaitTermination()
    want = kpis.flight_kpis(scans)
    same(jobs.read_flight_kpis(spark, f"{work}/kpis"), want)
    alerts = read_current(spark, f"{work}/alerts", ["flight_id", "window_start"])
    same(alerts.select("flight_id", "window_start", "severity", "missing"),
         kpis.window_alerts(want).select("flight_id", "window_start", "severity", "missing"))


def test_stream_dedupe_equals_the_batch_rule_in_any_order(spark):
    """Chains of copies up to nine days long, one hour to three days apart; made up, one file to a micro-batch."""
    rng = random.Random(4)
    hour = dt.timedelta(hours=1)
    rows = []
    for event in range(60):
        at = dt.datetime(2026, 3, 9)
        for copy in range(rng.randint(1, 8)):
            rows.append((f"e{event}", at, f"b{copy}"))
            at += rng.choice([0, 1, 24, 47, 48, 49, 72]) * hour
    scans = spark.createDataFrame(rows, "event_id string, ingest_time timestamp, bag_id string")
    scans = scans.select(*[F.col(f.name) if f.name in scans.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCAN.fields])
    work = tempfile.mkdtemp(prefix="dedupe-order-")
    for k in rng.sample(range(5), 5):
        scans.where(F.pmod(F.xxhash64("event_id", "ingest_time", "bag_id"), F.lit(5)) == k).coalesce(1).write.mode("append").parquet(f"{work}/scans")
        dedupe.start_stream_dedupe(scan_stream(spark, f"{work}/scans"), f"{work}/kept", f"{work}/checkpoint").awaitTermination()
    same(dedupe.read_deduplicated(spark, f"{work}/kept").select("event_id", "ingest_time"),
         dedupe_events(scans).select("event_id", "ingest_time"))
