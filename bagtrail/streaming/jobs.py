"""Continuous jobs over the scan stream.

Every job takes a streaming DataFrame of scans (see :mod:`bagtrail.streaming.source`), a
checkpoint folder and output tables, and returns the running ``StreamingQuery``. Outputs are
written per micro-batch in a way that a retried batch replaces instead of duplicating, and the
checkpoint lets a stopped job resume without loss or double counting. Pass
``trigger={"availableNow": True}`` to replay what is there and stop, or a processing-time trigger
to run continuously.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagtrail.functions.columns import SCAN_ORDER, col, is_flagged, journey_state, to_seconds, valid_scan
from bagtrail.operators import kpis
from bagtrail.operators.latest import BAG_COLUMNS, LATEST_ORDER, top_one_agg, with_attribute_order
from bagtrail.streaming.versioned import DELETED, VERSION, write_version

Trigger = Mapping[str, object]
REPLAY: Trigger = {"availableNow": True}


def _start(frame: DataFrame, checkpoint: str, trigger: Trigger, mode: str, batch_fn=None,
           name: str | None = None) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**trigger)
    return writer.foreachBatch(batch_fn).start()


# -- latest bag ----------------------------------------------------------------------------------

def start_bag_latest(scans: DataFrame, table: str, checkpoint: str,
                     trigger: Trigger = REPLAY) -> StreamingQuery:
    """Keep the latest valid scan of every bag and upsert it into the ``bag_latest`` table.

    State is one row per bag (``max_by`` of the row by scan order); invalid scans are skipped and
    a late scan simply loses the ranking. Times are cut to seconds after ranking.
    """
    order_only = [c for c in SCAN_ORDER if c not in BAG_COLUMNS]
    rows = with_attribute_order(scans.where(valid_scan()).select(*BAG_COLUMNS, *order_only))
    latest = top_one_agg(rows, ["bag_id"], BAG_COLUMNS, LATEST_ORDER)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c
                              for c in BAG_COLUMNS],
                            F.current_timestamp().alias("updated_at"))
        write_version(rows, batch_id, table, sort_by=["bag_id"])

    return _start(latest, checkpoint, trigger, "update", upsert)


# -- flight KPIs and alerts -----------------------------------------------------------------------

KPI_KEYS = ["flight_id", "window_start", "window_end"]


def sum_kpi_parts(parts: DataFrame) -> DataFrame:
    """One row per flight and window from partial counts."""
    return parts.groupBy(*KPI_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("events", "loaded", "missing")],
        F.max("latest_event_time").alias("latest_event_time"))


def merge_kpi_parts(parts: DataFrame) -> DataFrame:
    """Graded KPI windows from the partial counts that the micro-batches wrote."""
    return kpis.with_severity(sum_kpi_parts(parts))


def read_flight_kpis(spark: SparkSession, table: str) -> DataFrame:
    """The ``flight_kpis`` table that :func:`start_flight_kpis` keeps, one row per flight and window."""
    return merge_kpi_parts(spark.read.parquet(table))


def start_flight_kpis(scans: DataFrame, kpi_table: str, alert_table: str, checkpoint: str,
                      trigger: Trigger = REPLAY, width: str = "10 seconds",
                      processing_time: bool = False) -> StreamingQuery:
    """Per flight and tumbling arrival window: counts, freshness and severity into the KPI table,
    and the windows that are not OK into the alerts table.

    Arrival time (``ingest_time``) drives the windows, so a replay gives the live answer; with
    ``processing_time`` the windows follow the clock of the job instead (column ``proc_time``).
    Every scan counts, however late: each micro-batch writes its own partial counts, and readers add
    them up (:func:`read_flight_kpis`), so the job keeps no state. Alerts are graded anew for the
    windows that a batch touches, from all counts up to that batch.
    """
    time_column = "ingest_time"
    if processing_time:
        time_column = "proc_time"
        scans = scans.withColumn(time_column, F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        own = kpis.window_kpis(batch, time_column, width).persist()
        try:
            span = own.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
            if span["lo"] is None:
                return
            write_version(own, batch_id, kpi_table)
        finally:
            own.unpersist()
        parts = batch.sparkSession.read.parquet(kpi_table)
        touched = parts.where(F.col(VERSION) == batch_id)
        known = parts.where((F.col(VERSION) <= batch_id) & F.col("window_start").between(span["lo"], span["hi"]))
        graded = merge_kpi_parts(known.join(touched.select(*KPI_KEYS), KPI_KEYS, "left_semi"))
        write_version(kpis.window_alerts(graded), batch_id, alert_table)

    return _start(scans, checkpoint, trigger, "append", write)


def start_event_time_kpis(scans: DataFrame, table: str, checkpoint: str,
                          trigger: Trigger = REPLAY, lateness: str = "10 minutes",
                          width: str = "10 seconds") -> StreamingQuery:
    """Flight KPIs on tumbling scan-time windows, tolerating ``lateness`` of disorder; scans later
    than that may be dropped, which bounds the state."""
    rows = scans.where(col("event_time").isNotNull()).withWatermark("event_time", lateness)
    windows = kpis.window_kpis(rows, "event_time", width)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.drop("latest_event_time"), batch_id, table)

    return _start(windows, checkpoint, trigger, "update", write)


# -- itinerary notifications ----------------------------------------------------------------------

def start_itinerary_status(scans: DataFrame, table: str, checkpoint: str,
                           trigger: Trigger = REPLAY) -> StreamingQuery:
    """Classify each itinerary by its latest scan; upsert notifications of flagged itineraries and
    delete the notification of one that leaves the flagged states."""
    rows = scans.where(col("itinerary_id").isNotNull() & col("event_time").isNotNull())
    latest = top_one_agg(rows, ["itinerary_id"],
                         ["itinerary_id", "event_type", "airport", "event_time", "ingest_time"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state = journey_state("event_type")
        out = batch.select("itinerary_id", state.alias("journey_state"),
                           F.col("event_type").alias("last_event_type"),
                           F.col("airport").alias("last_airport"),
                           F.col("event_time").alias("last_event_time"),
                           F.col("ingest_time").alias("updated_at"),
                           (~is_flagged(state)).alias(DELETED))
        write_version(out, batch_id, table, sort_by=["itinerary_id"])

    return _start(latest, checkpoint, trigger, "update", upsert)


# -- history load ---------------------------------------------------------------------------------

HISTORY_COLUMNS = ["bag_id", "itinerary_id", "customer_id", "flight_id", "leg_index", "airport",
                   "event_type", "event_time", "ingest_time", "scan_point_id", "reader_type",
                   "confidence", "attributes"]


def write_history(scans: DataFrame, batch_id: int, table: str) -> None:
    """Write the valid scans of a batch to the history table, in partitions that the batch owns."""
    rows = scans.where(valid_scan()).select(
        *[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c for c in HISTORY_COLUMNS])
    out = (rows.withColumn("updated_at", F.current_timestamp())
           .withColumn("event_date", F.to_date("event_time"))
           .withColumn("load_batch", F.lit(int(batch_id)).cast("long"))
           .repartitionByRange("event_date", "bag_id")
           .sortWithinPartitions("bag_id", "event_time"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "load_batch").parquet(table))


def start_history_load(scans: DataFrame, table: str, checkpoint: str,
                       trigger: Trigger = REPLAY) -> StreamingQuery:
    """Append every valid scan to the ``bag_events`` history, partitioned by scan date and sorted
    by bag and time within files; repeated deliveries are kept.

    Each micro-batch owns its ``load_batch`` partitions and overwrites only them, so rerunning a
    failed batch never leaves a second copy.
    """
    return _start(scans, checkpoint, trigger, "append", lambda batch, batch_id: write_history(batch, batch_id, table))
