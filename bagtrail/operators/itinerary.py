"""Itinerary journey state from the latest scan of its bags, and the served status rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagtrail.functions.columns import (SCAN_ORDER, after_epoch, is_flagged, journey_state,
                                        risk_reason, to_seconds)
from bagtrail.operators.latest import latest_itinerary_scans

STATUS_COLUMNS = ["itinerary_id", "journey_state", "latest_event", "latest_event_time",
                  "connection_airport", "risk_reason"]


def classify(latest: DataFrame) -> DataFrame:
    """Add the journey state of each itinerary's latest scan."""
    return latest.withColumn("journey_state", journey_state("event_type"))


def flagged_status(scans: DataFrame) -> DataFrame:
    """Served status rows: itineraries whose latest scan puts them at risk, delayed or in
    exception, with the latest event, its time cut to seconds, its airport and the risk reason."""
    latest = classify(latest_itinerary_scans(scans, require_key=True))
    return (latest.where(is_flagged("journey_state") & after_epoch("event_time"))
            .select("itinerary_id", "journey_state",
                    F.col("event_type").alias("latest_event"),
                    to_seconds("event_time").alias("latest_event_time"),
                    F.col("airport").alias("connection_airport"),
                    risk_reason("journey_state").alias("risk_reason")))


def newest_status(status: DataFrame, limit: int) -> DataFrame:
    return status.orderBy(F.col("latest_event_time").desc(), F.col("itinerary_id")).limit(limit)


def notifications(scans: DataFrame) -> DataFrame:
    """Notification rows of the itinerary job: flagged itineraries with their latest scan's type,
    airport and time, and its arrival time as ``updated_at``."""
    latest = classify(latest_itinerary_scans(scans, require_key=False))
    return (latest.where(is_flagged("journey_state"))
            .select("itinerary_id", "journey_state",
                    F.col("event_type").alias("last_event_type"),
                    F.col("airport").alias("last_airport"),
                    F.col("event_time").alias("last_event_time"),
                    F.col("ingest_time").alias("updated_at")))


def journey_state_changes(scans: DataFrame, chunk: str = "minute") -> DataFrame:
    """History of each itinerary's journey state as its scans arrive.

    Scans are taken in arrival order; after each one the itinerary's latest scan so far (by scan
    time) sets its state. One row for the first state and one each time it differs from the one
    before, numbered from 1, stamped with the arrival time of the scan that caused it. A late scan
    that does not become the latest, or a repeated delivery, adds nothing.

    The running latest scan is a prefix maximum over arrival order, computed in two levels so that
    no itinerary has to fit in one task: a running maximum within each (itinerary, arrival
    ``chunk``) slice, and a prefix maximum over the slices' own maxima, one row per slice. The
    state before a slice's first scan comes from that prefix.
    """
    rows = scans.where(F.col("itinerary_id").isNotNull() & F.col("event_time").isNotNull())
    arrival = ["ingest_time", "event_id"] + [c for c in SCAN_ORDER if c not in ("ingest_time",
                                                                                 "event_id")]
    order = F.struct(*[F.col(c) for c in SCAN_ORDER])
    keyed = (rows.select(*dict.fromkeys(["itinerary_id", *SCAN_ORDER]))
             .withColumn("_o", order)
             .withColumn("_chunk", F.date_trunc(chunk, "ingest_time")))
    in_chunk = Window.partitionBy("itinerary_id", "_chunk").orderBy(*arrival)
    keyed = (keyed.withColumn("_run", F.max("_o").over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_pos", F.row_number().over(in_chunk)))
    chunks = keyed.groupBy("itinerary_id", "_chunk").agg(F.max("_o").alias("_chunk_max"))
    before = Window.partitionBy("itinerary_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.max("_chunk_max").over(before)).drop("_chunk_max")
    latest = F.greatest(F.col("_run"), F.col("_before"))
    prev_latest = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(
        F.greatest(F.lag("_run").over(in_chunk), F.col("_before")))
    states = (keyed.join(chunks, ["itinerary_id", "_chunk"])
              .withColumn("_latest", latest)
              .withColumn("journey_state", journey_state(F.col("_latest.event_type")))
              .withColumn("_prev_latest", prev_latest)
              .withColumn("_prev", F.when(F.col("_prev_latest").isNotNull(),
                                          journey_state(F.col("_prev_latest.event_type")))))
    changes = states.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("journey_state")))
    return changes.select(
        "itinerary_id",
        F.row_number().over(Window.partitionBy("itinerary_id").orderBy(*arrival)).alias("version"),
        "journey_state",
        F.col("_latest.event_type").alias("event_type"),
        F.col("ingest_time").alias("changed_at"))
