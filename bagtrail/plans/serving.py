"""Where dashboard panels get their latest-bag rows and KPI windows.

In production the ``bag_latest`` table kept by the streaming job (see
:func:`bagtrail.streaming.jobs.start_bag_latest`) is the source: a panel then reads one row per
bag, filtered at the scan, instead of ranking the whole scan history. Without such a table the
rows are computed from the scans. The same holds for KPI windows and the ``flight_kpis`` table
of :func:`bagtrail.streaming.jobs.start_flight_kpis`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions.columns import after_epoch, present, risk_reason, to_seconds
from bagtrail.operators import itinerary, kpis
from bagtrail.operators.latest import BAG_COLUMNS, latest_bags
from bagtrail.sources import tables
from bagtrail.streaming.jobs import read_flight_kpis
from bagtrail.streaming.versioned import read_current


def dashboard_bags(spark: SparkSession, tables_dir: str, scope: Column | None = None,
                   columns: Sequence[str] = BAG_COLUMNS,
                   latest_table: str | None = None) -> DataFrame:
    """Latest-bag rows in ``scope``: from ``latest_table`` when given, else from the scans."""
    if latest_table:
        rows = read_current(spark, latest_table, ["bag_id"]).select(*columns)
        return rows if scope is None else rows.where(scope)
    return latest_bags(tables.scans(spark, tables_dir), scope, columns)


def kpi_rows(spark: SparkSession, tables_dir: str, kpi_table: str | None = None,
             require_flight: bool = True) -> DataFrame:
    """Graded KPI windows: from the ``flight_kpis`` table the KPI job keeps when given, else
    aggregated from the scans."""
    if kpi_table:
        rows = read_flight_kpis(spark, kpi_table)
        return rows.where(present("flight_id")) if require_flight else rows
    return kpis.flight_kpis(tables.scans(spark, tables_dir), require_flight=require_flight)


def flagged_itineraries(spark: SparkSession, tables_dir: str,
                        status_table: str | None = None) -> DataFrame:
    """Served status rows of flagged itineraries: from the notifications table of
    :func:`bagtrail.streaming.jobs.start_itinerary_status` when given, else from the scans."""
    if status_table:
        rows = read_current(spark, status_table, ["itinerary_id"])
        return (rows.where(present("itinerary_id") & after_epoch("last_event_time"))
                .select("itinerary_id", "journey_state",
                        F.col("last_event_type").alias("latest_event"),
                        to_seconds("last_event_time").alias("latest_event_time"),
                        F.col("last_airport").alias("connection_airport"),
                        risk_reason("journey_state").alias("risk_reason")))
    return itinerary.flagged_status(tables.scans(spark, tables_dir))
