"""Bag dashboard: bag picker, latest state, served itinerary status and scan history of one bag.

Each query takes ``(spark, tables_dir)`` and reads ``bag_scans``. A bag lookup filters on
``bag_id`` at the Parquet scan, so it reads only the row groups that can hold the bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions.columns import (SCAN_ORDER, after_epoch, attribute, col, format_seconds,
                                        to_seconds, valid_scan)
from bagtrail.operators import dashboard, itinerary
from bagtrail.operators.latest import latest_bags, latest_rows, only_keys
from bagtrail.plans.serving import dashboard_bags, flagged_itineraries
from bagtrail.plans.sql import FLAGGED_STATUS, LATEST_BAGS, LATEST_ITINERARIES, VALID_SCAN
from bagtrail.sources import tables

BAG = "BAG00000000000"


def bag_ids(spark: SparkSession, tables_dir: str, limit: int = 500,
            latest_table: str | None = None) -> DataFrame:
    """The bag picker: the first ``limit`` bag ids with a valid scan, ascending; from the
    ``bag_latest`` table (one row per valid bag) when given."""
    if latest_table:
        ids = dashboard_bags(spark, tables_dir, columns=["bag_id"], latest_table=latest_table)
    else:
        ids = tables.scans(spark, tables_dir).where(valid_scan()).select("bag_id").distinct()
    return ids.orderBy("bag_id").limit(limit)


def bag_state(spark: SparkSession, tables_dir: str, bag: str = BAG) -> DataFrame:
    """Latest known state of one bag; no row for an unknown bag."""
    scans = tables.scans(spark, tables_dir).where(col("bag_id") == F.lit(bag))
    return (latest_rows(scans.where(valid_scan()))
            .select("bag_id", "itinerary_id", "flight_id", "airport", "event_type",
                    to_seconds("event_time").alias("event_time"),
                    to_seconds("ingest_time").alias("ingest_time"),
                    "attributes"))


def bag_itinerary(spark: SparkSession, tables_dir: str, bag: str = BAG,
                  status_table: str | None = None) -> DataFrame:
    """Served status of the itinerary of one bag's latest scan, when that itinerary is flagged;
    from the itinerary job's notifications table when given."""
    scans = tables.scans(spark, tables_dir)
    latest = latest_bags(scans, col("bag_id") == F.lit(bag), ["bag_id", "itinerary_id"])
    wanted = latest.select("itinerary_id")
    if status_table:
        status = flagged_itineraries(spark, tables_dir, status_table)
        return status.join(wanted, "itinerary_id", "left_semi").select(*itinerary.STATUS_COLUMNS)
    of_bag = only_keys(scans, wanted)
    return itinerary.flagged_status(of_bag).select(*itinerary.STATUS_COLUMNS)


def bag_history(spark: SparkSession, tables_dir: str, bag: str = BAG,
                limit: int = 200) -> DataFrame:
    """The oldest ``limit`` scans of one bag with the attributes operators look at."""
    scans = tables.scans(spark, tables_dir)
    rows = scans.where((col("bag_id") == F.lit(bag)) & after_epoch("event_time"))
    return (rows.orderBy(*SCAN_ORDER[:3])
            .limit(limit)
            .select(format_seconds("event_time").alias("time"),
                    F.col("event_type").alias("stage"),
                    "airport", "flight_id",
                    F.col("leg_index").alias("leg"),
                    "reader_type",
                    F.bround("confidence", 3).alias("confidence"),
                    attribute("container_id").alias("container"),
                    attribute("belt").alias("belt"),
                    attribute("carousel").alias("carousel"),
                    attribute("terminal").alias("terminal")))


def ops_latest_bags(spark: SparkSession, tables_dir: str, limit: int = 50,
                    latest_table: str | None = None) -> DataFrame:
    """The ``limit`` most recently scanned bags across the operation; from the ``bag_latest``
    table when given, a top-k over one row per bag."""
    bags = dashboard_bags(spark, tables_dir, latest_table=latest_table)
    return dashboard.newest_bags(bags, limit,
                                 ["bag_id", "flight_id", "airport", "event_type", "event_time"])


BAG_IDS_SQL = f"""SELECT DISTINCT bag_id FROM bag_scans WHERE {VALID_SCAN}
ORDER BY bag_id LIMIT 500"""

BAG_STATE_SQL = f"""WITH {LATEST_BAGS}
SELECT bag_id, itinerary_id, flight_id, airport, event_type,
       timezone('UTC', date_trunc('second', event_time)) AS event_time,
       timezone('UTC', date_trunc('second', ingest_time)) AS ingest_time, attributes
FROM latest WHERE bag_id = '{BAG}'"""

BAG_ITINERARY_SQL = f"""WITH {LATEST_BAGS}, {LATEST_ITINERARIES}, {FLAGGED_STATUS}
SELECT itinerary_id, journey_state, latest_event, latest_event_time, connection_airport, risk_reason
FROM status WHERE itinerary_id IN (SELECT itinerary_id FROM latest WHERE bag_id = '{BAG}')"""

BAG_HISTORY_SQL = f"""SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS time,
       event_type AS stage, airport, flight_id, leg_index AS leg, reader_type,
       round_even(confidence, 3) AS confidence,
       coalesce(attributes['container_id'], '') AS container,
       coalesce(attributes['belt'], '') AS belt,
       coalesce(attributes['carousel'], '') AS carousel,
       coalesce(attributes['terminal'], '') AS terminal
FROM bag_scans
WHERE bag_id = '{BAG}' AND event_time > TIMESTAMPTZ '1970-01-01 00:00:00+00'
ORDER BY event_time, ingest_time, event_id LIMIT 200"""

OPS_LATEST_BAGS_SQL = f"""WITH {LATEST_BAGS}
SELECT bag_id, flight_id, airport, event_type,
       timezone('UTC', date_trunc('second', event_time)) AS event_time
FROM latest ORDER BY event_time DESC, bag_id LIMIT 50"""
