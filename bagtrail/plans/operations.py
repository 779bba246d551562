"""Operations views: served KPI and alert rows, the operator lists built on them, the itinerary
status table and the three monitors.

KPI windows are 10-second tumbling windows of arrival time (``ingest_time``). Each query takes
``(spark, tables_dir)`` and reads ``bag_scans``. Monitors look back two minutes from ``as_of`` and
filter arrivals before aggregating, so they read only the recent end of the history. Given
``kpi_table`` (the ``flight_kpis`` table the KPI job keeps), the KPI views read it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import format_seconds
from bagtrail.operators import itinerary, kpis
from bagtrail.plans.serving import flagged_itineraries, kpi_rows
from bagtrail.plans.sql import FLAGGED_STATUS, KPI_WINDOWS, LATEST_ITINERARIES
from bagtrail.session import append_table, new_run_dir
from bagtrail.sources import tables
from bagtrail.streaming.versioned import synchronise

AS_OF = "2026-03-12 15:00:00"
MONITOR_LOOKBACK = "2 MINUTES"


def serve_flight_kpis(spark: SparkSession, tables_dir: str,
                      kpi_table: str | None = None, table: str | None = None) -> DataFrame:
    """Append the served rows of all flight KPI windows to ``table`` (by default a new one) and return it."""
    rows = kpis.serve_kpis(kpi_rows(spark, tables_dir, kpi_table))
    return append_table(rows, table or f"{new_run_dir(spark, 'served')}/flight_kpis")


def serve_alerts(spark: SparkSession, tables_dir: str, kpi_table: str | None = None,
                 table: str | None = None) -> DataFrame:
    """Append the served alerts of all flight KPI windows to ``table`` (by default a new one) and return it."""
    rows = kpis.serve_alerts(kpi_rows(spark, tables_dir, kpi_table))
    return append_table(rows, table or f"{new_run_dir(spark, 'served')}/alerts")


def ops_most_missing(spark: SparkSession, tables_dir: str, limit: int = 50,
                     kpi_table: str | None = None) -> DataFrame:
    """The ``limit`` KPI windows with the most missing scans."""
    served = kpis.serve_kpis(kpi_rows(spark, tables_dir, kpi_table))
    return (served.orderBy(F.col("missing_bags").desc(), F.col("flight_id"), F.col("dep_time"))
            .limit(limit)
            .select("flight_id", "loaded_pct", "missing_bags", "freshness_sec"))


def alert_log(spark: SparkSession, tables_dir: str, limit: int = 200,
              kpi_table: str | None = None) -> DataFrame:
    """The ``limit`` newest alerts: creation time as text, severity and payload."""
    alerts = kpis.serve_alerts(kpi_rows(spark, tables_dir, kpi_table))
    return (alerts.orderBy(F.col("created_at").desc(), F.col("flight_id"))
            .limit(limit)
            .select(format_seconds("created_at").alias("time"), "severity", "payload"))


def serve_itinerary_status(spark: SparkSession, tables_dir: str,
                           status_table: str | None = None, table: str | None = None) -> DataFrame:
    """Upsert the status rows of flagged itineraries into ``table`` (by default a new one), delete those of
    itineraries that recovered, and return it."""
    status = flagged_itineraries(spark, tables_dir, status_table)
    return synchronise(status.withColumn("updated_at", F.current_timestamp()),
                       table or f"{new_run_dir(spark, 'served')}/itinerary_status", ["itinerary_id"])


def itineraries_at_risk(spark: SparkSession, tables_dir: str, limit: int = 100,
                        status_table: str | None = None) -> DataFrame:
    """The ``limit`` most recent flagged itineraries with state and risk reason."""
    status = flagged_itineraries(spark, tables_dir, status_table)
    return (itinerary.newest_status(status, limit)
            .select("itinerary_id", "journey_state", "risk_reason", "latest_event_time"))


def _recent_windows(spark: SparkSession, tables_dir: str, as_of: str, require_flight: bool,
                    kpi_table: str | None = None) -> DataFrame:
    recent = kpis.in_lookback("window_end", as_of, MONITOR_LOOKBACK)
    if kpi_table:
        # The same bound on the window start, a key of the table, reaches the Parquet scan.
        starts = kpis.in_lookback("window_start", as_of, f"{MONITOR_LOOKBACK} 10 SECONDS")
        return kpi_rows(spark, tables_dir, kpi_table, require_flight).where(starts & recent)
    scans = kpis.recent_ingest(tables.scans(spark, tables_dir), as_of, MONITOR_LOOKBACK)
    return kpis.flight_kpis(scans, require_flight=require_flight).where(recent)


def _count_monitor(windows: DataFrame, severity: str) -> DataFrame:
    value = F.count_if(F.col("severity") == severity).cast("long")
    return windows.agg(value.alias("value")).withColumn("firing", F.col("value") > 0)


def monitor_critical(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                     kpi_table: str | None = None) -> DataFrame:
    """Number of CRITICAL alerts created in the two minutes before ``as_of``."""
    windows = _recent_windows(spark, tables_dir, as_of, False, kpi_table)
    return _count_monitor(windows, vocab.SEVERITY_CRITICAL)


def monitor_warn(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                 kpi_table: str | None = None) -> DataFrame:
    """Number of WARN alerts created in the two minutes before ``as_of``."""
    windows = _recent_windows(spark, tables_dir, as_of, False, kpi_table)
    return _count_monitor(windows, vocab.SEVERITY_WARN)


def monitor_freshness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                      firing_above_sec: int = 60, kpi_table: str | None = None) -> DataFrame:
    """Worst served freshness among KPI windows updated in the two minutes before ``as_of``."""
    windows = _recent_windows(spark, tables_dir, as_of, True, kpi_table)
    served = kpis.serve_kpis(windows)
    value = F.coalesce(F.max("freshness_sec"), F.lit(0)).cast("long")
    return served.agg(value.alias("value")).withColumn("firing", F.col("value") > firing_above_sec)


SERVE_FLIGHT_KPIS_SQL = f"""WITH {KPI_WINDOWS}
SELECT flight_id,
       coalesce(split_part(split_part(flight_id, '|', 3), '->', 1), '') AS airport_origin,
       coalesce(split_part(split_part(flight_id, '|', 3), '->', 2), '') AS airport_dest,
       ws AS dep_time, we AS arr_time, loaded / events AS loaded_pct,
       greatest(missing, 0) AS missing_bags, coalesce(greatest(fresh, 0), 0) AS freshness_sec,
       we AS updated_at
FROM kpi WHERE flight_id <> ''"""

SERVE_ALERTS_SQL = f"""WITH {KPI_WINDOWS}
SELECT flight_id,
       CASE WHEN fresh > 120 THEN 'freshness_lag' ELSE 'missing_bags' END AS rule_id,
       ws AS window_start,
       CASE WHEN fresh > 120 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       '{{"missing":' || missing || ',"window_start":"' || strftime(ws, '%Y-%m-%d %H:%M:%S')
         || '","window_end":"' || strftime(we, '%Y-%m-%d %H:%M:%S') || '"}}' AS payload,
       we AS created_at
FROM kpi WHERE flight_id <> '' AND missing > 0"""

OPS_MOST_MISSING_SQL = f"""WITH {KPI_WINDOWS}
SELECT flight_id, loaded / events AS loaded_pct, missing AS missing_bags,
       coalesce(greatest(fresh, 0), 0) AS freshness_sec
FROM kpi WHERE flight_id <> ''
ORDER BY missing DESC, flight_id, ws LIMIT 50"""

ALERT_LOG_SQL = f"""WITH {KPI_WINDOWS}
SELECT strftime(we, '%Y-%m-%d %H:%M:%S') AS time,
       CASE WHEN fresh > 120 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       '{{"missing":' || missing || ',"window_start":"' || strftime(ws, '%Y-%m-%d %H:%M:%S')
         || '","window_end":"' || strftime(we, '%Y-%m-%d %H:%M:%S') || '"}}' AS payload
FROM kpi WHERE flight_id <> '' AND missing > 0
ORDER BY we DESC, flight_id LIMIT 200"""

SERVE_ITINERARY_STATUS_SQL = f"""WITH {LATEST_ITINERARIES}, {FLAGGED_STATUS}
SELECT itinerary_id, journey_state, latest_event, latest_event_time, connection_airport,
       risk_reason, NULL AS updated_at
FROM status"""

ITINERARIES_AT_RISK_SQL = f"""WITH {LATEST_ITINERARIES}, {FLAGGED_STATUS}
SELECT itinerary_id, journey_state, risk_reason, latest_event_time FROM status
ORDER BY latest_event_time DESC, itinerary_id LIMIT 100"""

_MONITOR_WINDOWS = f"""kpi.we > TIMESTAMP '{AS_OF}' - INTERVAL 2 MINUTE
  AND kpi.we <= TIMESTAMP '{AS_OF}'"""

MONITOR_CRITICAL_SQL = f"""WITH {KPI_WINDOWS}
SELECT count(*) AS value, count(*) > 0 AS firing FROM kpi
WHERE missing > 0 AND fresh > 120 AND {_MONITOR_WINDOWS}"""

MONITOR_WARN_SQL = f"""WITH {KPI_WINDOWS}
SELECT count(*) AS value, count(*) > 0 AS firing FROM kpi
WHERE missing > 0 AND (fresh IS NULL OR fresh <= 120) AND {_MONITOR_WINDOWS}"""

MONITOR_FRESHNESS_SQL = f"""WITH {KPI_WINDOWS}
SELECT coalesce(max(coalesce(greatest(fresh, 0), 0)), 0) AS value,
       coalesce(max(coalesce(greatest(fresh, 0), 0)), 0) > 60 AS firing
FROM kpi WHERE flight_id <> '' AND {_MONITOR_WINDOWS}"""
