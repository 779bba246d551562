"""Flight KPIs per tumbling window, their severity, and the served KPI and alert rows.

The window aggregate is a plain ``groupBy(flight_id, window(...))`` of counts and a maximum, so it
runs as a hash aggregate with a map-side partial step: a flight that carries a large share of the
scans is split across windows and pre-aggregated before the shuffle. The same function serves the
streaming job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import (col, format_seconds, present, route_part, ts_literal,
                                        whole_seconds_between)

KPI_COLUMNS = ["flight_id", "window_start", "window_end", "events", "loaded", "missing",
               "freshness_sec", "severity"]


def window_kpis(scans: DataFrame, time_column: str = "ingest_time", width: str = "10 seconds",
                require_flight: bool = False) -> DataFrame:
    """Per flight and tumbling window of ``time_column`` (aligned to the epoch): scans, load scans,
    other scans and the latest scan time. Rows without a flight are ignored; with
    ``require_flight`` empty flight ids are ignored too."""
    key_ok = present("flight_id") if require_flight else col("flight_id").isNotNull()
    return (scans.where(key_ok)
            .groupBy("flight_id", F.window(time_column, width).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(col("event_type") == vocab.LOAD_EVENT).alias("loaded"),
                 F.max("event_time").alias("latest_event_time"))
            .select("flight_id",
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    "events", "loaded",
                    (F.col("events") - F.col("loaded")).alias("missing"),
                    "latest_event_time"))


def with_severity(kpis: DataFrame, critical_after_sec: int = 120) -> DataFrame:
    """Freshness (whole seconds from the latest scan time to the window end, may be negative) and
    severity: CRITICAL when scans are missing and freshness exceeds the limit, WARN when scans are
    missing, else OK."""
    fresh = whole_seconds_between("latest_event_time", "window_end").cast("double")
    missing = F.col("missing") > 0
    return (kpis.withColumn("freshness_sec", fresh)
            .withColumn("severity",
                        F.when(missing & (F.col("freshness_sec") > critical_after_sec),
                               F.lit(vocab.SEVERITY_CRITICAL))
                        .when(missing, F.lit(vocab.SEVERITY_WARN))
                        .otherwise(F.lit(vocab.SEVERITY_OK)))
            .select(*KPI_COLUMNS))


def flight_kpis(scans: DataFrame, time_column: str = "ingest_time", width: str = "10 seconds",
                require_flight: bool = False, critical_after_sec: int = 120) -> DataFrame:
    """Window KPIs with freshness and severity, one row per flight and window holding a scan."""
    return with_severity(window_kpis(scans, time_column, width, require_flight), critical_after_sec)


def window_alerts(kpis: DataFrame) -> DataFrame:
    """Windows whose severity is not OK."""
    return (kpis.where(F.col("severity") != vocab.SEVERITY_OK)
            .select("flight_id", "window_start", "window_end", "severity", "missing"))


def serve_kpis(kpis: DataFrame) -> DataFrame:
    """Rows of the served KPI table: route out of the flight id, load ratio, floored counts."""
    fresh = F.coalesce(F.greatest(F.col("freshness_sec"), F.lit(0.0)), F.lit(0.0)).cast("long")
    return kpis.where(present("flight_id")).select(
        "flight_id",
        route_part("flight_id", 1).alias("airport_origin"),
        route_part("flight_id", 2).alias("airport_dest"),
        F.col("window_start").alias("dep_time"),
        F.col("window_end").alias("arr_time"),
        F.coalesce(F.try_divide(F.col("loaded").cast("double"), F.col("events").cast("double")),
                   F.lit(0.0)).alias("loaded_pct"),
        F.greatest(F.col("missing"), F.lit(0)).cast("long").alias("missing_bags"),
        fresh.alias("freshness_sec"),
        F.col("window_end").alias("updated_at"),
    )


def alert_payload(missing: Column, start: Column, end: Column) -> Column:
    """Compact JSON ``{"missing":N,"window_start":"...","window_end":"..."}``."""
    return F.to_json(F.struct(missing.alias("missing"),
                              format_seconds(start).alias("window_start"),
                              format_seconds(end).alias("window_end")))


def serve_alerts(kpis: DataFrame) -> DataFrame:
    """Rows of the served alerts table, one per window with missing scans."""
    return kpis.where(present("flight_id") & (F.col("severity") != vocab.SEVERITY_OK)).select(
        "flight_id",
        F.when(F.col("severity") == vocab.SEVERITY_CRITICAL, F.lit(vocab.RULE_FRESHNESS_LAG))
        .otherwise(F.lit(vocab.RULE_MISSING_BAGS)).alias("rule_id"),
        "window_start",
        "severity",
        alert_payload(F.col("missing"), F.col("window_start"), F.col("window_end")).alias("payload"),
        F.col("window_end").alias("created_at"),
    )


def recent_ingest(scans: DataFrame, as_of: str | dt.datetime, lookback: str,
                  width_seconds: int = 10) -> DataFrame:
    """Scans that can fall in a window ending within ``lookback`` before ``as_of``.

    A window ending in ``(as_of - lookback, as_of]`` holds arrivals in
    ``[as_of - lookback - width, as_of)``; filtering on arrival time first lets monitors skip the
    rest of the history at the Parquet scan.
    """
    end = ts_literal(as_of)
    start = end - F.expr(f"INTERVAL {lookback}") - F.make_interval(secs=F.lit(width_seconds))
    return scans.where((col("ingest_time") >= start) & (col("ingest_time") < end))


def in_lookback(column: str, as_of: str | dt.datetime, lookback: str) -> Column:
    end = ts_literal(as_of)
    return (F.col(column) > end - F.expr(f"INTERVAL {lookback}")) & (F.col(column) <= end)
