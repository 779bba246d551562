"""Dashboard aggregates over latest-bag rows: shares, stage mixes, fleet coverage and top-k lists.

Inputs are latest-bag rows (one per bag, see :mod:`bagtrail.operators.latest`), or the served
history for the per-minute series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import col, present, share_pct, stage_bucket, to_seconds, ts_literal


def scope_filter(customer: str | None = None, flight: str | None = None) -> Column | None:
    """Equality scope on customer and flight; ``flight='__all'`` or None switches the flight off."""
    cond = None
    if customer is not None:
        cond = col("customer_id") == F.lit(customer)
    if flight is not None and flight != vocab.ALL_FLIGHTS:
        f_cond = col("flight_id") == F.lit(flight)
        cond = f_cond if cond is None else cond & f_cond
    return cond


def stage_share(bags: DataFrame, event_type: str) -> DataFrame:
    """One row: percentage of bags whose latest scan has ``event_type``; null for no bags."""
    return bags.agg(share_pct(F.count_if(col("event_type") == event_type), F.count(F.lit(1)))
                    .alias("value"))


def bag_count(bags: DataFrame) -> DataFrame:
    return bags.agg(F.count(F.lit(1)).alias("value"))


def stage_mix(bags: DataFrame) -> DataFrame:
    """One row of bag counts per stage bucket; all zero for no bags."""
    bucket = stage_bucket("event_type")
    return bags.agg(*[F.count_if(bucket == name).alias(name) for name in vocab.BUCKET_NAMES])


def stage_totals(bags: DataFrame) -> DataFrame:
    """Bags per non-empty stage bucket, largest first."""
    return (bags.groupBy(stage_bucket("event_type").alias("stage"))
            .agg(F.count(F.lit(1)).alias("bags"))
            .orderBy(F.col("bags").desc(), F.col("stage")))


def newest_bags(bags: DataFrame, limit: int, columns: list[str | Column]) -> DataFrame:
    """The ``limit`` bags with the newest latest scan (cut to seconds), ties by bag id."""
    return (bags.withColumn("event_time", to_seconds("event_time"))
            .orderBy(F.col("event_time").desc(), F.col("bag_id"))
            .limit(limit)
            .select(*columns))


def flight_coverage(bags: DataFrame, as_of: str | dt.datetime, lookback_days: int = 7) -> DataFrame:
    """Per flight with a latest bag scanned in the look-back: bags, bags on the plane and bags on
    the carousel, counted by each bag's latest scan."""
    since = ts_literal(as_of) - F.make_interval(days=F.lit(lookback_days))
    return (bags.where(col("flight_id").isNotNull())
            .groupBy("flight_id")
            .agg(F.max("event_time").alias("_last"),
                 F.count(F.lit(1)).alias("bags_total"),
                 F.count_if(col("event_type") == vocab.LOAD_EVENT).alias("bags_on_plane"),
                 F.count_if(col("event_type") == vocab.CAROUSEL_EVENT).alias("bags_on_tray"))
            .where(F.col("_last") >= since)
            .select("flight_id", to_seconds("_last").alias("last_event_time"),
                    "bags_total", "bags_on_plane", "bags_on_tray"))


def count_flights(coverage: DataFrame, cond: Column | None = None) -> DataFrame:
    """One row: number of coverage flights meeting ``cond`` (all when None)."""
    agg = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return coverage.agg(agg.cast("long").alias("value"))


def low_load(threshold: float = 0.9) -> Column:
    """Still loading: nothing on the carousel, something on the plane, under ``threshold`` loaded."""
    return ((F.col("bags_on_tray") == 0) & (F.col("bags_on_plane") > 0)
            & (F.col("bags_on_plane") / F.col("bags_total") < threshold))


def low_carousel(threshold: float = 0.9) -> Column:
    """Unloading with under ``threshold`` of the bags on the carousel."""
    return ((F.col("bags_on_tray") > 0)
            & (F.col("bags_on_tray") / F.col("bags_total") < threshold))


def pre_departure(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Flights with no bag on the carousel and not every bag on the plane, least loaded first."""
    return (coverage.where((F.col("bags_on_tray") == 0) & (F.col("bags_on_plane") < F.col("bags_total")))
            .withColumn("pct_on_plane", share_pct(F.col("bags_on_plane"), F.col("bags_total")))
            .orderBy(F.col("pct_on_plane").asc_nulls_first(), F.col("flight_id"))
            .limit(limit)
            .select("flight_id", "bags_total", "bags_on_plane", "pct_on_plane", "bags_on_tray"))


def in_flight(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Flights with bags on the plane and none on the carousel, least loaded first."""
    return (coverage.where((F.col("bags_on_tray") == 0) & (F.col("bags_on_plane") > 0))
            .withColumn("pct_on_plane", share_pct(F.col("bags_on_plane"), F.col("bags_total")))
            .orderBy(F.col("pct_on_plane").asc_nulls_first(), F.col("flight_id"))
            .limit(limit)
            .select("flight_id", "bags_total", "bags_on_plane", "pct_on_plane"))


def arrived(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Flights with bags on the carousel, least delivered first."""
    return (coverage.where(F.col("bags_on_tray") > 0)
            .withColumn("pct_on_tray", share_pct(F.col("bags_on_tray"), F.col("bags_total")))
            .orderBy(F.col("pct_on_tray").asc_nulls_first(), F.col("flight_id"))
            .limit(limit)
            .select("flight_id", "bags_total", "bags_on_tray", "pct_on_tray", "bags_on_plane"))


def events_per_minute(scans: DataFrame, scope: Column | None, start: str | dt.datetime,
                      end: str | dt.datetime) -> DataFrame:
    """Scan counts per minute of event time for scans in ``scope`` whose time, cut to seconds, lies
    in ``[start, end]``; minutes without scans are absent.

    The range is also applied to the raw scan time (widened by the second the cut removes) so that
    it reaches the Parquet scan and skips row groups.
    """
    lo, hi = ts_literal(start), ts_literal(end)
    rows = scans.where(present("bag_id")
                       & (col("event_time") >= lo)
                       & (col("event_time") < hi + F.expr("INTERVAL 1 SECOND")))
    if scope is not None:
        rows = rows.where(scope)
    rows = rows.where(to_seconds("event_time").between(lo, hi))
    return (rows.groupBy(F.date_trunc("minute", "event_time").alias("ts"))
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy("ts"))
