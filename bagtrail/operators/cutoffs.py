"""Flights against their schedule at an instant: bag funnel, load share, missing bags, the
LOW_LOAD_RATE and MISSED_CUTOFF rules, upcoming departures and load progress over time.

``as_of`` is explicit everywhere. Scans count once they have arrived (``ingest_time <= as_of``)
and schedule versions once they are published, so replaying an instant gives the answer the
operation had then. Schedules join to per-flight aggregates on ``flight_id``; both sides are one
row per flight, so the join never multiplies rows and adaptive execution broadcasts whichever side
turns out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import (after_epoch, col, parse_iso_time, present, ratio, stage_rank, ts_literal,
                                        whole_seconds_between)
from bagtrail.operators.stages import FUNNEL_NAMES, funnel_counts
from bagtrail.sources import changelog

ALERT_COLUMNS = ["flight_id", "rule_id", "severity", "expected_bags", "loaded", "missing",
                 "cutoff_ts"]
LOW_LOAD_MINUTES = 20
LOW_LOAD_SHARE = 0.95


def visible_scans(scans: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """Valid scans with a flight that had arrived by ``as_of``."""
    rows = scans.where(present("bag_id") & after_epoch("event_time") & col("flight_id").isNotNull())
    return rows if as_of is None else rows.where(col("ingest_time") <= ts_literal(as_of))


def loaded_bags(scans: DataFrame) -> DataFrame:
    """Per flight: distinct bags with a load scan or a later stage (offloaded, carousel)."""
    rows = scans.where(col("event_type").isin(vocab.LOADED_OR_LATER_EVENTS))
    return (rows.groupBy("flight_id").agg(F.count_distinct("bag_id").alias("loaded")))


def flight_snapshot(schedules: DataFrame, scans: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per scheduled flight at ``as_of``: funnel, expected and loaded bags, missing bags, load
    share and freshness (whole seconds since the flight's latest scan).

    ``schedules`` are the current schedules as published by ``as_of``; ``scans`` the raw scans.
    """
    visible = visible_scans(scans, as_of)
    per_bag = (visible.groupBy("flight_id", "bag_id")
               .agg(F.max(stage_rank("event_type")).alias("rank"),
                    F.max("event_time").alias("_last")))
    stats = funnel_counts(per_bag, F.max("_last").alias("_last"))
    zero = {name: 0 for name in FUNNEL_NAMES}
    return (schedules.select("flight_id", "expected_bags")
            .join(stats, "flight_id", "left")
            .fillna(zero)
            .select("flight_id", "expected_bags", *FUNNEL_NAMES,
                    missing_count(F.col("expected_bags"), F.col("loaded")).alias("missing"),
                    ratio(F.col("loaded"), F.col("expected_bags")).alias("loaded_pct"),
                    whole_seconds_between("_last", ts_literal(as_of)).alias("freshness_sec")))


def missing_count(expected: Column, loaded: Column) -> Column:
    """Expected minus loaded, floored at 0; null when nothing is expected."""
    return F.when(expected.isNotNull(),
                  F.greatest(expected.cast("long") - loaded, F.lit(0))).cast("long")


def _with_loaded(schedules: DataFrame, scans: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    loaded = loaded_bags(visible_scans(scans, as_of))
    return (schedules.join(loaded, "flight_id", "left")
            .withColumn("loaded", F.coalesce("loaded", F.lit(0)).cast("long")))


def _low_load(now: Column, window_minutes: int, min_share: float) -> Column:
    return (col("cutoff_ts").isNotNull()
            & (col("cutoff_ts") < now + F.make_interval(mins=F.lit(window_minutes)))
            & (col("expected_bags") > 0)
            & (col("loaded") / col("expected_bags") < min_share))


def _missed_cutoff(now: Column) -> Column:
    return (col("cutoff_ts").isNotNull() & (now > col("cutoff_ts"))
            & col("expected_bags").isNotNull() & (col("loaded") < col("expected_bags")))


def low_load_alerts(schedules: DataFrame, scans: DataFrame, as_of: str | dt.datetime,
                    window_minutes: int = LOW_LOAD_MINUTES,
                    min_share: float = LOW_LOAD_SHARE) -> DataFrame:
    """LOW_LOAD_RATE warnings: cutoff within ``window_minutes`` (or past) and under ``min_share``
    of the expected bags loaded."""
    flights = _with_loaded(schedules, scans, as_of)
    cond = _low_load(ts_literal(as_of), window_minutes, min_share)
    return _alerts(flights.where(cond), vocab.RULE_LOW_LOAD, vocab.SEVERITY_WARN)


def missed_cutoff_alerts(schedules: DataFrame, scans: DataFrame,
                         as_of: str | dt.datetime) -> DataFrame:
    """MISSED_CUTOFF critical alerts: past the bag cutoff with fewer bags loaded than expected."""
    flights = _with_loaded(schedules, scans, as_of)
    return _alerts(flights.where(_missed_cutoff(ts_literal(as_of))), vocab.RULE_MISSED_CUTOFF, vocab.SEVERITY_CRITICAL)


def _alerts(flights: DataFrame, rule: str, severity: str, *others: str) -> DataFrame:
    return flights.select("flight_id", F.lit(rule).alias("rule_id"), F.lit(severity).alias("severity"),
                          "expected_bags", "loaded",
                          (F.col("expected_bags").cast("long") - F.col("loaded")).alias("missing"),
                          "cutoff_ts", *others)


def first_alerts(schedules_log: DataFrame, scans: DataFrame, after: dt.datetime | None,
                 until: dt.datetime, step_seconds: int = 60) -> DataFrame:
    """The records of both rules as a clock that ticks every ``step_seconds`` would first raise
    them in ``(after, until]``, computed in one pass however many ticks lie between.

    Loads only ever clear a rule, so it can start to hold just when a schedule version appears or
    as its cutoff, or the warning time before it, passes. Each flight is evaluated at the first
    tick from these moments on, and only the scans of flights that have one are aggregated. Without ``after``, what
    already holds is raised at the last tick.
    """
    step = step_seconds * 1_000_000
    end = F.unix_micros(ts_literal(until))
    start = end - step if after is None else F.unix_micros(ts_literal(after))
    versions = changelog.published_by(schedules_log, until).select(
        "flight_id", "msg_offset", "published_at", changelog.cancelled().alias("_cancelled"),
        parse_iso_time("bag_cutoff_time").alias("cutoff_ts"), "expected_bags")
    published, cutoff = F.unix_micros("published_at"), F.unix_micros("cutoff_ts")
    # At its publication a version counts; the times of the rules must have passed.
    moments = F.array(published - 1, cutoff - LOW_LOAD_MINUTES * 60_000_000, cutoff)

    def next_tick(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(step)) + step

    tick, first = next_tick(F.col("_moment")), next_tick(start)
    points = versions.select("flight_id", F.explode(moments).alias("_moment")).select(
        "flight_id", (F.greatest(tick, first) if after is None else tick).alias("_tick"))
    points = points.where((F.col("_tick") > start) & (F.col("_tick") <= end)).distinct()

    known = (points.join(versions, "flight_id")
             .where(F.unix_micros("published_at") <= F.col("_tick"))
             .groupBy("flight_id", "_tick")
             .agg(F.max_by(F.struct("_cancelled", "cutoff_ts", "expected_bags"), "msg_offset").alias("_v"))
             .select("flight_id", "_tick", "_v.*").where(~F.col("_cancelled")))
    loads = (visible_scans(scans, until).where(col("event_type").isin(vocab.LOADED_OR_LATER_EVENTS))
             .join(points.select("flight_id").distinct(), "flight_id", "left_semi")
             .groupBy("flight_id", "bag_id").agg(F.min(F.unix_micros("ingest_time")).alias("_in")))
    loaded = (loads.join(points, "flight_id").where(F.col("_in") <= F.col("_tick"))
              .groupBy("flight_id", "_tick").agg(F.count(F.lit(1)).alias("loaded")))
    now = F.timestamp_micros("_tick")
    flights = (known.join(loaded, ["flight_id", "_tick"], "left")
               .withColumn("loaded", F.coalesce("loaded", F.lit(0)).cast("long")))

    def first_time(holds: Column, rule: str, severity: str) -> DataFrame:
        value = F.struct("expected_bags", "loaded", "cutoff_ts")
        raised = (flights.where(holds).groupBy("flight_id")
                  .agg(F.min("_tick").alias("_tick"), F.min_by(value, "_tick").alias("_v"))
                  .select("flight_id", now.alias("evaluated_at"), "_v.*"))
        return _alerts(raised, rule, severity, "evaluated_at")

    alerts = (first_time(_low_load(now, LOW_LOAD_MINUTES, LOW_LOAD_SHARE), vocab.RULE_LOW_LOAD,
                         vocab.SEVERITY_WARN)
              .unionByName(first_time(_missed_cutoff(now), vocab.RULE_MISSED_CUTOFF,
                                      vocab.SEVERITY_CRITICAL)))
    return alert_records(alerts, F.col("evaluated_at"))


def alert_records(alerts: DataFrame, as_of: str | dt.datetime | Column) -> DataFrame:
    """Alert rows to append, keyed by flight, rule and evaluation time, with a JSON payload of
    flight, severity, rule, now, expected, loaded, missing and cutoff."""
    now = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    payload = F.to_json(F.struct(
        F.col("flight_id").alias("flight_id"), F.col("severity").alias("severity"),
        F.col("rule_id").alias("rule_id"), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("now"),
        F.col("expected_bags").alias("expected"), F.col("loaded").alias("loaded"),
        F.col("missing").alias("missing"),
        F.date_format("cutoff_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("cutoff")))
    return alerts.select(*ALERT_COLUMNS, now.alias("evaluated_at"), payload.alias("payload"))


def upcoming_flights(schedules: DataFrame, scans: DataFrame, as_of: str | dt.datetime,
                     hours: int = 6) -> DataFrame:
    """Flights departing in ``[as_of, as_of + hours]``, most missing bags first."""
    now = ts_literal(as_of)
    window = col("dep_ts").between(now, now + F.make_interval(hours=F.lit(hours)))
    departing = schedules.where(window)
    flights = _with_loaded(departing, scans.join(departing.select("flight_id"), "flight_id", "left_semi"), as_of)
    return (flights.select("flight_id", "dep_ts", "expected_bags", "loaded",
                           missing_count(F.col("expected_bags"), F.col("loaded")).alias("missing"),
                           ratio(F.col("loaded"), F.col("expected_bags")).alias("loaded_pct"))
            .orderBy(F.col("missing").desc_nulls_last(), F.col("loaded_pct").asc_nulls_last(),
                     F.col("flight_id")))


def load_progress(schedules_log: DataFrame, scans: DataFrame, flight: str,
                  start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Minute by minute over ``[start, end]``: bags loaded on ``flight`` by that minute and the
    share of the bags the schedule expected at that minute.

    A bag counts from the first arrival of its load (or later-stage) scan, so the series never
    falls. ``schedules_log`` is the whole schedule changelog: the expected bags at minute ``t``
    come from the version with the greatest offset published by ``t``, found with a running
    maximum over the flight's versions and the minutes in time order.
    """
    lo, hi = ts_literal(start), ts_literal(end)
    minutes = (scans.sparkSession.range(1)
               .select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))).alias("ts")))
    firsts = (scans.where((col("flight_id") == F.lit(flight)) & present("bag_id")
                          & after_epoch("event_time")
                          & col("event_type").isin(vocab.LOADED_OR_LATER_EVENTS)
                          & (col("ingest_time") <= hi))
              .groupBy("bag_id").agg(F.min("ingest_time").alias("first_in")))
    # A bag is first counted at the first step from ``start`` at or after its arrival.
    steps = F.ceil((F.unix_micros("first_in") - F.unix_micros(lo)) / F.lit(60_000_000))
    step = F.timestamp_micros(F.unix_micros(lo) + F.greatest(steps, F.lit(0)) * 60_000_000)
    counts = (firsts.select(step.alias("ts"))
              .groupBy("ts").agg(F.count(F.lit(1)).alias("n")))
    versions = (schedules_log.where((col("flight_id") == F.lit(flight)) & (col("published_at") <= hi))
                .select(F.col("published_at").alias("ts"), F.lit(0).alias("_kind"),
                        F.struct("msg_offset", "expected_bags").alias("_v"),
                        F.lit(0).cast("long").alias("n")))
    grid = (minutes.join(counts, "ts", "left")
            .select("ts", F.lit(1).alias("_kind"),
                    F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    # One flight's versions and ``end - start`` minutes of rows: a single ordered pass.
    running = Window.orderBy("ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    series = (versions.unionByName(grid)
              .withColumn("_cur", F.max("_v").over(running))
              .withColumn("loaded", F.sum("n").over(running))
              .where(F.col("_kind") == 1))
    expected = F.col("_cur.expected_bags")
    return (series.select("ts", F.col("loaded").cast("long").alias("loaded"),
                          expected.alias("expected_bags"),
                          ratio(F.col("loaded"), expected).alias("loaded_pct"))
            .orderBy("ts"))
