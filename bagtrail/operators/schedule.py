"""Schedule and feed preparation: from the nested departure board to a week of schedule records,
the flights to watch now and the scans due between two send cutoffs.

Lookups (route blocks, aircraft seats) are left joins; Spark broadcasts them when their size
statistics show they are small, and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import col, present, ts_literal
from bagtrail.schemas import RAW_DEPARTURE, SCAN_COLUMNS
from bagtrail.session import configure


def read_raw_departures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the nested departure board with its declared schema; a missing source fails."""
    configure(spark)
    reader = spark.read.schema(RAW_DEPARTURE)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


def usable_departures(raw: DataFrame) -> DataFrame:
    """Departures with a flight number, a destination and a departure time (repeats kept)."""
    number = F.col("flight.identification.number.default")
    dest = F.col("flight.airport.destination.code.iata")
    dep = F.col("flight.time.scheduled.departure")
    arr = F.col("flight.time.scheduled.arrival")
    airline = F.col("flight.airline.code.iata")
    return (raw.where(present(number) & present(dest) & dep.isNotNull() & (dep != 0))
            .select(F.col("board_airport").alias("origin"),
                    number.alias("number"),
                    F.when(present(airline), airline).otherwise(F.lit(vocab.DEFAULT_AIRLINE))
                    .alias("airline"),
                    dest.alias("dest"),
                    F.timestamp_seconds(dep).alias("dep_ts"),
                    F.when(arr.isNotNull() & (arr != 0), F.timestamp_seconds(arr)).alias("arr_ts"),
                    F.col("flight.airport.origin.info.terminal").alias("terminal"),
                    F.col("flight.airport.origin.info.gate").alias("gate"),
                    F.col("flight.aircraft.model.code").alias("aircraft")))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty; reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"no usable {what}")
    return df


def with_routes(departures: DataFrame, route_blocks: DataFrame) -> DataFrame:
    """Route class and block time by destination; a missing arrival is departure plus block."""
    class_minutes = None
    for name, minutes in vocab.CLASS_BLOCK_MINUTES:
        cond = F.col("route_class") == name
        class_minutes = (F.when(cond, F.lit(minutes)) if class_minutes is None
                         else class_minutes.when(cond, F.lit(minutes)))
    routes = route_blocks.select("dest", F.col("route_class").alias("_class"),
                                 F.col("block_minutes").alias("_block"))
    return (departures.join(routes, "dest", "left")
            .withColumn("route_class", F.coalesce("_class", F.lit(vocab.DEFAULT_ROUTE_CLASS)))
            .withColumn("block_minutes", F.coalesce("_block", class_minutes).cast("int"))
            .withColumn("arr_ts", F.coalesce(
                "arr_ts", F.col("dep_ts") + F.make_interval(mins=F.col("block_minutes"))))
            .drop("_class", "_block"))


def with_seats(departures: DataFrame, aircraft_seats: DataFrame) -> DataFrame:
    """Seats by exact aircraft code, 190 when the code is null or unknown."""
    seats = aircraft_seats.select(F.col("aircraft_code").alias("aircraft"),
                                  F.col("seats").alias("_seats"))
    return (departures.join(seats, "aircraft", "left")
            .withColumn("seats", F.coalesce("_seats", F.lit(vocab.DEFAULT_SEATS)).cast("int"))
            .drop("_seats"))


def roll_schedule(departures: DataFrame, start: str | dt.date, days: int = 7) -> DataFrame:
    """Project a base timetable onto ``days`` days from ``start``.

    Base dates are the sorted distinct departure dates, ``n`` of them; day ``d`` reuses base date
    ``d mod n``, with both times shifted by whole days, and gets the flight id
    ``number|yyyy-MM-dd|ORIGIN->DEST``. Each base date expands to the days that reuse it, so no
    join between days and dates is needed.
    """
    dates = departures.select(F.to_date("dep_ts").alias("base_date")).distinct()
    # The distinct base dates of a timetable are a handful of rows; ranking them needs one task.
    ordered = Window.orderBy("base_date")
    dates = (dates.withColumn("_i", F.row_number().over(ordered) - 1)
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())))
    days_of = F.when(F.col("_i") < days, F.sequence(F.col("_i"), F.lit(days - 1), F.col("_n")))
    targets = (dates.select("base_date", F.explode(days_of).alias("_d"))
               .withColumn("target", F.date_add(F.lit(str(start)).cast("date"),
                                                 F.col("_d").cast("int"))))
    shift = F.make_interval(days=F.datediff("target", "base_date"))
    return (departures.withColumn("base_date", F.to_date("dep_ts"))
            .join(targets, "base_date")
            .select(F.concat_ws("|", "number", F.date_format("target", "yyyy-MM-dd"),
                                F.concat("origin", F.lit("->"), "dest")).alias("flight_id"),
                    "airline", "dest",
                    (F.col("dep_ts") + shift).alias("dep_ts"),
                    (F.col("arr_ts") + shift).alias("arr_ts"),
                    "seats", "origin", "number"))


def assigned_leg_counts(assignments: DataFrame) -> DataFrame:
    """Number of assigned legs per flight id over current assignments (a bag listing a flight
    twice counts twice)."""
    legs = assignments.select(F.explode("legs").alias("leg"))
    return legs.groupBy(F.col("leg.flight_id").alias("flight_id")).agg(
        F.count(F.lit(1)).alias("expected_bags"))


def schedule_records(schedules: DataFrame, assignments: DataFrame,
                     cutoff_minutes: int = 45) -> DataFrame:
    """Schedule rows for publishing: parsed times, cutoff before departure and expected bags.

    ``schedules`` are current schedules (see :func:`bagtrail.sources.changelog.current_schedules`)
    and ``assignments`` current assignments.
    """
    counts = assigned_leg_counts(assignments).withColumnRenamed("expected_bags", "_assigned")
    return (schedules.where(col("dep_ts").isNotNull())
            .join(counts, "flight_id", "left")
            .select("flight_id", "airport_origin", "airport_dest", "dep_ts", "arr_ts",
                    (F.col("dep_ts") - F.make_interval(mins=F.lit(cutoff_minutes)))
                    .alias("bag_cutoff_ts"),
                    F.coalesce("_assigned", F.lit(0)).cast("long").alias("expected_bags")))


def active_flights(schedules: DataFrame, now: str | dt.datetime, before_minutes: int = 60,
                   after_minutes: int = 180, limit: int = 60) -> DataFrame:
    """The ``limit`` earliest flights departing in ``[now - before, now + after]``; when none
    does, the ``limit`` earliest departing at or after ``now``.

    Both cases are the first ``limit`` flights departing at or after ``now - before``: when the
    first of them departs inside the window, the list stops at the window's end; when it departs
    after the window, the window is empty and every departure in that list is after ``now``.
    """
    now_ts = ts_literal(now)
    lo = now_ts - F.make_interval(mins=F.lit(before_minutes))
    hi = now_ts + F.make_interval(mins=F.lit(after_minutes))
    first = (schedules.where(col("dep_ts").isNotNull() & (col("dep_ts") >= lo))
             .orderBy("dep_ts", "flight_id").limit(limit))
    # At most ``limit`` rows reach this window.
    earliest = F.min("dep_ts").over(Window.partitionBy())
    return (first.withColumn("_earliest", earliest)
            .where((F.col("dep_ts") <= hi) | (F.col("_earliest") > hi))
            .select("flight_id", "airport_origin", "airport_dest", "dep_ts", "expected_bags")
            .orderBy("dep_ts", "flight_id"))


@dataclass
class DueSlice:
    """Scans due in one send interval with the flights and assignments they refer to."""

    scans: DataFrame
    flights: DataFrame
    assignments: DataFrame


def due_slice(scans: DataFrame, schedules: DataFrame, assignments: DataFrame,
              previous: str | dt.datetime, cutoff: str | dt.datetime) -> DueSlice:
    """Scans with a scan time in ``(previous, cutoff]``, in time order, and the current schedule
    and assignment rows they refer to. Adjacent slices share no scan and miss none."""
    due = (scans.where((col("event_time") > ts_literal(previous))
                       & (col("event_time") <= ts_literal(cutoff)))
           .select(*SCAN_COLUMNS)
           .orderBy("event_time", "event_id"))
    flights = schedules.join(due.select("flight_id").distinct(), "flight_id", "left_semi")
    bags = assignments.join(due.select("bag_id").distinct(), "bag_id", "left_semi")
    return DueSlice(scans=due, flights=flights, assignments=bags)
