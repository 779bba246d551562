"""Plan against reality: bags aboard against bags planned, deliveries, connections and missed reads.

A bag is aboard a flight once a load, offload or carousel scan names the flight. Scans are reduced to one
row per bag and flight first, so that repeated deliveries change nothing and a busy flight is pre-aggregated
before it is shuffled; all joins are by bag or flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import after_epoch, col, stage_rank, valid_scan
from bagtrail.operators.connections import AT_RISK_MINUTES
from bagtrail.operators.latest import latest_bags

UNPLANNED, LEFT_BEHIND, NEVER_SEEN = "UNPLANNED", "LEFT_BEHIND", "NEVER_SEEN"


def aboard(scans: DataFrame) -> DataFrame:
    """``(flight_id, bag_id)`` of every bag that was on a flight."""
    rows = scans.where(valid_scan() & col("flight_id").isNotNull() & col("event_type").isin(vocab.LOADED_OR_LATER_EVENTS))
    return rows.select("flight_id", "bag_id").distinct()


def load_reconciliation(assignments: DataFrame, scans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Bags aboard a scheduled flight without being planned on it, and planned bags that are not aboard.

    Each with its latest scan on any flight, which tells where to look for it.
    """
    planned = assignments.select("bag_id", F.explode("legs.flight_id").alias("flight_id")).distinct()
    both = (aboard(scans).withColumn("_aboard", F.lit(True))
            .join(planned.withColumn("_planned", F.lit(True)), ["flight_id", "bag_id"], "full")
            .where("_aboard IS NULL OR _planned IS NULL")
            .join(schedules.select("flight_id"), "flight_id", "left_semi"))
    suspects = scans.join(both.select("bag_id"), "bag_id", "left_semi")
    last = latest_bags(suspects, columns=["bag_id", "airport", "event_type", "event_time"])
    problem = (F.when(F.col("_aboard"), UNPLANNED).when(F.col("event_time").isNotNull(), LEFT_BEHIND).otherwise(NEVER_SEEN))
    return both.join(last, "bag_id", "left").select(
        "flight_id", "bag_id", problem.alias("problem"), F.col("airport").alias("last_airport"),
        F.col("event_type").alias("last_event_type"), F.col("event_time").alias("last_event_time"))


def carousel_delivery_times(scans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Minutes from a flight's scheduled arrival until its first bag, nine bags in ten and its last bag were delivered."""
    arrivals = scans.where(valid_scan() & (col("event_type") == vocab.CAROUSEL_EVENT))
    per_bag = arrivals.groupBy("flight_id", "bag_id").agg(F.min("event_time").alias("_at"))
    # One time per bag of a flight, as many as its hold takes.
    flights = per_bag.groupBy("flight_id").agg(F.sort_array(F.collect_list("_at")).alias("_at"))
    n = F.size("_at").cast("long")

    def minutes(at: Column) -> Column:
        return (F.unix_micros(at) - F.unix_micros("arr_ts")) / F.lit(60_000_000)

    return flights.join(schedules.where(after_epoch("arr_ts")).select("flight_id", "arr_ts"), "flight_id").select(
        "flight_id", "arr_ts", n.alias("bags_delivered"), minutes(F.col("_at")[0]).alias("first_bag_min"),
        minutes(F.get("_at", F.expr("(9 * size(_at) + 9) div 10 - 1").cast("int"))).alias("p90_bag_min"),
        minutes(F.element_at("_at", -1)).alias("last_bag_min"))


def connection_time_risk(assignments: DataFrame, scans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per hub and connection length in steps of 15 minutes: bags, those that missed the onward flight, and those that
    the at-risk rule flagged 45 minutes before its cutoff."""
    legs = assignments.select("bag_id", F.explode("legs").alias("leg")).select("bag_id", "leg.leg_index", "leg.flight_id").distinct()
    inbound = legs.join(schedules.select("flight_id", "arr_ts", F.col("airport_dest").alias("hub")), "flight_id")
    outbound = legs.join(schedules.select("flight_id", "dep_ts", "cutoff_ts", F.col("airport_origin").alias("hub")), "flight_id")
    been = aboard(scans)
    first = inbound.where("arr_ts IS NOT NULL").join(been, ["flight_id", "bag_id"], "left_semi").select(
        "bag_id", "hub", "arr_ts", (F.col("leg_index") + 1).alias("leg_index"), F.col("flight_id").alias("_from"))
    pairs = first.join(outbound.where("dep_ts IS NOT NULL AND cutoff_ts IS NOT NULL"), ["bag_id", "leg_index", "hub"])
    late_types = [name for name, rank, _ in vocab.STAGED_EVENT_TYPES if rank >= vocab.MAKEUP_RANK]
    ready = scans.where(valid_scan() & col("event_type").isin(late_types)).groupBy("flight_id", "bag_id").agg(
        F.min("ingest_time").alias("_ready"))
    judged = (pairs.join(been.withColumn("_aboard", F.lit(True)), ["flight_id", "bag_id"], "left")
              .join(ready, ["flight_id", "bag_id"], "left"))
    missed = F.col("_aboard").isNull()
    in_time = F.col("_ready") <= F.col("cutoff_ts") - F.make_interval(mins=F.lit(AT_RISK_MINUTES))
    flagged = ~F.coalesce(in_time, F.lit(False))
    steps = F.floor((F.unix_micros("dep_ts") - F.unix_micros("arr_ts")) / F.lit(15 * 60_000_000)) * 15
    return (judged.groupBy("hub", F.greatest(F.lit(-15), F.least(F.lit(1440), steps)).cast("int").alias("connection_min"))
            .agg(F.count(F.lit(1)).alias("bags"), F.count_if(missed).alias("missed"), F.count_if(flagged).alias("flagged"),
                 F.count_if(missed & flagged).alias("missed_flagged"))
            .withColumn("missed_share", F.col("missed") / F.col("bags")))


def scan_read_rates(scans: DataFrame) -> DataFrame:
    """Per airport, flight date and stage: bags that must have passed the stage, as a later scan proves, and those of
    them that were scanned there."""
    parts = F.split("flight_id", r"\|")
    route = F.split(parts[2], "->")
    rows = scans.where(valid_scan() & col("leg_index").isNotNull() & (F.size(parts) == 3)).where(F.size(route) == 2)
    rank = stage_rank("event_type")
    bags = rows.groupBy("flight_id", "leg_index", "bag_id").agg(
        F.max(rank).alias("_top"), F.bit_or(F.pow(F.lit(2), rank).cast("int")).alias("_seen"))
    stages = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(name).alias("stage")) for name, r, _ in vocab.STAGED_EVENT_TYPES])
    first_leg_only = F.col("_s.rank") < vocab.MAKEUP_RANK
    passed = bags.withColumn("_s", F.explode(stages)).where(
        (F.col("_s.rank") < F.col("_top")) & (~first_leg_only | (F.col("leg_index") == 0)))
    airport = F.when(F.col("_s.rank") > vocab.LOADED_RANK, route[1]).otherwise(route[0])
    there = F.col("_seen").bitwiseAND(F.pow(F.lit(2), F.col("_s.rank")).cast("int")) > 0
    return (passed.groupBy(airport.alias("airport"), parts[1].alias("flight_date"), F.col("_s.stage").alias("stage"))
            .agg(F.count(F.lit(1)).alias("passed"), F.count_if(there).alias("scanned"))
            .withColumn("read_rate", F.col("scanned") / F.col("passed")))
