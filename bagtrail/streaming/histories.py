"""Two history tables that grow load by load: where every bag was on each leg, and the KPIs of every flight.

The journey history is loaded one arrival day at a time. A day adds what its scans say about each bag and leg
(earliest time per stage, highest stage, latest scan), and these parts merge in any order, so a late scan
corrects its row and a repeated day changes nothing.

The KPI history records each flight at every tick of a ten-second clock at which its figures differ from those of
the tick before. Figures can only change at the first tick after a scan arrives or a schedule version is
published, so one pass over what arrived since the last load finds all ticks, however many lie between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bagtrail.functions import vocab
from bagtrail.functions.columns import SCAN_ORDER, present, ratio, stage_name, stage_rank, ts_literal
from bagtrail.operators.cutoffs import missing_count, visible_scans
from bagtrail.operators.stages import FUNNEL_NAMES, staged_scans
from bagtrail.sources.changelog import cancelled, current_assignments
from bagtrail.streaming.clocked import Source, _Ticks
from bagtrail.streaming.jobs import REPLAY, Trigger, _start
from bagtrail.streaming.merged import MergedTable
from bagtrail.streaming.versioned import VERSION, write_version

# -- journeys of bags -------------------------------------------------------------------------------

LEG = ["bag_id", "leg_index"]
STAGE_TIMES = dict(zip([name for name, _, _ in vocab.STAGED_EVENT_TYPES],
                       ["checked_in_at", "inducted_at", "cleared_at", "makeup_at", "loaded_at", "offloaded_at", "carousel_at"]))
# The scan order decides on the flight before it comes to the fields after it.
_LATEST = SCAN_ORDER[:SCAN_ORDER.index("flight_id") + 1]


def _leg_parts(scans: DataFrame) -> DataFrame:
    """What each scan says about its bag and leg, in the shape that :func:`_merge_legs` merges."""
    return staged_scans(scans).select(
        *LEG, "rank", F.struct(*_LATEST).alias("latest"),
        *[F.when(F.col("event_type") == event, F.col("event_time")).alias(name) for event, name in STAGE_TIMES.items()])


def _merge_legs(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*LEG).agg(F.max("rank").alias("rank"), F.max("latest").alias("latest"),
                                   *[F.min(name).alias(name) for name in STAGE_TIMES.values()])


class JourneyHistory:
    """One row per bag and leg, below ``folder``."""

    def __init__(self, scans: DataFrame, folder: str):
        self.scans = scans
        self.table = MergedTable(scans.sparkSession, folder, _leg_parts(scans).schema, _merge_legs)
        self.loads = self.table.last_batch() + 1

    def load_day(self, day: dt.date) -> None:
        """Add the scans that arrived on a UTC day. Scans that an earlier load of the day brought stay."""
        arrived = F.col("ingest_time")
        rows = self.scans.where((arrived >= ts_literal(f"{day} 00:00:00"))
                                & (arrived < ts_literal(f"{day + dt.timedelta(days=1)} 00:00:00")))
        self.table.add(_merge_legs(_leg_parts(rows)), self.loads)
        self.loads += 1

    def read(self, assignments_log: DataFrame) -> DataFrame:
        """Planned and actual flight, stage and time of every stage, for each bag and leg that was scanned or is
        planned by the bag's current assignment."""
        legs = (current_assignments(assignments_log).where(present("bag_id"))
                .select("bag_id", F.explode("legs").alias("leg")).where("leg.leg_index IS NOT NULL")
                .groupBy("bag_id", F.col("leg.leg_index").alias("leg_index"))
                .agg(F.min("leg.flight_id").alias("planned_flight_id")))
        return (self.table.read(self.loads).join(legs, LEG, "full_outer")
                .select(*LEG, "planned_flight_id", F.col("latest.flight_id").alias("flight_id"),
                        stage_name("rank").alias("stage"), *STAGE_TIMES.values()))


# -- KPIs of flights --------------------------------------------------------------------------------

TICK_SECONDS = 10
_COUNTS = [T.StructField(name, T.LongType()) for name in FUNNEL_NAMES]
_REACHED = T.StructType([T.StructField("flight_id", T.StringType()), T.StructField("bag_id", T.StringType()),
                         *[T.StructField(name, T.TimestampType()) for name in FUNNEL_NAMES]])
_VERSION = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("cancelled", T.BooleanType()),
                         T.StructField("expected_bags", T.IntegerType())])
_TOTALS = T.StructType([T.StructField("flight_id", T.StringType()), *_COUNTS,
                        T.StructField("last_event_time", T.TimestampType()), T.StructField("version", _VERSION)])
_MOMENTS = T.StructType([*_TOTALS.fields, T.StructField("ts", T.TimestampType()), T.StructField(VERSION, T.LongType())])
KPI_HISTORY = T.StructType([
    T.StructField("flight_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("cancelled", T.BooleanType()), T.StructField("expected_bags", T.IntegerType()), *_COUNTS,
    T.StructField("missing", T.LongType()), T.StructField("loaded_pct", T.DoubleType()),
    T.StructField("last_event_time", T.TimestampType())])


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("flight_id", "bag_id").agg(*[F.min(name).alias(name) for name in FUNNEL_NAMES])


def _add_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FUNNEL_NAMES],
                                   F.max("last_event_time").alias("last_event_time"), F.max("version").alias("version"))


def _next_tick(column: str) -> Column:
    """The first tick at or after a time."""
    micros = F.unix_micros(column)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(TICK_SECONDS * 1_000_000)))


def _changed_figures(before: DataFrame, moments: DataFrame) -> DataFrame:
    """Rows of the history from each flight's totals ``before`` and what was added at each tick since.

    A flight has one row per tick at which something arrived, however many scans that were, so the
    windows hold at most one row for every ten seconds of the load.
    """
    in_time = Window.partitionBy("flight_id").orderBy("ts")  # the totals before have no tick and come first
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    running = (before.unionByName(moments, allowMissingColumns=True)
               .select("flight_id", "ts", *[F.sum(name).over(so_far).alias(name) for name in FUNNEL_NAMES],
                       F.max("last_event_time").over(so_far).alias("last_event_time"),
                       F.max("version").over(so_far).alias("version")))
    expected = F.col("version.expected_bags")
    figures = F.struct(expected.alias("expected_bags"), *FUNNEL_NAMES,
                       missing_count(expected, F.col("loaded")).alias("missing"),
                       ratio(F.col("loaded"), expected).alias("loaded_pct"), "last_event_time")
    shown = running.select("flight_id", "ts", F.when(~F.col("version.cancelled"), figures).alias("now"))
    return (shown.withColumn("_before", F.lag("now").over(in_time))
            .where(F.col("ts").isNotNull() & ~F.col("now").eqNullSafe(F.col("_before")))
            .select("flight_id", "ts", F.col("now").isNull().alias("cancelled"), "now.*").select(*KPI_HISTORY.names))


def start_kpi_history(clock: DataFrame, history: Source, schedules_log: Source, folder: str, checkpoint: str,
                      trigger: Trigger = REPLAY, time_column: str = "timestamp", until=None) -> StreamingQuery:
    """Append to the KPI history below ``folder`` whenever the clock stream ticks, however rarely: a row for each
    flight and tick of ten seconds at which its figures changed, and one marked as cancelled when it is called off.
    A micro-batch that is tried again covers the same time and replaces its own rows."""
    spark = clock.sparkSession
    reached = MergedTable(spark, f"{folder}/reached", _REACHED, _earliest)
    totals = MergedTable(spark, f"{folder}/totals", _TOTALS, lambda rows: _add_up(rows, "flight_id"))
    instants = f"as_of timestamp, {VERSION} long"
    for name, schema in (("moments", _MOMENTS), ("instants", instants), ("flight_kpis", KPI_HISTORY)):
        spark.createDataFrame([], schema).drop(VERSION).write.mode("append").parquet(f"{folder}/{name}")
    ticks = _Ticks(time_column, until)

    def record(batch: DataFrame, batch_id: int) -> None:
        as_of = ticks.instant(batch)
        if as_of is None:
            return
        last_tick = as_of - (as_of - dt.datetime.min) % dt.timedelta(seconds=TICK_SECONDS)
        write_version(spark.range(1).select(ts_literal(last_tick).alias("as_of")), batch_id, f"{folder}/instants")
        after = (spark.read.schema(instants).parquet(f"{folder}/instants").where(F.col(VERSION) < batch_id)
                 .agg(F.max("as_of")).first()[0])

        def new(rows: DataFrame, column: str) -> DataFrame:
            rows = rows.where(F.col(column) <= ts_literal(last_tick))
            return (rows if after is None else rows.where(F.col(column) > ts_literal(after))).withColumn("ts", _next_tick(column))

        scans = new(visible_scans(history(), None), "ingest_time")
        ranked = scans.select("flight_id", "bag_id", "ts", stage_rank("event_type").alias("rank")).where("rank > 0")
        reached.add(_earliest(ranked.select("flight_id", "bag_id", *[
            F.when(F.col("rank") >= rank, F.col("ts")).alias(name) for rank, name in enumerate(FUNNEL_NAMES, 1)])), batch_id)
        steps = reached.changed(batch_id, ["flight_id", "bag_id"]).unpivot("flight_id", FUNNEL_NAMES, "stage", "ts")
        steps = steps.where(F.col("ts").isNotNull() if after is None else F.col("ts") > ts_literal(after))
        parts = [steps.groupBy("flight_id", "ts").agg(*[F.count_if(F.col("stage") == name).alias(name) for name in FUNNEL_NAMES]),
                 scans.groupBy("flight_id", "ts").agg(F.max("event_time").alias("last_event_time")),
                 new(schedules_log(), "published_at").select("flight_id", "ts", F.struct(
                     "msg_offset", cancelled().alias("cancelled"), "expected_bags").alias("version"))]
        rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        write_version(_add_up(rows, "flight_id", "ts"), batch_id, f"{folder}/moments")

        moments = spark.read.schema(_MOMENTS).parquet(f"{folder}/moments").where(F.col(VERSION) == batch_id).drop(VERSION)
        totals.add(_add_up(moments, "flight_id"), batch_id)
        before = totals.read(batch_id - 1, moments.select("flight_id"))
        write_version(_changed_figures(before, moments), batch_id, f"{folder}/flight_kpis")

    return _start(clock, checkpoint, trigger, "append", record)


def read_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(KPI_HISTORY).parquet(f"{folder}/flight_kpis").select(*KPI_HISTORY.names)


def kpis_at(history: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """The figures of every flight that was scheduled at an instant, from the rows of the KPI history."""
    values = [name for name in history.columns if name != "flight_id"]
    newest = (history.where(F.col("ts") <= ts_literal(instant)).groupBy("flight_id")
              .agg(F.max_by(F.struct(*values), "ts").alias("_row")))
    return newest.select("flight_id", "_row.*").where(~F.col("cancelled")).drop("cancelled", "ts")
