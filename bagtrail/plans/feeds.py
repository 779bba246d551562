"""Feed and schedule preparation queries: changelog snapshots, decoded scan messages, the departure
board flattened and rolled into a week, schedule records, the flights to watch and the due slice.

Each query takes ``(spark, tables_dir)`` and reads the tables it names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import iso_millis
from bagtrail.operators import schedule
from bagtrail.session import append_table, new_run_dir
from bagtrail.sources import changelog, sinks, tables, topics

log = logging.getLogger(__name__)

START = "2026-03-09"
NOW = "2026-03-12 12:00:00"
PREVIOUS = "2026-03-12 14:00:30"
CUTOFF = "2026-03-12 15:00:30"


def schedule_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current schedule per flight with parsed departure, arrival and cutoff times."""
    return changelog.schedule_snapshot(tables.schedules(spark, tables_dir))


def assignment_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current assignment per bag."""
    return changelog.current_assignments(tables.assignments(spark, tables_dir))


def topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per key of the schedule and assignment topics, deletes honoured."""
    folder = f"{new_run_dir(spark, 'topic_snapshot')}/snapshot"
    snapshot = changelog.topic_snapshot(tables.topic_records(spark, tables_dir))
    changelog.write_snapshot(snapshot, folder)
    return spark.read.schema(snapshot.schema).parquet(folder).select(*snapshot.columns)


def scan_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan messages decoded into typed rows and written as a table, which is returned; rejected
    messages are written beside it with their reason, and both counts are logged."""
    folder = new_run_dir(spark, "scan_ingest")
    counts = topics.ingest_scan_messages(tables.topic_records(spark, tables_dir), f"{folder}/scans",
                                         f"{folder}/rejected")
    log.info("scan messages: %d accepted, %d rejected", counts.accepted, counts.rejected)
    return spark.read.parquet(f"{folder}/scans")


def export_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scan written as newline-delimited JSON, returned as the written lines."""
    folder = f"{new_run_dir(spark, 'ndjson')}/scans"
    sinks.export_ndjson(tables.scans(spark, tables_dir), folder)
    return sinks.read_lines(spark, folder)


def publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current schedules, current assignments and all scans as keyed JSON messages, written per
    topic; returns the written messages."""
    messages = sinks.publish_messages(
        changelog.current_schedules(tables.schedules(spark, tables_dir)),
        changelog.current_assignments(tables.assignments(spark, tables_dir)),
        tables.scans(spark, tables_dir))
    folder = f"{new_run_dir(spark, 'topics')}/messages"
    for topic, n in sinks.write_topics(messages, folder).items():
        log.info("%s: %d messages", topic, n)
    return spark.read.parquet(folder).select("topic", "key", "value")


def _departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = schedule.read_raw_departures(spark, tables.table_path(tables_dir, tables.RAW_DEPARTURES))
    return schedule.usable_departures(raw)


def flatten_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable departure of the board; fails when none is usable."""
    flat = schedule.require_rows(_departures(spark, tables_dir), "departures")
    return flat.select("origin", "number", "airline", "dest", "dep_ts", "arr_ts", "terminal",
                       "gate", "aircraft")


def route_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route class and block time per usable departure, arrival filled from the block time."""
    routed = schedule.with_routes(_departures(spark, tables_dir),
                                  tables.route_blocks(spark, tables_dir))
    return routed.select("number", "dest", "dep_ts", "route_class", "block_minutes", "arr_ts")


def seat_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat capacity per usable departure by aircraft type."""
    seated = schedule.with_seats(_departures(spark, tables_dir),
                                 tables.aircraft_seats(spark, tables_dir))
    return seated.select("number", "dep_ts", "aircraft", "seats")


def roll_schedule(spark: SparkSession, tables_dir: str, start: str = START,
                  days: int = 7) -> DataFrame:
    """The base timetable projected onto ``days`` days from ``start``."""
    base = schedule.with_seats(
        schedule.with_routes(_departures(spark, tables_dir), tables.route_blocks(spark, tables_dir)),
        tables.aircraft_seats(spark, tables_dir))
    rolled = schedule.roll_schedule(base, start, days)
    return rolled.select("flight_id", "airline", "dest", "dep_ts", "arr_ts", "seats")


def schedule_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows with cutoff and expected bags from current assignments."""
    return schedule.schedule_records(
        changelog.current_schedules(tables.schedules(spark, tables_dir)),
        changelog.current_assignments(tables.assignments(spark, tables_dir)))


def active_flights(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """The 60 earliest flights departing from an hour before to three hours after ``now``."""
    return schedule.active_flights(changelog.current_schedules(tables.schedules(spark, tables_dir)),
                                   now)


def due_slice(spark: SparkSession, tables_dir: str, previous: str = PREVIOUS,
              cutoff: str = CUTOFF) -> DataFrame:
    """Scans due in ``(previous, cutoff]`` in time order. The flights and assignments that they refer to
    are written beside them."""
    due = write_due_slice(spark, tables_dir, new_run_dir(spark, "due_slice"), previous, cutoff)
    return due.scans.orderBy("event_time", "event_id")


def feed_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the feed minute by minute into the three topics; returns the messages sent per tick, topic and key.

    The counts of flights, assignments and scans of every tick are written beside the messages.
    """
    folder = new_run_dir(spark, "feed_replay")
    messages = sinks.replay_messages(changelog.current_schedules(tables.schedules(spark, tables_dir)),
                                     changelog.current_assignments(tables.assignments(spark, tables_dir)),
                                     tables.scans(spark, tables_dir))
    messages.write.option("compression", "zstd").partitionBy("topic").parquet(f"{folder}/messages")
    sent = spark.read.schema(messages.schema).parquet(f"{folder}/messages")
    counts = [F.count_if(F.col("topic") == topic).alias(name) for name, topic in (
        ("flights", vocab.TOPIC_SCHEDULES), ("assignments", vocab.TOPIC_ASSIGNMENTS), ("scans", vocab.TOPIC_SCANS))]
    sent.groupBy("sent_at").agg(*counts).write.parquet(f"{folder}/ticks")
    return sent.groupBy("sent_at", "topic", "key").agg(F.count(F.lit(1)).alias("messages"))


def write_due_slice(spark: SparkSession, tables_dir: str, folder: str, previous: str = PREVIOUS,
                    cutoff: str = CUTOFF) -> schedule.DueSlice:
    """Write a due slice as the tables scans, flights and assignments below ``folder`` and read it back."""
    due = _due(spark, tables_dir, previous, cutoff)
    return schedule.DueSlice(append_table(due.scans, f"{folder}/scans"),
                             append_table(due.flights, f"{folder}/flights"),
                             append_table(due.assignments, f"{folder}/assignments"))


def _due(spark: SparkSession, tables_dir: str, previous: str, cutoff: str) -> schedule.DueSlice:
    return schedule.due_slice(tables.scans(spark, tables_dir),
                              changelog.current_schedules(tables.schedules(spark, tables_dir)),
                              changelog.current_assignments(tables.assignments(spark, tables_dir)),
                              previous, cutoff)


CURRENT_SCHEDULES = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY msg_offset DESC) AS rn
    FROM flight_schedules
  ) WHERE rn = 1 AND NOT (airport_origin IS NULL AND airport_dest IS NULL AND dep_time IS NULL
                          AND arr_time IS NULL AND bag_cutoff_time IS NULL
                          AND expected_bags IS NULL)
)"""

CURRENT_ASSIGNMENTS = """
asg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bag_id ORDER BY msg_offset DESC) AS rn
    FROM bag_assignments
  ) WHERE rn = 1
)"""


def parsed_time(column: str) -> str:
    return (f"timezone('UTC', date_trunc('millisecond', "
            f"TRY_CAST(nullif({column}, '') AS TIMESTAMPTZ)))")


SCHEDULE_SNAPSHOT_SQL = f"""WITH {CURRENT_SCHEDULES}
SELECT flight_id, airport_origin, airport_dest, {parsed_time('dep_time')} AS dep_ts,
       {parsed_time('arr_time')} AS arr_ts, {parsed_time('bag_cutoff_time')} AS cutoff_ts,
       expected_bags, msg_offset
FROM cur"""

ASSIGNMENT_SNAPSHOT_SQL = f"""WITH {CURRENT_ASSIGNMENTS}
SELECT bag_id, itinerary_id, customer_id, bags_in_itinerary, legs, msg_offset FROM asg"""

TOPIC_SNAPSHOT_SQL = """SELECT topic, key, value, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn
  FROM topic_records WHERE topic IN ('flight.schedule', 'bag.assignment')
) WHERE rn = 1 AND value IS NOT NULL"""

SCHEDULE_RECORDS_SQL = f"""WITH {CURRENT_SCHEDULES}, {CURRENT_ASSIGNMENTS},
legs AS (SELECT unnest(legs).flight_id AS flight_id FROM asg),
counts AS (SELECT flight_id, count(*) AS n FROM legs GROUP BY 1)
SELECT c.flight_id, airport_origin, airport_dest, {parsed_time('dep_time')} AS dep_ts,
       {parsed_time('arr_time')} AS arr_ts,
       {parsed_time('dep_time')} - INTERVAL 45 MINUTE AS bag_cutoff_ts,
       coalesce(n, 0) AS expected_bags
FROM cur c LEFT JOIN counts USING (flight_id)
WHERE {parsed_time('dep_time')} IS NOT NULL"""

ACTIVE_FLIGHTS_SQL = f"""WITH {CURRENT_SCHEDULES},
f AS (SELECT flight_id, airport_origin, airport_dest, {parsed_time('dep_time')} AS dep_ts, expected_bags
      FROM cur WHERE {parsed_time('dep_time')} IS NOT NULL),
win AS (SELECT * FROM f WHERE dep_ts BETWEEN TIMESTAMP '{NOW}' - INTERVAL 60 MINUTE
                                         AND TIMESTAMP '{NOW}' + INTERVAL 180 MINUTE)
SELECT * FROM (SELECT * FROM win ORDER BY dep_ts, flight_id LIMIT 60)
UNION ALL
SELECT * FROM (SELECT * FROM f WHERE dep_ts >= TIMESTAMP '{NOW}'
                 AND NOT EXISTS (SELECT 1 FROM win) ORDER BY dep_ts, flight_id LIMIT 60)"""

FEED_REPLAY_JOB_SQL = f"""WITH {CURRENT_SCHEDULES}, {CURRENT_ASSIGNMENTS},
due AS (
  SELECT make_timestamp(60000000 * CAST(ceil((epoch_us(event_time) - 30000000) / 60000000.0) AS BIGINT)) AS sent_at,
         flight_id, bag_id
  FROM bag_scans WHERE event_time IS NOT NULL
)
SELECT sent_at, 'bag.scan.events' AS topic, bag_id AS key, count(*) AS messages FROM due GROUP BY 1, 3
UNION ALL
SELECT sent_at, 'flight.schedule', flight_id, 1 FROM (SELECT DISTINCT sent_at, flight_id FROM due) JOIN cur USING (flight_id)
UNION ALL
SELECT sent_at, 'bag.assignment', bag_id, 1 FROM (SELECT DISTINCT sent_at, bag_id FROM due) JOIN asg USING (bag_id)"""

_DEP = """CASE WHEN flight.identification.number."default" IS NOT NULL
          AND flight.identification.number."default" <> ''
          AND flight.airport.destination.code.iata IS NOT NULL
          AND flight.airport.destination.code.iata <> ''
          AND flight.time.scheduled.departure IS NOT NULL
          AND flight.time.scheduled.departure <> 0 THEN 1 END = 1"""

FLATTEN_SCHEDULE_SQL = f"""SELECT board_airport AS origin, flight.identification.number."default" AS number,
       CASE WHEN flight.airline.code.iata IS NULL OR flight.airline.code.iata = '' THEN 'XX'
            ELSE flight.airline.code.iata END AS airline,
       flight.airport.destination.code.iata AS dest,
       timezone('UTC', to_timestamp(flight.time.scheduled.departure)) AS dep_ts,
       CASE WHEN flight.time.scheduled.arrival <> 0
            THEN timezone('UTC', to_timestamp(flight.time.scheduled.arrival)) END AS arr_ts,
       flight.airport.origin.info.terminal AS terminal, flight.airport.origin.info.gate AS gate,
       flight.aircraft.model.code AS aircraft
FROM raw_departures WHERE {_DEP}"""

_ROUTED = f"""routed AS (
  SELECT d.*, coalesce(r.route_class, 'short') AS route_class,
         coalesce(r.block_minutes, CASE coalesce(r.route_class, 'short') WHEN 'long' THEN 520
                                   WHEN 'medium' THEN 240 ELSE 140 END) AS block_minutes
  FROM (SELECT board_airport AS origin, flight.identification.number."default" AS number,
               CASE WHEN flight.airline.code.iata IS NULL OR flight.airline.code.iata = ''
                    THEN 'XX' ELSE flight.airline.code.iata END AS airline,
               flight.airport.destination.code.iata AS dest,
               timezone('UTC', to_timestamp(flight.time.scheduled.departure)) AS dep_ts,
               CASE WHEN flight.time.scheduled.arrival <> 0
                    THEN timezone('UTC', to_timestamp(flight.time.scheduled.arrival)) END AS arr0,
               flight.aircraft.model.code AS aircraft
        FROM raw_departures WHERE {_DEP}) d
  LEFT JOIN route_blocks r ON r.dest = d.dest
)"""

ROUTE_LOOKUP_SQL = f"""WITH {_ROUTED}
SELECT number, dest, dep_ts, route_class, block_minutes,
       coalesce(arr0, dep_ts + block_minutes * INTERVAL 1 MINUTE) AS arr_ts
FROM routed"""

SEAT_LOOKUP_SQL = f"""WITH {_ROUTED}
SELECT number, dep_ts, aircraft, coalesce(s.seats, 190) AS seats
FROM routed LEFT JOIN aircraft_seats s ON s.aircraft_code = routed.aircraft"""

ROLL_SCHEDULE_SQL = f"""WITH {_ROUTED},
dates AS (SELECT base_date, row_number() OVER (ORDER BY base_date) - 1 AS i,
                 count(*) OVER () AS n
          FROM (SELECT DISTINCT CAST(dep_ts AS DATE) AS base_date FROM routed)),
days AS (SELECT d, DATE '{START}' + CAST(d AS INTEGER) AS target FROM range(0, 7) t(d))
SELECT number || '|' || strftime(target, '%Y-%m-%d') || '|' || origin || '->' || dest AS flight_id,
       airline, dest,
       dep_ts + (target - base_date) * INTERVAL 1 DAY AS dep_ts,
       coalesce(arr0, dep_ts + block_minutes * INTERVAL 1 MINUTE)
         + (target - base_date) * INTERVAL 1 DAY AS arr_ts,
       coalesce(s.seats, 190) AS seats
FROM routed
JOIN dates ON CAST(routed.dep_ts AS DATE) = dates.base_date
JOIN days ON days.d % dates.n = dates.i
LEFT JOIN aircraft_seats s ON s.aircraft_code = routed.aircraft"""

DUE_SLICE_SQL = f"""SELECT event_id, bag_id, itinerary_id, customer_id, flight_id, leg_index, airport,
       event_type, timezone('UTC', event_time) AS event_time,
       timezone('UTC', ingest_time) AS ingest_time, scan_point_id, reader_type, confidence,
       attributes
FROM bag_scans
WHERE event_time > TIMESTAMPTZ '{PREVIOUS}+00' AND event_time <= TIMESTAMPTZ '{CUTOFF}+00'
ORDER BY event_time, event_id"""


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(value, '$.{field}') END AS {field}")


SCAN_TOPIC_INGEST_SQL = f"""SELECT * EXCLUDE (is_obj) FROM (
  SELECT {_json_text('event_id')}, {_json_text('bag_id')}, {_json_text('itinerary_id')},
         {_json_text('customer_id')}, {_json_text('flight_id')},
         CASE WHEN json_type(value, '$.leg_index') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.leg_index') AS INTEGER) END AS leg_index,
         {_json_text('airport')}, {_json_text('event_type')},
         timezone('UTC', date_trunc('millisecond',
           CASE WHEN json_type(value, '$.event_time') = 'VARCHAR'
                THEN TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ) END)) AS event_time,
         timezone('UTC', date_trunc('millisecond',
           CASE WHEN json_type(value, '$.ingest_time') = 'VARCHAR'
                THEN TRY_CAST(json_extract_string(value, '$.ingest_time') AS TIMESTAMPTZ) END)) AS ingest_time,
         {_json_text('scan_point_id')}, {_json_text('reader_type')},
         CASE WHEN json_type(value, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.confidence') AS DOUBLE) END AS confidence,
         TRY_CAST(json_extract(value, '$.attributes') AS MAP(VARCHAR, VARCHAR)) AS attributes,
         "partition", "offset",
         json_valid(value) AND json_type(value) = 'OBJECT' AS is_obj
  FROM topic_records WHERE topic = 'bag.scan.events'
) WHERE is_obj AND bag_id <> '' AND event_time > TIMESTAMP '1970-01-01 00:00:00'"""


def schedule_publish_job(spark: SparkSession, tables_dir: str, start: str = START,
                         days: int = 7) -> DataFrame:
    """Roll the departure board into ``days`` days of schedule records, count expected bags from
    current assignments, publish them with the assignments and every scan, and return the number
    of messages written per topic."""
    base = schedule.with_seats(
        schedule.with_routes(_departures(spark, tables_dir), tables.route_blocks(spark, tables_dir)),
        tables.aircraft_seats(spark, tables_dir))
    rolled = schedule.roll_schedule(base, start, days).select(
        "flight_id", F.col("origin").alias("airport_origin"), F.col("dest").alias("airport_dest"),
        "dep_ts", "arr_ts")
    assignments = changelog.current_assignments(tables.assignments(spark, tables_dir))
    records = schedule.schedule_records(rolled, assignments).select(
        "flight_id", "airport_origin", "airport_dest",
        iso_millis("dep_ts").alias("dep_time"), iso_millis("arr_ts").alias("arr_time"),
        iso_millis("bag_cutoff_ts").alias("bag_cutoff_time"),
        F.col("expected_bags").cast("int").alias("expected_bags"))
    messages = sinks.publish_messages(records, assignments, tables.scans(spark, tables_dir))
    folder = f"{new_run_dir(spark, 'schedule_publish')}/messages"
    sinks.write_topics(messages, folder)
    return (spark.read.parquet(folder).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages")))
