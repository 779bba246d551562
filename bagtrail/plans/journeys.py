"""Bag journeys against the schedule: forward-only stages, funnels, flight snapshots, cutoff
alerts, connections, de-duplication, feed quality and journey state history.

Each query takes ``(spark, tables_dir)`` and reads the tables it names. ``as_of`` replays an
instant of the operation: scans count once arrived, schedule and assignment versions once
published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagtrail.operators import (connections, cutoffs, dedupe, itinerary, quality, rollup, stages,
                                transfers)
from bagtrail.session import append_table, new_run_dir
from bagtrail.sources import changelog, tables

AS_OF = "2026-03-12 15:00:00"
FLIGHT = "QV1|2026-03-12|HBV->KRT"
ITINERARY = "ITI00000000000"
PROGRESS_FROM = "2026-03-12 11:00:00"
PROGRESS_TO = "2026-03-12 14:00:00"


def bag_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-only stage of every bag on every leg."""
    return stages.bag_stage(tables.scans(spark, tables_dir))


def stage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row each time a bag's stage on a leg advances."""
    return stages.stage_changes(tables.scans(spark, tables_dir))


def flight_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight, distinct bags at or beyond each stage up to loading."""
    return stages.flight_funnel(tables.scans(spark, tables_dir))


def missing_bags(spark: SparkSession, tables_dir: str, flight: str = FLIGHT) -> DataFrame:
    """Bags assigned to the flight that are not yet loaded on it."""
    return stages.missing_bags(changelog.current_assignments(tables.assignments(spark, tables_dir)),
                               tables.scans(spark, tables_dir), flight)


def itinerary_bags(spark: SparkSession, tables_dir: str, itinerary_id: str = ITINERARY) -> DataFrame:
    """The bags of one itinerary with current leg, stage and latest scan."""
    return stages.itinerary_bags(tables.scans(spark, tables_dir), itinerary_id)


def _schedules(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return changelog.current_schedules(tables.schedules(spark, tables_dir), as_of)


def flight_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per scheduled flight at ``as_of``: funnel, load share, missing bags and freshness."""
    return cutoffs.flight_snapshot(_schedules(spark, tables_dir, as_of),
                                   tables.scans(spark, tables_dir), as_of)


def low_load_alerts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """LOW_LOAD_RATE warnings at ``as_of``, appended to an alerts table with their payload."""
    alerts = cutoffs.low_load_alerts(_schedules(spark, tables_dir, as_of),
                                     tables.scans(spark, tables_dir), as_of)
    return _raised(alerts, as_of)


def missed_cutoff_alerts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """MISSED_CUTOFF critical alerts at ``as_of``, appended to an alerts table with their payload."""
    alerts = cutoffs.missed_cutoff_alerts(_schedules(spark, tables_dir, as_of),
                                          tables.scans(spark, tables_dir), as_of)
    return _raised(alerts, as_of)


def _raised(alerts: DataFrame, as_of: str) -> DataFrame:
    table = f"{new_run_dir(alerts.sparkSession, 'cutoff_alerts')}/alerts"
    return append_table(cutoffs.alert_records(alerts, as_of), table).select(*cutoffs.ALERT_COLUMNS)


def upcoming_flights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flights departing in the six hours after ``as_of``, most missing bags first."""
    return cutoffs.upcoming_flights(_schedules(spark, tables_dir, as_of),
                                    tables.scans(spark, tables_dir), as_of)


def load_progress(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                  start: str = PROGRESS_FROM, end: str = PROGRESS_TO) -> DataFrame:
    """Minute-by-minute loaded bags and share of expected bags for one flight."""
    return cutoffs.load_progress(tables.schedules(spark, tables_dir),
                                 tables.scans(spark, tables_dir), flight, start, end)


def _connections(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return connections.bag_connections(
        changelog.current_assignments(tables.assignments(spark, tables_dir), as_of),
        tables.scans(spark, tables_dir), _schedules(spark, tables_dir, as_of), as_of)


def bag_connections(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each assigned bag with its next leg to load, that flight's cutoff and the bag's stage."""
    return _connections(spark, tables_dir, as_of)


def connection_risk(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Risk per connecting bag: DELAYED, AT_RISK, OK or UNKNOWN."""
    return connections.connection_risk(_connections(spark, tables_dir, as_of), as_of)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans without repeated deliveries within 48 hours."""
    return dedupe.dedupe_events(tables.scans(spark, tables_dir))


def invalid_scan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans serving drops or cannot classify, by arrival day and reason."""
    return quality.invalid_scan_counts(tables.scans(spark, tables_dir))


def journey_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of each itinerary's journey state, one row per change, appended to a notifications table."""
    changes = itinerary.journey_state_changes(tables.scans(spark, tables_dir))
    return append_table(changes, f"{new_run_dir(spark, 'journey_changes')}/notifications")


_RANK = """CASE event_type WHEN 'CheckedIn' THEN 1 WHEN 'Inducted' THEN 2
  WHEN 'ScreenedCleared' THEN 3 WHEN 'MakeupArrived' THEN 4 WHEN 'LoadedOnAircraft' THEN 5
  WHEN 'Offloaded' THEN 6 WHEN 'CarouselArrived' THEN 7 ELSE 0 END"""

_NAME = """CASE {r} WHEN 1 THEN 'CHECKED_IN' WHEN 2 THEN 'INDUCTED' WHEN 3 THEN 'CLEARED'
  WHEN 4 THEN 'MAKEUP' WHEN 5 THEN 'LOADED' WHEN 6 THEN 'OFFLOADED' WHEN 7 THEN 'CAROUSEL' END"""

_VALID = "bag_id IS NOT NULL AND bag_id <> '' AND event_time > TIMESTAMPTZ '1970-01-01 00:00:00+00'"

_ORDER_ASC = ("event_time, ingest_time, event_id, event_type NULLS FIRST, flight_id NULLS FIRST, "
              "airport NULLS FIRST, leg_index NULLS FIRST, itinerary_id NULLS FIRST, "
              "customer_id NULLS FIRST")
_ORDER_DESC = ("event_time DESC, ingest_time DESC, event_id DESC, event_type DESC NULLS LAST, "
               "flight_id DESC NULLS LAST, airport DESC NULLS LAST, leg_index DESC NULLS LAST, "
               "itinerary_id DESC NULLS LAST, customer_id DESC NULLS LAST")

BAG_STAGE_SQL = f"""WITH s AS (
  SELECT *, {_RANK} AS rank FROM bag_scans WHERE {_VALID} AND leg_index IS NOT NULL
),
g AS (SELECT bag_id, leg_index, max(rank) AS stage_rank FROM s GROUP BY 1, 2),
f AS (SELECT bag_id, leg_index, event_time, scan_point_id,
             row_number() OVER (PARTITION BY bag_id, leg_index
                                ORDER BY {_ORDER_ASC}, scan_point_id NULLS FIRST) AS rn
      FROM (SELECT s.* FROM s JOIN g ON s.bag_id = g.bag_id AND s.leg_index = g.leg_index
                                      AND s.rank = g.stage_rank)),
l AS (SELECT bag_id, leg_index, flight_id,
             row_number() OVER (PARTITION BY bag_id, leg_index ORDER BY {_ORDER_DESC}) AS rn
      FROM s)
SELECT g.bag_id, g.leg_index, g.stage_rank, {_NAME.format(r='g.stage_rank')} AS stage,
       CASE WHEN g.stage_rank > 0 THEN timezone('UTC', f.event_time) END AS stage_time,
       CASE WHEN g.stage_rank > 0 THEN f.scan_point_id END AS scan_point_id, l.flight_id
FROM g JOIN f ON f.bag_id = g.bag_id AND f.leg_index = g.leg_index AND f.rn = 1
JOIN l ON l.bag_id = g.bag_id AND l.leg_index = g.leg_index AND l.rn = 1"""

STAGE_CHANGES_SQL = f"""WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time,
                   event_time, bag_id NULLS LAST, leg_index NULLS LAST, event_type NULLS LAST,
                   flight_id NULLS LAST, airport NULLS LAST) AS rn
                 FROM bag_scans WHERE {_VALID} AND leg_index IS NOT NULL) WHERE rn = 1
),
s AS (SELECT *, {_RANK} AS rank FROM d),
r AS (SELECT *, max(rank) OVER (PARTITION BY bag_id, leg_index ORDER BY {_ORDER_ASC}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM s)
SELECT bag_id, leg_index, {_NAME.format(r='coalesce(prev_max, 0)')} AS from_stage,
       {_NAME.format(r='rank')} AS to_stage, timezone('UTC', event_time) AS changed_at, event_id
FROM r WHERE rank > coalesce(prev_max, 0)"""

FLIGHT_FUNNEL_SQL = f"""WITH b AS (
  SELECT flight_id, bag_id, max({_RANK}) AS rank FROM bag_scans
  WHERE {_VALID} AND flight_id IS NOT NULL GROUP BY 1, 2
)
SELECT flight_id, count(*) FILTER (WHERE rank >= 1) AS checked_in,
       count(*) FILTER (WHERE rank >= 2) AS inducted, count(*) FILTER (WHERE rank >= 3) AS cleared,
       count(*) FILTER (WHERE rank >= 4) AS makeup, count(*) FILTER (WHERE rank >= 5) AS loaded
FROM b GROUP BY flight_id"""

MISSING_BAGS_SQL = f"""WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bag_id ORDER BY msg_offset DESC) AS rn
                 FROM bag_assignments) WHERE rn = 1
),
legs AS (SELECT DISTINCT bag_id, itinerary_id, l.leg_index AS leg_index
         FROM (SELECT bag_id, itinerary_id, unnest(legs) AS l FROM a)
         WHERE l.flight_id = '{FLIGHT}'),
r AS (SELECT bag_id, leg_index, max({_RANK}) AS rank FROM bag_scans
      WHERE {_VALID} AND leg_index IS NOT NULL GROUP BY 1, 2)
SELECT legs.bag_id, legs.itinerary_id, legs.leg_index,
       {_NAME.format(r='coalesce(r.rank, 0)')} AS stage
FROM legs LEFT JOIN r ON r.bag_id = legs.bag_id AND r.leg_index = legs.leg_index
WHERE coalesce(r.rank, 0) < 5"""

ITINERARY_BAGS_SQL = f"""WITH s AS (
  SELECT *, {_RANK} AS rank FROM bag_scans
  WHERE itinerary_id = '{ITINERARY}' AND {_VALID} AND leg_index IS NOT NULL
),
cur AS (SELECT bag_id, max(leg_index) AS current_leg FROM s GROUP BY 1),
st AS (SELECT s.bag_id, max(rank) AS rank FROM s JOIN cur
       ON s.bag_id = cur.bag_id AND s.leg_index = cur.current_leg GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bag_id ORDER BY {_ORDER_DESC}) AS rn
                     FROM s) WHERE rn = 1)
SELECT cur.bag_id, cur.current_leg, {_NAME.format(r='st.rank')} AS stage, l.flight_id,
       l.event_type AS last_event_type, timezone('UTC', l.event_time) AS last_event_time
FROM cur JOIN st USING (bag_id) JOIN l USING (bag_id)"""

_SCHEDULES_AS_OF = f"""sch AS (
  SELECT flight_id, expected_bags,
         timezone('UTC', date_trunc('millisecond', TRY_CAST(nullif(dep_time, '') AS TIMESTAMPTZ)))
           AS dep_ts,
         timezone('UTC', date_trunc('millisecond',
           TRY_CAST(nullif(bag_cutoff_time, '') AS TIMESTAMPTZ))) AS cutoff_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY msg_offset DESC) AS rn
        FROM flight_schedules WHERE published_at <= TIMESTAMPTZ '{AS_OF}+00')
  WHERE rn = 1 AND NOT (airport_origin IS NULL AND airport_dest IS NULL AND dep_time IS NULL
                        AND arr_time IS NULL AND bag_cutoff_time IS NULL AND expected_bags IS NULL)
)"""

_VISIBLE = f"""vis AS (
  SELECT * FROM bag_scans WHERE {_VALID} AND flight_id IS NOT NULL
    AND ingest_time <= TIMESTAMPTZ '{AS_OF}+00'
)"""

_LOADED = """ld AS (
  SELECT flight_id, count(DISTINCT bag_id) AS loaded FROM vis
  WHERE event_type IN ('LoadedOnAircraft', 'Offloaded', 'CarouselArrived') GROUP BY 1
)"""

FLIGHT_SNAPSHOT_SQL = f"""WITH {_SCHEDULES_AS_OF}, {_VISIBLE},
b AS (SELECT flight_id, bag_id, max({_RANK}) AS rank, max(event_time) AS last_t FROM vis GROUP BY 1, 2),
f AS (SELECT flight_id, count(*) FILTER (WHERE rank >= 1) AS checked_in,
             count(*) FILTER (WHERE rank >= 2) AS inducted,
             count(*) FILTER (WHERE rank >= 3) AS cleared,
             count(*) FILTER (WHERE rank >= 4) AS makeup,
             count(*) FILTER (WHERE rank >= 5) AS loaded, max(last_t) AS last_t
      FROM b GROUP BY 1)
SELECT sch.flight_id, sch.expected_bags, coalesce(checked_in, 0) AS checked_in,
       coalesce(inducted, 0) AS inducted, coalesce(cleared, 0) AS cleared,
       coalesce(makeup, 0) AS makeup, coalesce(loaded, 0) AS loaded,
       CASE WHEN expected_bags IS NOT NULL THEN greatest(expected_bags - coalesce(loaded, 0), 0) END
         AS missing,
       coalesce(loaded, 0) / nullif(expected_bags, 0) AS loaded_pct,
       CAST(trunc((epoch_us(TIMESTAMPTZ '{AS_OF}+00') - epoch_us(last_t)) / 1000000.0) AS BIGINT)
         AS freshness_sec
FROM sch LEFT JOIN f USING (flight_id)"""

LOW_LOAD_ALERTS_SQL = f"""WITH {_SCHEDULES_AS_OF}, {_VISIBLE}, {_LOADED}
SELECT flight_id, 'LOW_LOAD_RATE' AS rule_id, 'WARN' AS severity, expected_bags,
       coalesce(loaded, 0) AS loaded, expected_bags - coalesce(loaded, 0) AS missing, cutoff_ts
FROM sch LEFT JOIN ld USING (flight_id)
WHERE cutoff_ts IS NOT NULL AND cutoff_ts < TIMESTAMP '{AS_OF}' + INTERVAL 20 MINUTE
  AND expected_bags > 0 AND coalesce(loaded, 0) / expected_bags < 0.95"""

MISSED_CUTOFF_ALERTS_SQL = f"""WITH {_SCHEDULES_AS_OF}, {_VISIBLE}, {_LOADED}
SELECT flight_id, 'MISSED_CUTOFF' AS rule_id, 'CRITICAL' AS severity, expected_bags,
       coalesce(loaded, 0) AS loaded, expected_bags - coalesce(loaded, 0) AS missing, cutoff_ts
FROM sch LEFT JOIN ld USING (flight_id)
WHERE cutoff_ts IS NOT NULL AND TIMESTAMP '{AS_OF}' > cutoff_ts
  AND expected_bags IS NOT NULL AND coalesce(loaded, 0) < expected_bags"""

UPCOMING_FLIGHTS_SQL = f"""WITH {_SCHEDULES_AS_OF}, {_VISIBLE}, {_LOADED}
SELECT flight_id, dep_ts, expected_bags, coalesce(loaded, 0) AS loaded,
       CASE WHEN expected_bags IS NOT NULL THEN greatest(expected_bags - coalesce(loaded, 0), 0) END
         AS missing,
       coalesce(loaded, 0) / nullif(expected_bags, 0) AS loaded_pct
FROM sch LEFT JOIN ld USING (flight_id)
WHERE dep_ts BETWEEN TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' + INTERVAL 6 HOUR
ORDER BY missing DESC NULLS LAST, loaded_pct NULLS LAST, flight_id"""

LOAD_PROGRESS_SQL = f"""WITH t AS (
  SELECT unnest(generate_series(TIMESTAMP '{PROGRESS_FROM}', TIMESTAMP '{PROGRESS_TO}',
                                INTERVAL 1 MINUTE)) AS ts
),
firsts AS (
  SELECT bag_id, timezone('UTC', min(ingest_time)) AS first_in FROM bag_scans
  WHERE flight_id = '{FLIGHT}' AND {_VALID}
    AND event_type IN ('LoadedOnAircraft', 'Offloaded', 'CarouselArrived') GROUP BY 1
),
v AS (SELECT timezone('UTC', published_at) AS pub, msg_offset, expected_bags
      FROM flight_schedules WHERE flight_id = '{FLIGHT}')
SELECT t.ts,
       (SELECT count(*) FROM firsts WHERE first_in <= t.ts) AS loaded,
       (SELECT expected_bags FROM v WHERE pub <= t.ts ORDER BY msg_offset DESC LIMIT 1)
         AS expected_bags,
       (SELECT count(*) FROM firsts WHERE first_in <= t.ts)
         / nullif((SELECT expected_bags FROM v WHERE pub <= t.ts ORDER BY msg_offset DESC LIMIT 1), 0)
         AS loaded_pct
FROM t ORDER BY t.ts"""

_CONNECTIONS = f"""{_SCHEDULES_AS_OF},
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bag_id ORDER BY msg_offset DESC) AS rn
                     FROM bag_assignments WHERE published_at <= TIMESTAMPTZ '{AS_OF}+00')
      WHERE rn = 1 AND len(legs) > 0),
legs AS (SELECT bag_id, l.leg_index AS leg_index, l.flight_id AS flight_id
         FROM (SELECT bag_id, unnest(legs) AS l FROM a)),
r AS (SELECT bag_id, leg_index, max({_RANK}) AS rank FROM bag_scans
      WHERE {_VALID} AND leg_index IS NOT NULL AND ingest_time <= TIMESTAMPTZ '{AS_OF}+00'
      GROUP BY 1, 2),
p AS (SELECT legs.*, coalesce(r.rank, 0) AS rank,
             row_number() OVER (PARTITION BY legs.bag_id
                                ORDER BY legs.leg_index, legs.flight_id NULLS FIRST,
                                         coalesce(r.rank, 0)) AS rn
      FROM legs LEFT JOIN r ON r.bag_id = legs.bag_id AND r.leg_index = legs.leg_index
      WHERE legs.leg_index > 0 AND coalesce(r.rank, 0) < 5),
c AS (SELECT a.bag_id, a.itinerary_id, len(a.legs) AS legs_total, p.leg_index AS next_leg_index,
             p.flight_id AS next_flight_id, p.rank AS next_leg_rank, sch.cutoff_ts AS next_cutoff_ts
      FROM a LEFT JOIN p ON p.bag_id = a.bag_id AND p.rn = 1
      LEFT JOIN sch ON sch.flight_id = p.flight_id)"""

BAG_CONNECTIONS_SQL = f"""WITH {_CONNECTIONS}
SELECT bag_id, itinerary_id, legs_total, next_leg_index, next_flight_id, next_leg_rank,
       next_cutoff_ts FROM c"""

CONNECTION_RISK_SQL = f"""WITH {_CONNECTIONS}
SELECT bag_id, itinerary_id, next_flight_id, next_cutoff_ts AS cutoff_ts,
       CASE WHEN next_cutoff_ts IS NULL THEN 'UNKNOWN'
            WHEN TIMESTAMP '{AS_OF}' > next_cutoff_ts THEN 'DELAYED'
            WHEN next_leg_rank < 4 AND next_cutoff_ts < TIMESTAMP '{AS_OF}' + INTERVAL 45 MINUTE
              THEN 'AT_RISK'
            ELSE 'OK' END AS risk
FROM c WHERE next_leg_index IS NOT NULL"""

INVALID_SCAN_COUNTS_SQL = """WITH r AS (
  SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date,
         unnest([CASE WHEN bag_id IS NULL OR bag_id = '' THEN 'no_bag' END,
                 CASE WHEN event_time IS NULL
                        OR event_time <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'bad_time' END,
                 CASE WHEN event_type IS NULL OR event_type NOT IN ('CheckedIn', 'Inducted',
                        'ScreenedCleared', 'MakeupArrived', 'LoadedOnAircraft', 'Offloaded',
                        'CarouselArrived', 'ScreenedAlarm', 'TransferIn', 'ReassociatedToNextLeg')
                      THEN 'unknown_type' END,
                 CASE WHEN flight_id IS NULL OR NOT (contains(flight_id, '|')
                        AND contains(flight_id, '->')) THEN 'no_flight' END]) AS reason
  FROM bag_scans
)
SELECT ingest_date, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""


def itinerary_rollup(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Eleven-state journey per itinerary at ``as_of`` from its least advanced bag."""
    return rollup.journey_rollup_as_of(tables.scans(spark, tables_dir),
                                tables.assignments(spark, tables_dir),
                                tables.schedules(spark, tables_dir), as_of)


def hub_transfer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: connecting bags and their median, P90 and longest hub transfer in minutes."""
    return transfers.transfer_time_quantiles(transfers.bag_transfers(tables.scans(spark, tables_dir)))


def stage_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage transition: bags, and median, P90 and longest minutes between the two stages."""
    return stages.stage_dwell_times(stages.stage_changes(tables.scans(spark, tables_dir)))


# Nearest-rank quantile of a group's values: the smallest value with at least a share q at or
# below it (what percentile_approx returns when a group fits its accuracy).
def _nearest_rank(values: str, q: float) -> str:
    return (f"list_sort(list({values}))"
            f"[CAST(greatest(ceil({q} * count(*)), 1) AS BIGINT)]")


HUB_TRANSFER_TIMES_SQL = f"""WITH f AS (
  SELECT bag_id,
         min(event_time) FILTER (WHERE leg_index = 0 AND event_type = 'Offloaded') AS off,
         min(event_time) FILTER (WHERE leg_index = 1 AND event_type = 'MakeupArrived') AS mk
  FROM bag_scans WHERE {_VALID} GROUP BY bag_id
),
t AS (SELECT CAST(timezone('UTC', off) AS DATE) AS transfer_date,
             (epoch_us(mk) - epoch_us(off)) / 60000000.0 AS m
      FROM f WHERE off IS NOT NULL AND mk IS NOT NULL AND mk >= off)
SELECT transfer_date, count(*) AS bags, {_nearest_rank('m', 0.5)} AS p50_minutes,
       {_nearest_rank('m', 0.9)} AS p90_minutes, max(m) AS max_minutes
FROM t GROUP BY transfer_date"""

STAGE_DWELL_TIMES_SQL = f"""WITH c AS ({STAGE_CHANGES_SQL}),
steps AS (
  SELECT from_stage, to_stage,
         (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER (
            PARTITION BY bag_id, leg_index ORDER BY changed_at, event_id))) / 60000000.0 AS m
  FROM c
)
SELECT from_stage, to_stage, count(*) AS bags, {_nearest_rank('m', 0.5)} AS p50_minutes,
       {_nearest_rank('m', 0.9)} AS p90_minutes, max(m) AS max_minutes
FROM steps WHERE from_stage IS NOT NULL GROUP BY from_stage, to_stage"""
