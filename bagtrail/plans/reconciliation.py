"""Queries that hold the plan against what the scans show: unplanned and missing bags, delivery times at the
carousel, missed connections and readers that miss bags. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagtrail.operators import reconciliation
from bagtrail.plans.feeds import CURRENT_ASSIGNMENTS, CURRENT_SCHEDULES, parsed_time
from bagtrail.plans.sql import LATEST_BAGS, VALID_SCAN
from bagtrail.sources import changelog, tables


def _schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.current_schedules(tables.schedules(spark, tables_dir))


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.current_assignments(tables.assignments(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bag that is aboard a flight without being planned on it, or planned and not aboard, and where it was last seen."""
    return reconciliation.load_reconciliation(_assignments(spark, tables_dir), tables.scans(spark, tables_dir),
                                              _schedules(spark, tables_dir))


def carousel_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrived flight, the wait for the first bag, nine bags in ten and the last bag."""
    return reconciliation.carousel_delivery_times(tables.scans(spark, tables_dir), _schedules(spark, tables_dir))


def connection_time_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub and length of connection, bags that missed their onward flight and bags that the at-risk rule flagged."""
    return reconciliation.connection_time_risk(_assignments(spark, tables_dir), tables.scans(spark, tables_dir),
                                               _schedules(spark, tables_dir))


def scan_read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, flight date and stage, the share of passing bags that were scanned there."""
    return reconciliation.scan_read_rates(tables.scans(spark, tables_dir))


_ABOARD = f"""aboard AS (
  SELECT DISTINCT flight_id, bag_id FROM bag_scans
  WHERE {VALID_SCAN} AND event_type IN ('LoadedOnAircraft', 'Offloaded', 'CarouselArrived')
)"""

LOAD_RECONCILIATION_SQL = f"""WITH {CURRENT_SCHEDULES}, {CURRENT_ASSIGNMENTS}, {LATEST_BAGS}, {_ABOARD},
planned AS (SELECT DISTINCT bag_id, unnest(legs).flight_id AS flight_id FROM asg),
wrong AS (
  (SELECT flight_id, bag_id, TRUE AS on_board FROM aboard
   WHERE (flight_id, bag_id) NOT IN (SELECT (flight_id, bag_id) FROM planned WHERE flight_id IS NOT NULL))
  UNION ALL
  (SELECT flight_id, bag_id, FALSE FROM planned
   WHERE (flight_id, bag_id) NOT IN (SELECT (flight_id, bag_id) FROM aboard WHERE flight_id IS NOT NULL))
)
SELECT w.flight_id, w.bag_id,
       CASE WHEN on_board THEN 'UNPLANNED' WHEN l.bag_id IS NOT NULL THEN 'LEFT_BEHIND' ELSE 'NEVER_SEEN' END AS problem,
       l.airport AS last_airport, l.event_type AS last_event_type, timezone('UTC', l.event_time) AS last_event_time
FROM wrong w LEFT JOIN latest l ON l.bag_id = w.bag_id WHERE w.flight_id IN (SELECT flight_id FROM cur)"""

CAROUSEL_DELIVERY_TIMES_SQL = f"""WITH {CURRENT_SCHEDULES},
bags AS (
  SELECT flight_id, bag_id, timezone('UTC', min(event_time)) AS seen FROM bag_scans
  WHERE {VALID_SCAN} AND event_type = 'CarouselArrived' GROUP BY 1, 2
),
timed AS (
  SELECT flight_id, {parsed_time('arr_time')} AS arr_ts, epoch_us(seen) AS seen,
         row_number() OVER (PARTITION BY flight_id ORDER BY seen) AS k, count(*) OVER (PARTITION BY flight_id) AS n
  FROM bags JOIN cur USING (flight_id) WHERE {parsed_time('arr_time')} > TIMESTAMP '1970-01-01'
)
SELECT flight_id, arr_ts, count(*) AS bags_delivered, (min(seen) - epoch_us(arr_ts)) / 60000000.0 AS first_bag_min,
       (min(seen) FILTER (WHERE 10 * k >= 9 * n) - epoch_us(arr_ts)) / 60000000.0 AS p90_bag_min,
       (max(seen) - epoch_us(arr_ts)) / 60000000.0 AS last_bag_min
FROM timed GROUP BY flight_id, arr_ts"""

CONNECTION_TIME_RISK_SQL = f"""WITH {CURRENT_SCHEDULES}, {CURRENT_ASSIGNMENTS}, {_ABOARD},
legs AS (SELECT DISTINCT bag_id, l.leg_index AS leg, l.flight_id AS flight_id FROM (SELECT bag_id, unnest(legs) AS l FROM asg)),
pairs AS (
  SELECT b.bag_id, b.flight_id, o.airport_origin AS hub, {parsed_time('i.arr_time')} AS arr, {parsed_time('o.dep_time')} AS dep,
         {parsed_time('o.bag_cutoff_time')} AS cutoff
  FROM legs a JOIN legs b ON b.bag_id = a.bag_id AND b.leg = a.leg + 1
  JOIN cur i ON i.flight_id = a.flight_id JOIN cur o ON o.flight_id = b.flight_id AND o.airport_origin = i.airport_dest
  WHERE EXISTS (SELECT 1 FROM aboard x WHERE x.flight_id = a.flight_id AND x.bag_id = a.bag_id)
),
judged AS (
  SELECT hub, greatest(-15, least(1440, 15 * floor((epoch_us(dep) - epoch_us(arr)) / 900000000.0))) AS connection_min,
         NOT EXISTS (SELECT 1 FROM aboard x WHERE x.flight_id = p.flight_id AND x.bag_id = p.bag_id) AS missed,
         NOT EXISTS (SELECT 1 FROM bag_scans s WHERE s.flight_id = p.flight_id AND s.bag_id = p.bag_id AND {VALID_SCAN}
                       AND event_type IN ('MakeupArrived', 'LoadedOnAircraft', 'Offloaded', 'CarouselArrived')
                       AND timezone('UTC', ingest_time) <= cutoff - INTERVAL 45 MINUTE) AS flagged
  FROM pairs p WHERE arr IS NOT NULL AND dep IS NOT NULL AND cutoff IS NOT NULL
)
SELECT hub, CAST(connection_min AS INTEGER) AS connection_min, count(*) AS bags, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE flagged) AS flagged, count(*) FILTER (WHERE missed AND flagged) AS missed_flagged,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM judged GROUP BY 1, 2"""

SCAN_READ_RATES_SQL = f"""WITH stages(rank, stage) AS (VALUES (1, 'CheckedIn'), (2, 'Inducted'), (3, 'ScreenedCleared'),
  (4, 'MakeupArrived'), (5, 'LoadedOnAircraft'), (6, 'Offloaded'), (7, 'CarouselArrived')),
seen AS (
  SELECT DISTINCT bag_id, flight_id, leg_index, rank FROM bag_scans JOIN stages ON stage = event_type
  WHERE {VALID_SCAN.replace('bag_id', 'bag_scans.bag_id')} AND leg_index IS NOT NULL
    AND regexp_full_match(flight_id, '[^|]*\\|[^|]*\\|[^|]*') AND len(string_split(split_part(flight_id, '|', 3), '->')) = 2
),
passed AS (
  SELECT flight_id, leg_index, s.stage, s.rank, bool_or(seen.rank = s.rank) AS there
  FROM seen JOIN stages s ON s.rank <= seen.rank AND (s.rank > 3 OR leg_index = 0)
  GROUP BY bag_id, flight_id, leg_index, s.stage, s.rank HAVING max(seen.rank) > s.rank
)
SELECT split_part(split_part(flight_id, '|', 3), '->', CASE WHEN rank > 5 THEN 2 ELSE 1 END) AS airport,
       split_part(flight_id, '|', 2) AS flight_date, stage, count(*) AS passed, count(*) FILTER (WHERE there) AS scanned,
       count(*) FILTER (WHERE there) / count(*) AS read_rate
FROM passed GROUP BY 1, 2, 3"""
