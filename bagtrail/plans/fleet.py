"""Fleet dashboard: coverage of every active flight by its bags' latest scans.

Each query takes ``(spark, tables_dir)`` and reads ``bag_scans`` from the table folder. ``as_of``
is the dashboard's instant; a flight is active when one of its bags was last scanned in the seven
days before it. Given ``latest_table`` (the ``bag_latest`` table a streaming job keeps), the
coverage is one aggregate over it instead of a ranking of the whole scan history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagtrail.operators import dashboard
from bagtrail.plans.serving import dashboard_bags
from bagtrail.plans.sql import LATEST_BAGS

AS_OF = "2026-03-17 00:00:00"


def _coverage(spark: SparkSession, tables_dir: str, as_of: str,
              latest_table: str | None = None) -> DataFrame:
    return dashboard.flight_coverage(dashboard_bags(spark, tables_dir, latest_table=latest_table),
                                     as_of)


def flight_coverage(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                    latest_table: str | None = None) -> DataFrame:
    """Per active flight: bags, bags on the plane and bags on the carousel."""
    return _coverage(spark, tables_dir, as_of, latest_table)


def fleet_active_flights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                         latest_table: str | None = None) -> DataFrame:
    """Number of active flights."""
    return dashboard.count_flights(_coverage(spark, tables_dir, as_of, latest_table))


def fleet_low_load_count(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                         latest_table: str | None = None) -> DataFrame:
    """Number of active flights still loading with under 90% of their bags on the plane."""
    cov = _coverage(spark, tables_dir, as_of, latest_table)
    return dashboard.count_flights(cov, dashboard.low_load())


def fleet_low_carousel_count(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                             latest_table: str | None = None) -> DataFrame:
    """Number of active flights unloading with under 90% of their bags on the carousel."""
    cov = _coverage(spark, tables_dir, as_of, latest_table)
    return dashboard.count_flights(cov, dashboard.low_carousel())


def fleet_pre_departure(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                        latest_table: str | None = None) -> DataFrame:
    """Active flights not yet fully loaded and not unloading, least loaded first (100 rows)."""
    return dashboard.pre_departure(_coverage(spark, tables_dir, as_of, latest_table))


def fleet_in_flight(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                    latest_table: str | None = None) -> DataFrame:
    """Active flights with bags on the plane and none on the carousel (100 rows)."""
    return dashboard.in_flight(_coverage(spark, tables_dir, as_of, latest_table))


def fleet_arrived(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                  latest_table: str | None = None) -> DataFrame:
    """Active flights with bags on the carousel, least delivered first (100 rows)."""
    return dashboard.arrived(_coverage(spark, tables_dir, as_of, latest_table))


_COVERAGE = f"""WITH {LATEST_BAGS},
cov AS (
  SELECT flight_id, max(event_time) AS last_t, count(*) AS bags_total,
         count(*) FILTER (WHERE event_type = 'LoadedOnAircraft') AS bags_on_plane,
         count(*) FILTER (WHERE event_type = 'CarouselArrived') AS bags_on_tray
  FROM latest WHERE flight_id IS NOT NULL GROUP BY flight_id
  HAVING max(event_time) >= TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 168 HOUR
)"""

FLIGHT_COVERAGE_SQL = f"""{_COVERAGE}
SELECT flight_id, timezone('UTC', date_trunc('second', last_t)) AS last_event_time,
       bags_total, bags_on_plane, bags_on_tray
FROM cov"""

FLEET_ACTIVE_FLIGHTS_SQL = f"""{_COVERAGE}
SELECT count(*) AS value FROM cov"""

FLEET_LOW_LOAD_COUNT_SQL = f"""{_COVERAGE}
SELECT count(*) FILTER (WHERE bags_on_tray = 0 AND bags_on_plane > 0
                          AND bags_on_plane / bags_total < 0.9) AS value FROM cov"""

FLEET_LOW_CAROUSEL_COUNT_SQL = f"""{_COVERAGE}
SELECT count(*) FILTER (WHERE bags_on_tray > 0 AND bags_on_tray / bags_total < 0.9) AS value
FROM cov"""

FLEET_PRE_DEPARTURE_SQL = f"""{_COVERAGE}
SELECT flight_id, bags_total, bags_on_plane,
       round_even(100.0 * bags_on_plane / bags_total, 1) AS pct_on_plane, bags_on_tray
FROM cov WHERE bags_on_tray = 0 AND bags_on_plane < bags_total
ORDER BY pct_on_plane NULLS FIRST, flight_id LIMIT 100"""

FLEET_IN_FLIGHT_SQL = f"""{_COVERAGE}
SELECT flight_id, bags_total, bags_on_plane,
       round_even(100.0 * bags_on_plane / bags_total, 1) AS pct_on_plane
FROM cov WHERE bags_on_tray = 0 AND bags_on_plane > 0
ORDER BY pct_on_plane NULLS FIRST, flight_id LIMIT 100"""

FLEET_ARRIVED_SQL = f"""{_COVERAGE}
SELECT flight_id, bags_total, bags_on_tray,
       round_even(100.0 * bags_on_tray / bags_total, 1) AS pct_on_tray, bags_on_plane
FROM cov WHERE bags_on_tray > 0
ORDER BY pct_on_tray NULLS FIRST, flight_id LIMIT 100"""
