"""Flight dashboard: flight picker and the bags whose latest scan is on one flight.

Each query takes ``(spark, tables_dir)`` and reads ``bag_scans``. Flight-scoped queries restrict
the latest-bag computation to bags with a scan on the flight (see
:func:`bagtrail.operators.latest.latest_bags`), so only those bags' scans are shuffled. Given
``latest_table`` (the ``bag_latest`` table a streaming job keeps), panels read it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.operators import dashboard
from bagtrail.plans.serving import dashboard_bags
from bagtrail.plans.sql import LATEST_BAGS, STAGE_MIX_TEMPLATE, STAGE_TOTALS_TEMPLATE
from bagtrail.sources import tables

FLIGHT = "QV1|2026-03-12|HBV->KRT"
FROM = "2026-03-05 15:00:00"
TO = "2026-03-12 15:00:00"


def _flight_bags(spark: SparkSession, tables_dir: str, flight: str,
                 latest_table: str | None = None) -> DataFrame:
    return dashboard_bags(spark, tables_dir, dashboard.scope_filter(flight=flight),
                          latest_table=latest_table)


def flight_ids(spark: SparkSession, tables_dir: str, latest_table: str | None = None) -> DataFrame:
    """Every flight some bag's latest scan is on, ascending."""
    bags = dashboard_bags(spark, tables_dir, columns=["bag_id", "flight_id"],
                          latest_table=latest_table)
    return (bags.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
            .orderBy("flight_id"))


def flight_bag_count(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                     latest_table: str | None = None) -> DataFrame:
    """Number of bags whose latest scan is on the flight."""
    return dashboard.bag_count(_flight_bags(spark, tables_dir, flight, latest_table))


def flight_on_plane_pct(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                        latest_table: str | None = None) -> DataFrame:
    """Percentage of the flight's bags last scanned loading onto the aircraft."""
    bags = _flight_bags(spark, tables_dir, flight, latest_table)
    return dashboard.stage_share(bags, vocab.LOAD_EVENT)


def flight_carousel_pct(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                        latest_table: str | None = None) -> DataFrame:
    """Percentage of the flight's bags last scanned arriving on the carousel."""
    bags = _flight_bags(spark, tables_dir, flight, latest_table)
    return dashboard.stage_share(bags, vocab.CAROUSEL_EVENT)


def flight_stage_mix(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                     latest_table: str | None = None) -> DataFrame:
    """The flight's bags in five stage buckets, as one row."""
    return dashboard.stage_mix(_flight_bags(spark, tables_dir, flight, latest_table))


def flight_stage_totals(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                        latest_table: str | None = None) -> DataFrame:
    """The flight's bags per non-empty stage bucket, largest first."""
    return dashboard.stage_totals(_flight_bags(spark, tables_dir, flight, latest_table))


def flight_latest_bags(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                       limit: int = 300, latest_table: str | None = None) -> DataFrame:
    """The ``limit`` most recently scanned bags of the flight."""
    return dashboard.newest_bags(_flight_bags(spark, tables_dir, flight, latest_table), limit,
                                 ["bag_id", "airport", "event_type", "event_time"])


def flight_events_per_minute(spark: SparkSession, tables_dir: str, flight: str = FLIGHT,
                             start: str = FROM, end: str = TO) -> DataFrame:
    """Scan counts per minute of scan time for the flight over ``[start, end]``."""
    return dashboard.events_per_minute(tables.scans(spark, tables_dir),
                                       dashboard.scope_filter(flight=flight), start, end)


_SCOPE = f"flight_id = '{FLIGHT}'"

FLIGHT_IDS_SQL = f"""WITH {LATEST_BAGS}
SELECT DISTINCT flight_id FROM latest WHERE flight_id IS NOT NULL ORDER BY flight_id"""

FLIGHT_BAG_COUNT_SQL = f"""WITH {LATEST_BAGS}
SELECT count(*) AS value FROM latest WHERE {_SCOPE}"""

FLIGHT_ON_PLANE_PCT_SQL = f"""WITH {LATEST_BAGS}
SELECT round_even(100.0 * count(*) FILTER (WHERE event_type = 'LoadedOnAircraft')
                  / nullif(count(*), 0), 1) AS value
FROM latest WHERE {_SCOPE}"""

FLIGHT_CAROUSEL_PCT_SQL = f"""WITH {LATEST_BAGS}
SELECT round_even(100.0 * count(*) FILTER (WHERE event_type = 'CarouselArrived')
                  / nullif(count(*), 0), 1) AS value
FROM latest WHERE {_SCOPE}"""

FLIGHT_STAGE_MIX_SQL = f"WITH {LATEST_BAGS}\n" + STAGE_MIX_TEMPLATE.format(scope=_SCOPE)

FLIGHT_STAGE_TOTALS_SQL = f"WITH {LATEST_BAGS}\n" + STAGE_TOTALS_TEMPLATE.format(scope=_SCOPE)

FLIGHT_LATEST_BAGS_SQL = f"""WITH {LATEST_BAGS}
SELECT bag_id, airport, event_type, timezone('UTC', date_trunc('second', event_time)) AS event_time
FROM latest WHERE {_SCOPE} ORDER BY event_time DESC, bag_id LIMIT 300"""

FLIGHT_EVENTS_PER_MINUTE_SQL = f"""SELECT timezone('UTC', date_trunc('minute', event_time)) AS ts,
       count(*) AS events
FROM bag_scans
WHERE bag_id IS NOT NULL AND bag_id <> '' AND {_SCOPE}
  AND date_trunc('second', event_time) BETWEEN TIMESTAMPTZ '{FROM}+00' AND TIMESTAMPTZ '{TO}+00'
GROUP BY 1 ORDER BY 1"""
