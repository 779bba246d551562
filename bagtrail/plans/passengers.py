"""Passenger dashboard: the bags of one customer, optionally on one flight.

Each query takes ``(spark, tables_dir)`` and reads ``bag_scans``. The scope is a customer id and a
flight id, where the flight value ``'__all'`` switches the flight filter off. As for flights, the
scope first selects candidate bags at the Parquet scan, so only their scans are shuffled. Given
``latest_table`` (the ``bag_latest`` table a streaming job keeps), panels read it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import present, stage_bucket
from bagtrail.operators import dashboard, itinerary
from bagtrail.operators.latest import only_keys
from bagtrail.plans.serving import dashboard_bags, flagged_itineraries
from bagtrail.plans.sql import (FLAGGED_STATUS, LATEST_BAGS, LATEST_ITINERARIES,
                                STAGE_MIX_TEMPLATE, STAGE_TOTALS_TEMPLATE)
from bagtrail.sources import tables

CUSTOMER = "CUST00000000000"
FLIGHT = vocab.ALL_FLIGHTS
FROM = "2026-03-05 15:00:00"
TO = "2026-03-16 00:00:00"


def _scoped_bags(spark: SparkSession, tables_dir: str, customer: str, flight: str,
                 latest_table: str | None = None) -> DataFrame:
    scope = dashboard.scope_filter(customer=customer, flight=flight)
    return dashboard_bags(spark, tables_dir, scope, latest_table=latest_table)


def passenger_ids(spark: SparkSession, tables_dir: str, limit: int = 500,
                  latest_table: str | None = None) -> DataFrame:
    """The passenger picker: the first ``limit`` customer ids that currently have a bag."""
    bags = dashboard_bags(spark, tables_dir, columns=["bag_id", "customer_id"],
                          latest_table=latest_table)
    return (bags.where(present("customer_id")).select("customer_id").distinct()
            .orderBy("customer_id").limit(limit))


def passenger_flights(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                      latest_table: str | None = None) -> DataFrame:
    """The flights the customer's bags are currently on, ascending."""
    bags = _scoped_bags(spark, tables_dir, customer, vocab.ALL_FLIGHTS, latest_table)
    return (bags.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
            .orderBy("flight_id"))


def passenger_bag_count(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                        flight: str = FLIGHT, latest_table: str | None = None) -> DataFrame:
    """Number of the customer's bags in scope."""
    return dashboard.bag_count(_scoped_bags(spark, tables_dir, customer, flight, latest_table))


def passenger_on_plane_pct(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                           flight: str = FLIGHT, latest_table: str | None = None) -> DataFrame:
    """Percentage of the customer's bags last scanned loading onto the aircraft."""
    return dashboard.stage_share(_scoped_bags(spark, tables_dir, customer, flight, latest_table),
                                 vocab.LOAD_EVENT)


def passenger_carousel_pct(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                           flight: str = FLIGHT, latest_table: str | None = None) -> DataFrame:
    """Percentage of the customer's bags last scanned arriving on the carousel."""
    return dashboard.stage_share(_scoped_bags(spark, tables_dir, customer, flight, latest_table),
                                 vocab.CAROUSEL_EVENT)


def passenger_stage_mix(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                        flight: str = FLIGHT, latest_table: str | None = None) -> DataFrame:
    """The customer's bags in five stage buckets, as one row."""
    return dashboard.stage_mix(_scoped_bags(spark, tables_dir, customer, flight, latest_table))


def passenger_stage_totals(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                           flight: str = FLIGHT, latest_table: str | None = None) -> DataFrame:
    """The customer's bags per non-empty stage bucket, largest first."""
    return dashboard.stage_totals(_scoped_bags(spark, tables_dir, customer, flight, latest_table))


def passenger_bags(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                   flight: str = FLIGHT, limit: int = 300,
                   latest_table: str | None = None) -> DataFrame:
    """The ``limit`` most recently scanned bags of the customer, with their stage bucket."""
    bags = _scoped_bags(spark, tables_dir, customer, flight, latest_table)
    return dashboard.newest_bags(bags, limit, ["bag_id", "flight_id",
                                               stage_bucket("event_type").alias("stage"),
                                               "airport", "event_type", "event_time"])


def passenger_itineraries(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                          flight: str = FLIGHT, limit: int = 50, latest_table: str | None = None,
                          status_table: str | None = None) -> DataFrame:
    """Served status of the flagged itineraries of the customer's bags, newest first; from the
    served bag_latest and notifications tables when given."""
    scope = dashboard.scope_filter(customer=customer, flight=flight)
    bags = dashboard_bags(spark, tables_dir, scope,
                          ["bag_id", "customer_id", "flight_id", "itinerary_id"], latest_table)
    wanted = bags.select("itinerary_id").distinct()
    if status_table:
        status = flagged_itineraries(spark, tables_dir, status_table)
        return itinerary.newest_status(status.join(wanted, "itinerary_id", "left_semi"), limit)
    scoped = only_keys(tables.scans(spark, tables_dir), wanted)
    return itinerary.newest_status(itinerary.flagged_status(scoped), limit)


def passenger_events_per_minute(spark: SparkSession, tables_dir: str, customer: str = CUSTOMER,
                                flight: str = FLIGHT, start: str = FROM,
                                end: str = TO) -> DataFrame:
    """Scan counts per minute of scan time for the customer's scans over ``[start, end]``."""
    return dashboard.events_per_minute(tables.scans(spark, tables_dir),
                                       dashboard.scope_filter(customer=customer, flight=flight),
                                       start, end)


_SCOPE = f"customer_id = '{CUSTOMER}'"

PASSENGER_IDS_SQL = f"""WITH {LATEST_BAGS}
SELECT DISTINCT customer_id FROM latest WHERE customer_id IS NOT NULL AND customer_id <> ''
ORDER BY customer_id LIMIT 500"""

PASSENGER_FLIGHTS_SQL = f"""WITH {LATEST_BAGS}
SELECT DISTINCT flight_id FROM latest WHERE {_SCOPE} AND flight_id IS NOT NULL ORDER BY flight_id"""

PASSENGER_BAG_COUNT_SQL = f"""WITH {LATEST_BAGS}
SELECT count(*) AS value FROM latest WHERE {_SCOPE}"""

PASSENGER_ON_PLANE_PCT_SQL = f"""WITH {LATEST_BAGS}
SELECT round_even(100.0 * count(*) FILTER (WHERE event_type = 'LoadedOnAircraft')
                  / nullif(count(*), 0), 1) AS value
FROM latest WHERE {_SCOPE}"""

PASSENGER_CAROUSEL_PCT_SQL = f"""WITH {LATEST_BAGS}
SELECT round_even(100.0 * count(*) FILTER (WHERE event_type = 'CarouselArrived')
                  / nullif(count(*), 0), 1) AS value
FROM latest WHERE {_SCOPE}"""

PASSENGER_STAGE_MIX_SQL = f"WITH {LATEST_BAGS}\n" + STAGE_MIX_TEMPLATE.format(scope=_SCOPE)

PASSENGER_STAGE_TOTALS_SQL = f"WITH {LATEST_BAGS}\n" + STAGE_TOTALS_TEMPLATE.format(scope=_SCOPE)

PASSENGER_BAGS_SQL = f"""WITH {LATEST_BAGS}
SELECT bag_id, flight_id,
       CASE WHEN event_type = 'CheckedIn' THEN 'checked_in'
            WHEN event_type IN ('Inducted', 'ScreenedCleared', 'MakeupArrived') THEN 'in_transit'
            WHEN event_type = 'LoadedOnAircraft' THEN 'on_plane'
            WHEN event_type IN ('Offloaded', 'CarouselArrived') THEN 'arrived'
            ELSE 'other' END AS stage,
       airport, event_type, timezone('UTC', date_trunc('second', event_time)) AS event_time
FROM latest WHERE {_SCOPE} ORDER BY event_time DESC, bag_id LIMIT 300"""

PASSENGER_ITINERARIES_SQL = f"""WITH {LATEST_BAGS}, {LATEST_ITINERARIES}, {FLAGGED_STATUS}
SELECT itinerary_id, journey_state, latest_event, latest_event_time, connection_airport, risk_reason
FROM status WHERE itinerary_id IN (SELECT itinerary_id FROM latest WHERE {_SCOPE})
ORDER BY latest_event_time DESC, itinerary_id LIMIT 50"""

PASSENGER_EVENTS_PER_MINUTE_SQL = f"""SELECT timezone('UTC', date_trunc('minute', event_time)) AS ts,
       count(*) AS events
FROM bag_scans
WHERE bag_id IS NOT NULL AND bag_id <> '' AND {_SCOPE}
  AND date_trunc('second', event_time) BETWEEN TIMESTAMPTZ '{FROM}+00' AND TIMESTAMPTZ '{TO}+00'
GROUP BY 1 ORDER BY 1"""
