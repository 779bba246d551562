"""Dashboard panels read from the bag_latest table a streaming job keeps give the same answers as
panels computed from the scans."""

from __future__ import annotations

import tempfile

import pytest

from bagtrail.plans import bags, fleet, flights, operations, passengers
from bagtrail.sources import tables
from bagtrail.streaming import jobs
from bagtrail.streaming.source import scan_stream
from tests.conftest import rows_of_spark


@pytest.fixture(scope="module")
def latest_table(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="serving-")
    stream = scan_stream(spark, tables.table_path(tables_dir, tables.SCANS))
    jobs.start_bag_latest(stream, f"{work}/bag_latest", f"{work}/checkpoint").awaitTermination()
    return f"{work}/bag_latest"


PANELS = [flights.flight_ids, flights.flight_bag_count, flights.flight_stage_mix,
          flights.flight_stage_totals, flights.flight_latest_bags, fleet.flight_coverage,
          fleet.fleet_pre_departure, fleet.fleet_arrived, passengers.passenger_ids,
          passengers.passenger_flights, passengers.passenger_on_plane_pct,
          passengers.passenger_bags, bags.ops_latest_bags, bags.bag_ids]


@pytest.mark.parametrize("panel", PANELS, ids=[p.__name__ for p in PANELS])
def test_panel_from_served_table_matches_scans(spark, tables_dir, latest_table, panel):
    def rows(df):
        return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))

    assert rows(panel(spark, tables_dir, latest_table=latest_table)) == rows(panel(spark, tables_dir))


@pytest.fixture(scope="module")
def kpi_table(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="serving-kpis-")
    stream = scan_stream(spark, tables.table_path(tables_dir, tables.SCANS))
    jobs.start_flight_kpis(stream, f"{work}/flight_kpis", f"{work}/alerts",
                           f"{work}/checkpoint").awaitTermination()
    return f"{work}/flight_kpis"


KPI_VIEWS = [operations.serve_flight_kpis, operations.serve_alerts, operations.ops_most_missing,
             operations.alert_log, operations.monitor_critical, operations.monitor_warn,
             operations.monitor_freshness]


@pytest.mark.parametrize("view", KPI_VIEWS, ids=[v.__name__ for v in KPI_VIEWS])
def test_kpi_view_from_served_table_matches_scans(spark, tables_dir, kpi_table, view):
    def rows(df):
        return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))

    assert rows(view(spark, tables_dir, kpi_table=kpi_table)) == rows(view(spark, tables_dir))


@pytest.fixture(scope="module")
def status_table(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="serving-status-")
    stream = scan_stream(spark, tables.table_path(tables_dir, tables.SCANS))
    jobs.start_itinerary_status(stream, f"{work}/status", f"{work}/checkpoint").awaitTermination()
    return f"{work}/status"


def test_itineraries_at_risk_from_served_table_match_scans(spark, tables_dir, status_table):
    def rows(df):
        return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))

    got = operations.itineraries_at_risk(spark, tables_dir, status_table=status_table)
    assert rows(got) == rows(operations.itineraries_at_risk(spark, tables_dir))
    served = operations.serve_itinerary_status(spark, tables_dir, status_table=status_table)
    assert rows(served.drop("updated_at")) == rows(
        operations.serve_itinerary_status(spark, tables_dir).drop("updated_at"))


def test_itinerary_lookups_from_served_tables_match_scans(spark, tables_dir, latest_table,
                                                          status_table):
    def rows(df):
        return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))

    assert rows(bags.bag_itinerary(spark, tables_dir, status_table=status_table)) == rows(
        bags.bag_itinerary(spark, tables_dir))
    served = passengers.passenger_itineraries(spark, tables_dir, latest_table=latest_table,
                                              status_table=status_table)
    assert rows(served) == rows(passengers.passenger_itineraries(spark, tables_dir))
