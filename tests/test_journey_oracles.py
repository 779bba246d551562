"""Journey, schedule-joined and feed-quality queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bagtrail.plans import journeys
from tests.conftest import assert_same_rows, duck

CASES = [
    ("bag_stage", journeys.bag_stage, journeys.BAG_STAGE_SQL),
    ("stage_changes", journeys.stage_changes, journeys.STAGE_CHANGES_SQL),
    ("flight_funnel", journeys.flight_funnel, journeys.FLIGHT_FUNNEL_SQL),
    ("missing_bags", journeys.missing_bags, journeys.MISSING_BAGS_SQL),
    ("itinerary_bags", journeys.itinerary_bags, journeys.ITINERARY_BAGS_SQL),
    ("flight_snapshot", journeys.flight_snapshot, journeys.FLIGHT_SNAPSHOT_SQL),
    ("low_load_alerts", journeys.low_load_alerts, journeys.LOW_LOAD_ALERTS_SQL),
    ("missed_cutoff_alerts", journeys.missed_cutoff_alerts, journeys.MISSED_CUTOFF_ALERTS_SQL),
    ("upcoming_flights", journeys.upcoming_flights, journeys.UPCOMING_FLIGHTS_SQL),
    ("load_progress", journeys.load_progress, journeys.LOAD_PROGRESS_SQL),
    ("bag_connections", journeys.bag_connections, journeys.BAG_CONNECTIONS_SQL),
    ("connection_risk", journeys.connection_risk, journeys.CONNECTION_RISK_SQL),
    ("invalid_scan_counts", journeys.invalid_scan_counts, journeys.INVALID_SCAN_COUNTS_SQL),
    ("hub_transfer_times", journeys.hub_transfer_times, journeys.HUB_TRANSFER_TIMES_SQL),
    ("stage_dwell_times", journeys.stage_dwell_times, journeys.STAGE_DWELL_TIMES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_journey_query_matches_reference_sql(spark, tables_dir, name, query, sql):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)
