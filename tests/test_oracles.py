"""Each query against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from bagtrail.plans import bags, fleet, flights, operations, passengers
from tests.conftest import assert_same_rows, duck

# (name, query, reference SQL, columns left out of the comparison because they are not fixed)
CASES = [
    ("flight_coverage", fleet.flight_coverage, fleet.FLIGHT_COVERAGE_SQL, ()),
    ("fleet_active_flights", fleet.fleet_active_flights, fleet.FLEET_ACTIVE_FLIGHTS_SQL, ()),
    ("fleet_low_load_count", fleet.fleet_low_load_count, fleet.FLEET_LOW_LOAD_COUNT_SQL, ()),
    ("fleet_low_carousel_count", fleet.fleet_low_carousel_count,
     fleet.FLEET_LOW_CAROUSEL_COUNT_SQL, ()),
    ("fleet_pre_departure", fleet.fleet_pre_departure, fleet.FLEET_PRE_DEPARTURE_SQL, ()),
    ("fleet_in_flight", fleet.fleet_in_flight, fleet.FLEET_IN_FLIGHT_SQL, ()),
    ("fleet_arrived", fleet.fleet_arrived, fleet.FLEET_ARRIVED_SQL, ()),
    ("bag_ids", bags.bag_ids, bags.BAG_IDS_SQL, ()),
    ("bag_state", bags.bag_state, bags.BAG_STATE_SQL, ()),
    ("bag_itinerary", bags.bag_itinerary, bags.BAG_ITINERARY_SQL, ()),
    ("bag_history", bags.bag_history, bags.BAG_HISTORY_SQL, ()),
    ("ops_latest_bags", bags.ops_latest_bags, bags.OPS_LATEST_BAGS_SQL, ()),
    ("flight_ids", flights.flight_ids, flights.FLIGHT_IDS_SQL, ()),
    ("flight_bag_count", flights.flight_bag_count, flights.FLIGHT_BAG_COUNT_SQL, ()),
    ("flight_on_plane_pct", flights.flight_on_plane_pct, flights.FLIGHT_ON_PLANE_PCT_SQL, ()),
    ("flight_carousel_pct", flights.flight_carousel_pct, flights.FLIGHT_CAROUSEL_PCT_SQL, ()),
    ("flight_stage_mix", flights.flight_stage_mix, flights.FLIGHT_STAGE_MIX_SQL, ()),
    ("flight_stage_totals", flights.flight_stage_totals, flights.FLIGHT_STAGE_TOTALS_SQL, ()),
    ("flight_latest_bags", flights.flight_latest_bags, flights.FLIGHT_LATEST_BAGS_SQL, ()),
    ("flight_events_per_minute", flights.flight_events_per_minute,
     flights.FLIGHT_EVENTS_PER_MINUTE_SQL, ()),
    ("passenger_ids", passengers.passenger_ids, passengers.PASSENGER_IDS_SQL, ()),
    ("passenger_flights", passengers.passenger_flights, passengers.PASSENGER_FLIGHTS_SQL, ()),
    ("passenger_bag_count", passengers.passenger_bag_count, passengers.PASSENGER_BAG_COUNT_SQL, ()),
    ("passenger_on_plane_pct", passengers.passenger_on_plane_pct,
     passengers.PASSENGER_ON_PLANE_PCT_SQL, ()),
    ("passenger_carousel_pct", passengers.passenger_carousel_pct,
     passengers.PASSENGER_CAROUSEL_PCT_SQL, ()),
    ("passenger_stage_mix", passengers.passenger_stage_mix, passengers.PASSENGER_STAGE_MIX_SQL, ()),
    ("passenger_stage_totals", passengers.passenger_stage_totals,
     passengers.PASSENGER_STAGE_TOTALS_SQL, ()),
    ("passenger_bags", passengers.passenger_bags, passengers.PASSENGER_BAGS_SQL, ()),
    ("passenger_itineraries", passengers.passenger_itineraries,
     passengers.PASSENGER_ITINERARIES_SQL, ()),
    ("passenger_events_per_minute", passengers.passenger_events_per_minute,
     passengers.PASSENGER_EVENTS_PER_MINUTE_SQL, ()),
    ("serve_flight_kpis", operations.serve_flight_kpis, operations.SERVE_FLIGHT_KPIS_SQL, ()),
    ("serve_alerts", operations.serve_alerts, operations.SERVE_ALERTS_SQL, ()),
    ("ops_most_missing", operations.ops_most_missing, operations.OPS_MOST_MISSING_SQL, ()),
    ("alert_log", operations.alert_log, operations.ALERT_LOG_SQL, ()),
    ("serve_itinerary_status", operations.serve_itinerary_status,
     operations.SERVE_ITINERARY_STATUS_SQL, ("updated_at",)),
    ("itineraries_at_risk", operations.itineraries_at_risk, operations.ITINERARIES_AT_RISK_SQL, ()),
    ("monitor_critical", operations.monitor_critical, operations.MONITOR_CRITICAL_SQL, ()),
    ("monitor_warn", operations.monitor_warn, operations.MONITOR_WARN_SQL, ()),
    ("monitor_freshness", operations.monitor_freshness, operations.MONITOR_FRESHNESS_SQL, ()),
]


@pytest.mark.parametrize("name,query,sql,loose", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_dir, name, query, sql, loose):
    df = query(spark, tables_dir)
    kept = [c for c in df.columns if c not in loose]
    sql = f"SELECT {', '.join(kept)} FROM ({sql})" if loose else sql
    assert_same_rows(df.select(*kept), duck(tables_dir), sql)
