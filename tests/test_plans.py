"""Plan checks: batch queries stay in the JVM (no Python UDF), never form a cartesian product,
and key filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from bagtrail.operators import cutoffs, dedupe, itinerary
from bagtrail.plans import bags, feeds, fleet, flights, journeys, operations, passengers
from bagtrail.sources import changelog, tables


def low_loads(spark, tables_dir):
    schedules = changelog.current_schedules(tables.schedules(spark, tables_dir))
    return cutoffs.low_load_alerts(schedules, tables.scans(spark, tables_dir), journeys.AS_OF)


def state_changes(spark, tables_dir):
    return itinerary.journey_state_changes(tables.scans(spark, tables_dir))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    fleet.fleet_pre_departure, fleet.flight_coverage, bags.bag_ids, bags.bag_state,
    bags.bag_history, bags.bag_itinerary, flights.flight_stage_mix, flights.flight_events_per_minute,
    passengers.passenger_bags, passengers.passenger_itineraries, operations.ops_most_missing,
    operations.alert_log, operations.monitor_critical, operations.itineraries_at_risk,
    journeys.bag_stage, journeys.stage_changes, journeys.flight_funnel, journeys.missing_bags,
    journeys.flight_snapshot, low_loads, journeys.upcoming_flights,
    journeys.load_progress, journeys.bag_connections, journeys.connection_risk,
    journeys.invalid_scan_counts, state_changes, journeys.itinerary_rollup,
    journeys.hub_transfer_times, feeds.schedule_snapshot, feeds.topic_snapshot,
    feeds.scan_topic_ingest, feeds.roll_schedule, feeds.schedule_records, feeds.active_flights,
]


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_batch_plan_has_no_python_udf_or_cartesian_product(spark, query):
    from tests.conftest import data_dir

    plan = plan_of(query(spark, f"{data_dir()}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{query.__name__} plans {node}"


def _scan_filters(df) -> str:
    # Plan text shortens long filter lists unless the metadata limit is raised.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return "\n".join(line for line in plan_of(df).splitlines() if "PushedFilters" in line)


def test_bag_lookup_filters_at_the_scan(spark):
    from tests.conftest import data_dir

    assert "EqualTo(bag_id,BAG00000000000)" in _scan_filters(bags.bag_state(spark, f"{data_dir()}/sf0.01"))
    assert "EqualTo(bag_id,BAG00000000000)" in _scan_filters(bags.bag_history(spark, f"{data_dir()}/sf0.01"))


def test_flight_scope_filters_at_the_scan(spark):
    from tests.conftest import data_dir

    filters = _scan_filters(flights.flight_stage_mix(spark, f"{data_dir()}/sf0.01"))
    assert "EqualTo(flight_id,QV1|2026-03-12|HBV->KRT)" in filters


def test_monitor_reads_only_recent_arrivals(spark):
    from tests.conftest import data_dir

    filters = _scan_filters(operations.monitor_freshness(spark, f"{data_dir()}/sf0.01"))
    assert "GreaterThanOrEqual(ingest_time" in filters and "LessThan(ingest_time" in filters


def test_projection_is_pruned(spark):
    from tests.conftest import data_dir

    plan = plan_of(operations.ops_most_missing(spark, f"{data_dir()}/sf0.01"))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "attributes" not in read and "payload" not in read and "confidence" not in read


def test_a_short_list_of_keys_leaves_the_scans_where_they_are(spark):
    from tests.conftest import data_dir

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were estimated to be large
    try:
        for query in (passengers.passenger_itineraries, passengers.passenger_bags, bags.bag_itinerary):
            assert "SortMergeJoin" not in plan_of(query(spark, f"{data_dir()}/sf0.01")), query.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_deduplication_moves_the_scans_once(spark):
    from tests.conftest import data_dir

    scans = tables.scans(spark, f"{data_dir()}/sf0.01")
    wide = [line for line in plan_of(dedupe.dedupe_events(scans)).splitlines() if "Exchange hashpartitioning(event_id" in line]
    assert len(wide) == 1
