"""Feed and schedule preparation queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bagtrail.plans import feeds
from tests.conftest import assert_same_rows, duck

CASES = [
    ("schedule_snapshot", feeds.schedule_snapshot, feeds.SCHEDULE_SNAPSHOT_SQL),
    ("assignment_snapshot", feeds.assignment_snapshot, feeds.ASSIGNMENT_SNAPSHOT_SQL),
    ("topic_snapshot", feeds.topic_snapshot, feeds.TOPIC_SNAPSHOT_SQL),
    ("scan_topic_ingest", feeds.scan_topic_ingest, feeds.SCAN_TOPIC_INGEST_SQL),
    ("flatten_schedule", feeds.flatten_schedule, feeds.FLATTEN_SCHEDULE_SQL),
    ("route_lookup", feeds.route_lookup, feeds.ROUTE_LOOKUP_SQL),
    ("seat_lookup", feeds.seat_lookup, feeds.SEAT_LOOKUP_SQL),
    ("roll_schedule", feeds.roll_schedule, feeds.ROLL_SCHEDULE_SQL),
    ("schedule_records", feeds.schedule_records, feeds.SCHEDULE_RECORDS_SQL),
    ("active_flights", feeds.active_flights, feeds.ACTIVE_FLIGHTS_SQL),
    ("due_slice", feeds.due_slice, feeds.DUE_SLICE_SQL),
    ("feed_replay_job", feeds.feed_replay_job, feeds.FEED_REPLAY_JOB_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_query_matches_reference_sql(spark, tables_dir, name, query, sql):
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)
