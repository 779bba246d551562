"""Edge cases on rows the tests build: ordering, ties, copies, window and severity boundaries,
recovery, unknown and broken input, empty scopes, rounding and cutoff boundaries.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bagtrail.functions.columns import attribute, route_part
from bagtrail.operators import cutoffs, dashboard, itinerary, kpis, schedule
from bagtrail.operators.dedupe import dedupe_events
from bagtrail.operators.latest import latest_bags
from bagtrail.schemas import SCAN, TOPIC_RECORD
from bagtrail.sources.topics import decode_scan_messages

T0 = dt.datetime(2026, 3, 12, 10, 0, 0)
FLIGHT = "QV1|2026-03-12|HBV->KRT"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def scans(spark, *rows):
    """Scan rows from dicts; unspecified fields take plain defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {"event_id": f"e{i:03d}", "bag_id": "B1", "itinerary_id": "I1", "customer_id": "C1",
                "flight_id": FLIGHT, "leg_index": 0, "airport": "HBV", "event_type": "CheckedIn",
                "event_time": at(0), "ingest_time": at(5), "scan_point_id": "HBV_CHECKIN_1",
                "reader_type": "RFID", "confidence": 0.99, "attributes": {"dest": "KRT"},
                "payload": None}
        base.update(r)
        out.append(tuple(base[f.name] for f in SCAN.fields))
    return spark.createDataFrame(out, SCAN)


def test_late_scan_loses_the_ranking_but_is_counted(spark):
    df = scans(spark, {"event_time": at(1800), "ingest_time": at(1810), "event_type": "MakeupArrived"},
               {"event_time": at(300), "ingest_time": at(2400), "event_type": "Inducted"})
    assert latest_bags(df).first()["event_type"] == "MakeupArrived"
    assert kpis.flight_kpis(df).agg(F.sum("events")).first()[0] == 2


def test_ties_go_to_later_arrival_then_greater_event_id(spark):
    df = scans(spark, {"event_id": "a", "ingest_time": at(5), "event_type": "CheckedIn"},
               {"event_id": "b", "ingest_time": at(9), "event_type": "Inducted"})
    assert latest_bags(df).first()["event_type"] == "Inducted"
    df = scans(spark, {"event_id": "a", "event_type": "CheckedIn"},
               {"event_id": "b", "event_type": "Inducted"})
    assert latest_bags(df).first()["event_type"] == "Inducted"


def test_duplicate_delivery(spark):
    row = {"event_id": "dup", "event_type": "LoadedOnAircraft"}
    df = scans(spark, row, row)
    assert latest_bags(df).count() == 1
    assert kpis.flight_kpis(df).first()["events"] == 2
    assert dedupe_events(df).count() == 1


def test_window_edge(spark):
    df = scans(spark, {"ingest_time": T0 + dt.timedelta(seconds=9, milliseconds=999)},
               {"ingest_time": T0 + dt.timedelta(seconds=10)})
    assert kpis.flight_kpis(df).count() == 2


@pytest.mark.parametrize("event_type,lag,severity", [
    ("CheckedIn", 120, "WARN"), ("CheckedIn", 121, "CRITICAL"), ("LoadedOnAircraft", 500, "OK")])
def test_severity_edges(spark, event_type, lag, severity):
    df = scans(spark, {"event_type": event_type, "ingest_time": at(5), "event_time": at(10 - lag)})
    assert kpis.flight_kpis(df).first()["severity"] == severity


def test_early_scan_keeps_negative_freshness_until_served(spark):
    df = scans(spark, {"ingest_time": at(5), "event_time": at(30)})
    k = kpis.flight_kpis(df)
    assert k.first()["freshness_sec"] == -20
    assert kpis.serve_kpis(k).first()["freshness_sec"] == 0


def test_recovery_removes_the_notification(spark):
    at_risk = {"event_type": "TransferIn", "event_time": at(0), "event_id": "x"}
    loaded = {"event_type": "LoadedOnAircraft", "event_time": at(600), "ingest_time": at(610),
              "event_id": "y"}
    assert itinerary.notifications(scans(spark, at_risk)).count() == 1
    assert itinerary.notifications(scans(spark, at_risk, loaded)).count() == 0


@pytest.mark.parametrize("event_type", [None, "Foo", "loadedonaircraft", "LoadedOnAircraft "])
def test_unknown_types(spark, event_type):
    df = scans(spark, {"event_type": event_type})
    assert itinerary.notifications(df).first()["journey_state"] == "EXCEPTION"
    assert dashboard.stage_totals(latest_bags(df)).first()["stage"] == "other"
    assert kpis.flight_kpis(df).first()["missing"] == 1


def test_broken_messages_are_set_aside(spark):
    good = ('{"event_id":"g","bag_id":"B1","event_time":"2026-03-12T10:00:00Z",'
            '"ingest_time":"2026-03-12T10:00:05.000+00:00","leg_index":"1","confidence":0.95}')
    values = [good, '{"event_id":"t","bag_id":"B1"', '{"bag_id":"","event_time":"2026-03-12T10:00:00Z"}',
              '{"bag_id":"B2","event_time":"1970-01-01T00:00:00Z"}',
              '{"bag_id":"B3","event_time":"TBA"}', '[1,2]']
    rows = [("bag.scan.events", 0, i, "k", v, T0) for i, v in enumerate(values)]
    decoded = decode_scan_messages(spark.createDataFrame(rows, TOPIC_RECORD))
    reasons = {r["offset"]: r["reject_reason"] for r in decoded.collect()}
    assert reasons == {0: None, 1: "not_json_object", 2: "no_bag", 3: "bad_time", 4: "bad_time",
                       5: "not_json_object"}
    accepted = decoded.where("reject_reason IS NULL").first()
    assert accepted["leg_index"] is None and accepted["confidence"] == 0.95
    assert accepted["event_time"] == T0


def test_bad_flight_id_and_absent_attribute(spark):
    df = spark.createDataFrame([("QV1", {"dest": "KRT"}), (FLIGHT, None)],
                               "flight_id string, attributes map<string,string>")
    got = df.select(route_part("flight_id", 1).alias("o"), route_part("flight_id", 2).alias("d"),
                    attribute("belt").alias("belt")).collect()
    assert [tuple(r) for r in got] == [("", "", ""), ("HBV", "KRT", "")]


def test_empty_scope(spark):
    bags = latest_bags(scans(spark, {}), dashboard.scope_filter(flight="nope"))
    assert dashboard.bag_count(bags).first()["value"] == 0
    assert dashboard.stage_share(bags, "LoadedOnAircraft").first()["value"] is None
    assert tuple(dashboard.stage_mix(bags).first()) == (0, 0, 0, 0, 0)
    assert dashboard.stage_totals(bags).count() == 0


def test_share_rounds_half_to_even(spark):
    rows = [{"bag_id": f"B{i:02d}", "event_id": f"e{i}",
             "event_type": "LoadedOnAircraft" if i == 0 else "CheckedIn"} for i in range(16)]
    assert dashboard.stage_share(latest_bags(scans(spark, *rows)), "LoadedOnAircraft").first()[0] == 6.2


def test_coverage_edge(spark):
    rows = [{"bag_id": f"B{i}", "event_id": f"e{i}",
             "event_type": "LoadedOnAircraft" if i < 9 else "MakeupArrived"} for i in range(10)]
    cov = dashboard.flight_coverage(latest_bags(scans(spark, *rows)), "2026-03-13 00:00:00")
    assert dashboard.count_flights(cov, dashboard.low_load()).first()[0] == 0
    assert dashboard.pre_departure(cov).count() == 1 and dashboard.in_flight(cov).count() == 1


def _schedule(spark, cutoff, expected=2):
    return spark.createDataFrame(
        [(FLIGHT, "HBV", "KRT", cutoff + dt.timedelta(minutes=45), None, cutoff, expected)],
        "flight_id string, airport_origin string, airport_dest string, dep_ts timestamp, "
        "arr_ts timestamp, cutoff_ts timestamp, expected_bags int")


def test_missed_cutoff_edge(spark):
    df = scans(spark, {"event_type": "LoadedOnAircraft"})
    sched = _schedule(spark, at(3600))
    assert cutoffs.missed_cutoff_alerts(sched, df, at(3600)).count() == 0
    assert cutoffs.missed_cutoff_alerts(sched, df, at(3601)).first()["missing"] == 1


def test_active_flights_fall_back_to_the_next_departures(spark):
    now = dt.datetime(2026, 3, 12, 12, 0)
    later = [(f"F{i}", "HBV", "KRT", now + dt.timedelta(hours=5, minutes=i), None, None, 1)
             for i in range(3)]
    sched = spark.createDataFrame(later, "flight_id string, airport_origin string, "
                                         "airport_dest string, dep_ts timestamp, arr_ts timestamp, "
                                         "cutoff_ts timestamp, expected_bags int")
    assert [r[0] for r in schedule.active_flights(sched, now).collect()] == ["F0", "F1", "F2"]
    early = sched.unionByName(spark.createDataFrame(
        [("W", "HBV", "KRT", now + dt.timedelta(minutes=30), None, None, 1)], sched.schema))
    assert [r[0] for r in schedule.active_flights(early, now).collect()] == ["W"]


def test_load_progress_counts_from_any_start(spark):
    """Made-up scans: a bag loaded before the first step counts at once, one loaded later at its step."""
    t = dt.datetime(2026, 3, 9, 11, 0, 30)
    row = dict.fromkeys(f.name for f in SCAN.fields) | {"flight_id": "F", "event_type": "LoadedOnAircraft"}
    times = {"B1": t - dt.timedelta(minutes=3), "B2": t + dt.timedelta(seconds=70)}
    scans = spark.createDataFrame([row | {"event_id": b, "bag_id": b, "event_time": x, "ingest_time": x}
                                   for b, x in times.items()], SCAN)
    log = spark.createDataFrame([("F", 2, 1, t)], "flight_id string, expected_bags int, msg_offset long, published_at timestamp")
    got = cutoffs.load_progress(log, scans, "F", t, t + dt.timedelta(minutes=3)).collect()
    assert [r.loaded for r in got] == [1, 1, 2, 2]
