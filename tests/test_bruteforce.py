"""Queries without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from bagtrail.functions import vocab
from bagtrail.plans import journeys
from tests.conftest import rows_of_spark

SPAN = dt.timedelta(hours=48)


def _scans(tables_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{tables_dir}/bag_scans.parquet")
    for c in ("event_time", "ingest_time"):
        df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def test_dedupe_keeps_first_copy_and_copies_beyond_the_span(spark, tables_dir):
    df = _scans(tables_dir)
    want = set()
    for event_id, group in df.groupby("event_id"):
        last = None
        for t in sorted(set(group["ingest_time"])):
            if last is None or t - last > SPAN:
                want.add((event_id, t.to_pydatetime()))
                last = t
    out = journeys.dedupe_events(spark, tables_dir)
    got = rows_of_spark(out.select("event_id", "ingest_time"))
    assert len(got) == len(set(got)), "a kept copy appears twice"
    assert set(got) == want


def test_dedupe_is_idempotent(spark, tables_dir):
    from bagtrail.operators.dedupe import dedupe_events

    once = journeys.dedupe_events(spark, tables_dir)
    twice = dedupe_events(once)
    key = ["event_id", "ingest_time"]
    assert sorted(rows_of_spark(once.select(*key))) == sorted(rows_of_spark(twice.select(*key)))


def _state(event_type):
    for name, state in vocab.JOURNEY_BY_EVENT:
        if event_type == name:
            return state
    return vocab.JOURNEY_EXCEPTION


# Fields that order copies tying on scan time, arrival time and event id (null lowest).
TIES = ["event_type", "flight_id", "airport", "leg_index", "itinerary_id", "customer_id"]


def _k(v):
    if v is None or v != v:
        return (False, "")
    return (True, v)


def test_journey_state_changes_replay_arrivals(spark, tables_dir):
    df = _scans(tables_dir)
    df = df[df["itinerary_id"].notna() & df["event_time"].notna()]
    want = set()
    for itinerary, group in df.groupby("itinerary_id"):
        rows = sorted(group.to_dict("records"),
                      key=lambda r: (r["ingest_time"], r["event_id"], r["event_time"],
                                     *[_k(r[c]) for c in TIES]))
        best, state, version = None, None, 0
        for r in rows:
            order = (r["event_time"], r["ingest_time"], r["event_id"], *[_k(r[c]) for c in TIES])
            if best is None or order > best[0]:
                best = (order, r["event_type"])
            new = _state(best[1])
            if new != state:
                version += 1
                state = new
                want.add((itinerary, version, new, best[1], r["ingest_time"].to_pydatetime()))
    got = set(rows_of_spark(journeys.journey_state_changes(spark, tables_dir)))
    assert got == want


def test_hub_transfer_quantiles_are_nearest_rank_values(spark, tables_dir):
    import math

    df = _scans(tables_dir)
    df = df[df["bag_id"].notna() & (df["bag_id"] != "") & df["event_time"].notna()
            & (df["event_time"] > pd.Timestamp("1970-01-01"))]
    off = df[(df["leg_index"] == 0) & (df["event_type"] == "Offloaded")].groupby("bag_id")["event_time"].min()
    mk = df[(df["leg_index"] == 1) & (df["event_type"] == "MakeupArrived")].groupby("bag_id")["event_time"].min()
    both = pd.concat([off.rename("off"), mk.rename("mk")], axis=1).dropna()
    both = both[both["mk"] >= both["off"]]
    both["minutes"] = (both["mk"] - both["off"]).dt.total_seconds() / 60
    both["day"] = both["off"].dt.date
    got = {r["transfer_date"]: r for r in journeys.hub_transfer_times(spark, tables_dir).collect()}
    assert set(got) == set(both["day"])
    for day, group in both.groupby("day"):
        values = sorted(group["minutes"])
        row = got[day]
        assert row["bags"] == len(values)
        assert math.isclose(row["max_minutes"], values[-1], rel_tol=1e-9)
        for q, name in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            assert math.isclose(row[name], values[max(math.ceil(q * len(values)) - 1, 0)],
                                rel_tol=1e-9)


def test_stage_dwell_quantiles_are_nearest_rank_values(spark, tables_dir):
    import math

    changes = journeys.stage_changes(spark, tables_dir).toPandas()
    changes = changes.sort_values(["bag_id", "leg_index", "changed_at", "event_id"])
    changes["since"] = changes.groupby(["bag_id", "leg_index"])["changed_at"].shift()
    steps = changes[changes["from_stage"].notna()].copy()
    steps["minutes"] = (steps["changed_at"] - steps["since"]).dt.total_seconds() / 60
    got = {(r["from_stage"], r["to_stage"]): r
           for r in journeys.stage_dwell_times(spark, tables_dir).collect()}
    want = steps.groupby(["from_stage", "to_stage"])["minutes"]
    assert set(got) == set(want.groups)
    for key, values in want:
        values = sorted(values)
        row = got[key]
        assert row["bags"] == len(values)
        assert math.isclose(row["max_minutes"], values[-1], rel_tol=1e-9)
        for q, name in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            assert math.isclose(row[name], values[max(math.ceil(q * len(values)) - 1, 0)],
                                rel_tol=1e-9)
