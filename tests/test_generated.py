"""Latest-per-key on generated scans: the batch window, the streaming aggregate and a plain-Python
maximum agree, whatever the times, copies and nulls.

Every row here is generated for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bagtrail.functions.columns import SCAN_ORDER, valid_scan
from bagtrail.operators.latest import BAG_COLUMNS, LATEST_ORDER, latest_bags, top_one_agg, with_attribute_order
from bagtrail.schemas import SCAN

T0 = dt.datetime(2026, 3, 12, 10, 0)
TYPES = [None, "CheckedIn", "Inducted", "LoadedOnAircraft", "Foo"]

rows = st.lists(st.fixed_dictionaries({
    "event_id": st.sampled_from(["a", "b", "c", "d"]),
    "bag_id": st.sampled_from(["B1", "B2", "", None]),
    "event_type": st.sampled_from(TYPES),
    "event_time": st.sampled_from([None, dt.datetime(1970, 1, 1), T0, T0 + dt.timedelta(seconds=1)]),
    "ingest_time": st.sampled_from([T0, T0 + dt.timedelta(seconds=5)]),
    "flight_id": st.sampled_from(["F1", "F2", None]),
    "attributes": st.sampled_from([None, {"dest": "KRT"}, {"dest": "KRT", "belt": "3"}]),
}), min_size=1, max_size=12)


def _frame(spark, generated):
    full = []
    for r in generated:
        base = {f.name: None for f in SCAN.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in SCAN.fields))
    return spark.createDataFrame(full, SCAN)


def _key(v):
    if isinstance(v, dict):
        return (v is not None, len(v))
    return (v is not None, v if v is not None else "")


def _expected(generated):
    best = {}
    for r in generated:
        if not r["bag_id"] or r["event_time"] is None or r["event_time"] <= dt.datetime(1970, 1, 1):
            continue
        order = tuple(_key(r.get(c)) for c in SCAN_ORDER) + (_key(r["attributes"]),)
        if r["bag_id"] not in best or order > best[r["bag_id"]][0]:
            best[r["bag_id"]] = (order, r)
    return {b: (r["event_type"], r["flight_id"], r["event_time"], r["ingest_time"],
                len(r["attributes"]) if r["attributes"] else None) for b, (_, r) in best.items()}


def _got(df):
    return {r["bag_id"]: (r["event_type"], r["flight_id"], r["event_time"], r["ingest_time"],
                          len(r["attributes"]) if r["attributes"] else None)
            for r in df.collect()}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=rows)
def test_latest_per_bag_agrees_with_a_plain_maximum(spark, generated):
    df = _frame(spark, generated)
    want = _expected(generated)
    assert _got(latest_bags(df)) == want
    streamed = top_one_agg(with_attribute_order(df.where(valid_scan())), ["bag_id"], BAG_COLUMNS,
                           LATEST_ORDER)
    assert _got(streamed) == want
