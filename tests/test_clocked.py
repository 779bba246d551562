"""Clock-driven jobs: what they emit holds at the instant it was emitted."""

from __future__ import annotations

import datetime as dt

from bagtrail.operators import cutoffs
from bagtrail.sources import changelog, tables


def test_first_alerts_equal_an_evaluation_at_every_tick(spark, tables_dir):
    scans, log = tables.scans(spark, tables_dir), tables.schedules(spark, tables_dir)
    start, step = dt.datetime(2026, 3, 9), dt.timedelta(hours=12)
    want = {}
    for k in range(15):
        instant = start + k * step
        sched = changelog.current_schedules(log, instant)
        batch = (cutoffs.low_load_alerts(sched, scans, instant)
                 .unionByName(cutoffs.missed_cutoff_alerts(sched, scans, instant)))
        for r in batch.collect():
            want.setdefault((r.flight_id, r.rule_id), (instant, *r))
    before = cutoffs.first_alerts(log, scans, None, start, 43200)
    later = cutoffs.first_alerts(log, scans, start, start + 14 * step, 43200)
    got = {}
    for r in [*before.collect(), *later.collect()]:
        got.setdefault((r.flight_id, r.rule_id), (r.evaluated_at, *r[:len(cutoffs.ALERT_COLUMNS)]))
    assert got == want
    assert len({v[0] for v in want.values()}) > 2
