"""Dropping repeated deliveries of a scan.

For each ``event_id`` the earliest ingested copy is kept, and so is every later copy that arrives
more than the memory span (48 hours) after the last kept copy; copies arriving within the span of
a kept copy are dropped. Copies with the same event id and arrival time count as one (the first in
scan order is kept, so the choice is deterministic).

The keep rule is a chain (each kept copy depends on the previous one). The first copy of an event id is
always kept, and in the usual case no other arrives beyond its span. So the scans are moved once, by event
id, and marked there by their first arrival. Only for event ids whose arrivals spread beyond the span the
chain is followed in rounds, over their arrival times alone; kept copies are at least one span apart, so the
longest spread bounds the number of rounds. Each round reads its arrivals from a checkpoint in the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagtrail.functions.columns import SCAN_ORDER
from bagtrail.operators.latest import top_one
from bagtrail.schemas import SCAN_COLUMNS

MEMORY_HOURS = 48
COPY = ["event_id", "ingest_time"]


def _kept_again(arrivals: DataFrame, memory_hours: int) -> DataFrame | None:
    """``(event_id, _again)``: when the copies arrived that are kept after the first one; None if there are none."""
    span = F.make_interval(hours=F.lit(memory_hours))
    wide = (arrivals.groupBy("event_id").agg(F.min("ingest_time").alias("_kept_at"), F.max("ingest_time").alias("_last"))
            .where(F.col("_last") > F.col("_kept_at") + span).checkpoint(eager=True))
    spread = wide.agg(F.max(F.unix_micros("_last") - F.unix_micros("_kept_at")).alias("_us")).first()["_us"]
    if spread is None:
        return None
    kept, times = wide.select("event_id", "_kept_at"), []
    left = arrivals.join(kept.select("event_id"), "event_id", "left_semi").distinct()
    for _ in range(int(spread // (memory_hours * 3600 * 1_000_000))):
        left = (left.join(kept, "event_id").where(F.col("ingest_time") > F.col("_kept_at") + span)
                .select(*COPY).checkpoint(eager=True))
        kept = left.groupBy("event_id").agg(F.min("ingest_time").alias("_kept_at"))
        times.append(kept)
    again = times[0]
    for more in times[1:]:
        again = again.unionByName(more)
    return again.groupBy("event_id").agg(F.collect_list("_kept_at").alias("_again"))


def mark_copies(scans: DataFrame, memory_hours: int = MEMORY_HOURS) -> DataFrame:
    """One row per event id and arrival time, all scan columns except the payload, and whether it is ``kept``."""
    rows = scans.select(*SCAN_COLUMNS).where("event_id IS NOT NULL AND ingest_time IS NOT NULL")
    again = _kept_again(rows.select(*COPY), memory_hours)
    first = F.min("ingest_time").over(Window.partitionBy("event_id"))
    copies = top_one(rows.withColumn("_first", first), COPY, [c for c in SCAN_ORDER if c not in COPY])
    kept = F.col("ingest_time") == F.col("_first")
    if again is not None:
        copies = copies.join(again, "event_id", "left")
        kept = kept | F.coalesce(F.array_contains("_again", F.col("ingest_time")), F.lit(False))
    return copies.select(*SCAN_COLUMNS, kept.alias("kept"))


def dedupe_events(scans: DataFrame, memory_hours: int = MEMORY_HOURS) -> DataFrame:
    """Kept copies of every scan under the memory rule, all scan columns except the payload."""
    return mark_copies(scans, memory_hours).where("kept").drop("kept")
