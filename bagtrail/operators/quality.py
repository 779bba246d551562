"""Feed quality: scans that serving drops or cannot classify, counted by reason and arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import after_epoch, col, present

REASONS = [
    ("no_bag", lambda: ~present("bag_id")),
    ("bad_time", lambda: ~after_epoch("event_time")),
    ("unknown_type", lambda: col("event_type").isNull() | ~col("event_type").isin(vocab.KNOWN_EVENT_TYPES)),
    ("no_flight", lambda: col("flight_id").isNull()
     | ~(col("flight_id").contains("|") & col("flight_id").contains("->"))),
]


def invalid_scan_counts(scans: DataFrame) -> DataFrame:
    """Rows per UTC arrival date and reason; a row counts once for every reason that applies."""
    tagged = F.filter(F.array(*[F.when(cond(), F.lit(name)) for name, cond in REASONS]),
                      lambda r: r.isNotNull())
    return (scans.select(F.to_date("ingest_time").alias("ingest_date"),
                         F.explode(tagged).alias("reason"))
            .groupBy("ingest_date", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))
