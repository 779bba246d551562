"""Latest scan per key: the current state of a bag, or of an itinerary across its bags.

Batch form: ``row_number() == 1`` over the key, which Spark plans as a partial top-1 before the
shuffle and a final top-1 after it, so a key with many scans sends one row per input partition.
Streaming form: ``max_by`` of the row by the scan order, the only top-1 a stateful aggregation
accepts; state is one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagtrail.functions.columns import SCAN_ORDER, col, present, valid_scan

# Keys up to which a list is sent to every task, some 10 MB.
SHORT_LIST = 100_000

# Columns of a latest-bag row.
BAG_COLUMNS = ["bag_id", "itinerary_id", "customer_id", "flight_id", "leg_index", "event_type",
               "airport", "event_time", "ingest_time", "attributes"]

# Where a result carries the attribute map, copies equal in every ordered field are told apart by
# how many attributes they hold (a missing map lowest), so the fuller copy wins, and then by the
# attributes themselves: key-value pairs in the order of their keys.
ATTRIBUTE_ORDER = ["_attribute_count", "_attribute_pairs"]
LATEST_ORDER = [*SCAN_ORDER, *ATTRIBUTE_ORDER]


def with_attribute_order(df: DataFrame) -> DataFrame:
    pairs = F.sort_array(F.map_entries("attributes"))
    return df.withColumns(dict(zip(ATTRIBUTE_ORDER, [F.size("attributes"), pairs])))


def latest_rows(scans: DataFrame) -> DataFrame:
    """The latest of the given scans of every bag, with the columns of ``scans``."""
    return top_one(with_attribute_order(scans), ["bag_id"], LATEST_ORDER).select(*scans.columns)


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[str] = SCAN_ORDER) -> DataFrame:
    """Keep the row with the greatest ``order`` per ``keys`` (batch)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_one_agg(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                order: Sequence[str] = SCAN_ORDER) -> DataFrame:
    """Keep the row with the greatest ``order`` per ``keys`` as an aggregate (batch or stream)."""
    ordering = F.struct(*[F.col(c) for c in order])
    values = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def only_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in the list ``keys``.

    The list is counted first. A short one is sent to the rows, which stay where they are; left to the estimated
    sizes, a large table would be shuffled as a whole before the list turns out to be short.
    """
    short = keys.limit(SHORT_LIST + 1).count() <= SHORT_LIST
    return rows.join(F.broadcast(keys) if short else keys, keys.columns, "left_semi")


def latest_bags(scans: DataFrame, scope: Column | None = None,
                columns: Sequence[str] = BAG_COLUMNS) -> DataFrame:
    """The latest valid scan of every bag, optionally restricted to bags whose latest scan is in
    ``scope`` (a predicate on scan columns such as a flight or a customer).

    A bag whose latest scan satisfies the scope has at least one scan that does, so the scope is
    first applied at the Parquet scan to find candidate bags; only their scans are shuffled. The
    scope is applied again to the latest rows, because a bag may have moved on to another flight.
    See :func:`only_keys` for how.
    """
    valid = scans.where(valid_scan())
    if scope is not None:
        candidates = valid.where(scope).select("bag_id").distinct()
        valid = only_keys(valid, candidates)
    order_only = [c for c in SCAN_ORDER if c not in columns]
    rows = valid.select(*columns, *order_only)
    out = (latest_rows(rows) if "attributes" in columns else top_one(rows, ["bag_id"])).select(*columns)
    if scope is not None:
        out = out.where(scope)
    return out


def latest_itinerary_scans(scans: DataFrame, require_key: bool = True) -> DataFrame:
    """The latest scan of every itinerary across all its bags; scans without a time are ignored."""
    key_ok = present("itinerary_id") if require_key else col("itinerary_id").isNotNull()
    rows = scans.where(key_ok & col("event_time").isNotNull())
    wanted = ["itinerary_id", "event_type", "airport", "event_time", "ingest_time", "event_id"]
    return top_one(rows.select(*wanted, *[c for c in SCAN_ORDER if c not in wanted]),
                   ["itinerary_id"])
