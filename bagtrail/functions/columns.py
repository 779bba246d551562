"""Column expressions shared by batch and streaming queries.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation and
works the same on a static or a streaming DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bagtrail.functions import vocab

# Scans are ordered by scan time, then arrival time, then event id; the greatest is the latest.
# Copies that tie on all three but differ in content are ordered by their other fields (null
# lowest), so that every result, batch or streaming, is deterministic.
SCAN_ORDER = ["event_time", "ingest_time", "event_id", "event_type", "flight_id", "airport",
              "leg_index", "itinerary_id", "customer_id"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal from ``'yyyy-MM-dd HH:mm:ss'`` text in the session time zone (UTC), or
    from a datetime as PySpark returns it."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))


def present(c: str | Column) -> Column:
    """True when a text key is neither null nor empty."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def after_epoch(c: str | Column) -> Column:
    """True when a time is known and later than 1970-01-01 00:00:00 UTC."""
    c = col(c)
    return c.isNotNull() & (c > epoch())


def valid_scan() -> Column:
    """A scan that serving keeps: a bag id and a real scan time."""
    return present("bag_id") & after_epoch("event_time")


def parse_iso_time(c: str | Column) -> Column:
    """ISO-8601 text (``Z`` or any numeric offset) to a UTC timestamp cut to the millisecond.

    Empty, malformed or placeholder text such as ``TBA`` gives null instead of failing.
    """
    return F.date_trunc("millisecond", F.try_to_timestamp(col(c)))


def to_seconds(c: str | Column) -> Column:
    """Cut a timestamp to whole seconds."""
    return F.date_trunc("second", col(c))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; negative when end is earlier."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    # The remainder takes the sign of the dividend, so subtracting it truncates toward zero.
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")


def format_seconds(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone (UTC)."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def iso_millis(c: str | Column) -> Column:
    """A timestamp as UTC ISO-8601 text with milliseconds and a ``+00:00`` suffix."""
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'")


def stage_rank(event_type: str | Column = "event_type") -> Column:
    """Stage rank 1-7 of a staged event type, 0 for any other value (null included)."""
    et = col(event_type)
    expr = None
    for name, rank, _ in vocab.STAGED_EVENT_TYPES:
        expr = (F.when(et == name, F.lit(rank)) if expr is None
                else expr.when(et == name, F.lit(rank)))
    return expr.otherwise(F.lit(0))


def stage_name(rank: str | Column) -> Column:
    """Stage name of a rank 1-7; null for 0."""
    r = col(rank)
    expr = None
    for _, value, name in vocab.STAGED_EVENT_TYPES:
        expr = F.when(r == value, F.lit(name)) if expr is None else expr.when(r == value, F.lit(name))
    return expr


def stage_bucket(event_type: str | Column = "event_type") -> Column:
    """Dashboard bucket of an event type; ``other`` for anything unlisted or null."""
    et = col(event_type)
    expr = None
    for bucket, types in vocab.STAGE_BUCKETS:
        cond = et.isin(types)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(vocab.OTHER_BUCKET))


def journey_state(event_type: str | Column = "event_type") -> Column:
    """Journey state of an itinerary from the event type of its latest scan."""
    et = col(event_type)
    expr = None
    for name, state in vocab.JOURNEY_BY_EVENT:
        expr = F.when(et == name, F.lit(state)) if expr is None else expr.when(et == name, F.lit(state))
    return expr.otherwise(F.lit(vocab.JOURNEY_EXCEPTION))


def is_flagged(state: str | Column = "journey_state") -> Column:
    return col(state).isin([s for s, _ in vocab.FLAGGED_JOURNEYS])


def risk_reason(state: str | Column = "journey_state") -> Column:
    """Served risk reason of a flagged journey state; ``''`` for the others."""
    s = col(state)
    expr = None
    for name, reason in vocab.FLAGGED_JOURNEYS:
        expr = F.when(s == name, F.lit(reason)) if expr is None else expr.when(s == name, F.lit(reason))
    return expr.otherwise(F.lit(""))


def route_part(flight_id: str | Column, which: int) -> Column:
    """Origin (1) or destination (2) from ``number|date|ORIGIN->DEST``; ``''`` when absent."""
    route = F.split_part(col(flight_id), F.lit("|"), F.lit(3))
    return F.coalesce(F.split_part(route, F.lit("->"), F.lit(which)), F.lit(""))


def attribute(name: str, attributes: str | Column = "attributes") -> Column:
    """A scan attribute by key; ``''`` when the key or the whole map is absent."""
    return F.coalesce(F.try_element_at(col(attributes), F.lit(name)), F.lit(""))


def share_pct(matching: Column, total: Column) -> Column:
    """100 x matching / total to one decimal, halves to even; null when total is 0."""
    return F.bround(F.try_divide(matching.cast("double") * F.lit(100.0), total.cast("double")), 1)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
