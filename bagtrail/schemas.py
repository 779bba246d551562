"""Declared schemas of the feed, shared by batch readers, stream readers and JSON decoding."""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# One scan message as stored: typed times, a free attribute map and a declared, unused payload map.
SCAN = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("bag_id", T.StringType()),
    T.StructField("itinerary_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("leg_index", T.IntegerType()),
    T.StructField("airport", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("scan_point_id", T.StringType()),
    T.StructField("reader_type", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("attributes", TEXT_MAP),
    T.StructField("payload", TEXT_MAP),
])

SCAN_COLUMNS = [f.name for f in SCAN.fields if f.name != "payload"]

# A scan message on the wire: times are ISO-8601 text.
SCAN_MESSAGE = T.StructType([
    T.StructField(f.name, T.StringType()) if f.name in ("event_time", "ingest_time") else f
    for f in SCAN.fields if f.name != "payload"
])

LEG = T.StructType([
    T.StructField("leg_index", T.IntegerType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
])

SCHEDULE_MESSAGE = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("airport_origin", T.StringType()),
    T.StructField("airport_dest", T.StringType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("arr_time", T.StringType()),
    T.StructField("bag_cutoff_time", T.StringType()),
    T.StructField("expected_bags", T.IntegerType()),
])

# The stored schedule changelog: one decoded version per row with its log position.
SCHEDULE_TABLE = T.StructType([*SCHEDULE_MESSAGE.fields,
                               T.StructField("msg_offset", T.LongType()),
                               T.StructField("published_at", T.TimestampType())])

ASSIGNMENT_MESSAGE = T.StructType([
    T.StructField("bag_id", T.StringType()),
    T.StructField("itinerary_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("bags_in_itinerary", T.IntegerType()),
    T.StructField("legs", T.ArrayType(LEG)),
])

TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _nest(*path_and_leaf):
    """Build a chain of single-field structs ending in ``leaf``."""
    *names, leaf = path_and_leaf
    out = leaf
    for name in reversed(names[1:]):
        out = T.StructType([T.StructField(name, out)])
    return T.StructField(names[0], out)


# One item of the nested departure board.
RAW_DEPARTURE = T.StructType([
    T.StructField("board_airport", T.StringType()),
    T.StructField("flight", T.StructType([
        _nest("identification", "number", T.StructType([T.StructField("default", T.StringType())])),
        _nest("airline", "code", T.StructType([T.StructField("iata", T.StringType())])),
        T.StructField("airport", T.StructType([
            _nest("destination", "code", T.StructType([T.StructField("iata", T.StringType())])),
            _nest("origin", "info", T.StructType([
                T.StructField("terminal", T.StringType()),
                T.StructField("gate", T.StringType()),
            ])),
        ])),
        _nest("time", "scheduled", T.StructType([
            T.StructField("departure", T.LongType()),
            T.StructField("arrival", T.LongType()),
        ])),
        _nest("aircraft", "model", T.StructType([T.StructField("code", T.StringType())])),
    ])),
])
