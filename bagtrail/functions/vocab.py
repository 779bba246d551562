"""Fixed vocabularies of the baggage feed.

Event types, stage names, dashboard buckets, journey states and alert rule names are plain strings on
the wire. They are never validated on input, so every expression built from these lists matches them
exactly: case, spaces and accents all matter.
"""

from __future__ import annotations

# Scan event types that advance a bag along a leg, in stage order, with the rank and the stage name
# each one reaches (rank 1 is the first stage, 7 the last).
STAGED_EVENT_TYPES = [
    ("CheckedIn", 1, "CHECKED_IN"),
    ("Inducted", 2, "INDUCTED"),
    ("ScreenedCleared", 3, "CLEARED"),
    ("MakeupArrived", 4, "MAKEUP"),
    ("LoadedOnAircraft", 5, "LOADED"),
    ("Offloaded", 6, "OFFLOADED"),
    ("CarouselArrived", 7, "CAROUSEL"),
]

# Scan event types that carry no stage.
UNSTAGED_EVENT_TYPES = ["ScreenedAlarm", "TransferIn", "ReassociatedToNextLeg"]

# Every event type the feed defines.
KNOWN_EVENT_TYPES = [name for name, _, _ in STAGED_EVENT_TYPES] + UNSTAGED_EVENT_TYPES

STAGE_NAMES = {rank: stage for _, rank, stage in STAGED_EVENT_TYPES}
LOADED_RANK = 5
MAKEUP_RANK = 4

LOAD_EVENT = "LoadedOnAircraft"
CAROUSEL_EVENT = "CarouselArrived"
# Scans that prove a bag went onto the aircraft: the load itself and the two stages after it.
LOADED_OR_LATER_EVENTS = ["LoadedOnAircraft", "Offloaded", "CarouselArrived"]

# Dashboard stage buckets by event type; any other value, null included, is "other".
STAGE_BUCKETS = [
    ("checked_in", ["CheckedIn"]),
    ("in_transit", ["Inducted", "ScreenedCleared", "MakeupArrived"]),
    ("on_plane", ["LoadedOnAircraft"]),
    ("arrived", ["Offloaded", "CarouselArrived"]),
]
OTHER_BUCKET = "other"
BUCKET_NAMES = [name for name, _ in STAGE_BUCKETS] + [OTHER_BUCKET]

# Journey state of an itinerary from the event type of its latest scan; anything else is EXCEPTION.
JOURNEY_BY_EVENT = [
    ("TransferIn", "AT_RISK_FOR_CONNECTION"),
    ("ReassociatedToNextLeg", "RECOVERING"),
    ("LoadedOnAircraft", "ON_TIME"),
    ("Offloaded", "DELAYED_OR_REROUTED"),
]
JOURNEY_EXCEPTION = "EXCEPTION"
# Journey states that need attention, with the risk reason served for each.
FLAGGED_JOURNEYS = [
    ("AT_RISK_FOR_CONNECTION", "transfer_in"),
    ("DELAYED_OR_REROUTED", "offloaded"),
    ("EXCEPTION", "unexpected_event"),
]

# KPI severities and the alert rule served for each non-OK severity.
SEVERITY_OK = "OK"
SEVERITY_WARN = "WARN"
SEVERITY_CRITICAL = "CRITICAL"
RULE_FRESHNESS_LAG = "freshness_lag"
RULE_MISSING_BAGS = "missing_bags"

# Cutoff rules evaluated against the schedule.
RULE_LOW_LOAD = "LOW_LOAD_RATE"
RULE_MISSED_CUTOFF = "MISSED_CUTOFF"

# Topics of the feed.
TOPIC_SCANS = "bag.scan.events"
TOPIC_SCHEDULES = "flight.schedule"
TOPIC_ASSIGNMENTS = "bag.assignment"

# Value columns of a schedule version; a version with all of them null cancels the flight.
SCHEDULE_VALUE_COLUMNS = [
    "airport_origin",
    "airport_dest",
    "dep_time",
    "arr_time",
    "bag_cutoff_time",
    "expected_bags",
]

# Route classes: block time in minutes when the route table gives none, and the class of a
# destination the route table does not list.
CLASS_BLOCK_MINUTES = [("long", 520), ("medium", 240), ("short", 140)]
DEFAULT_ROUTE_CLASS = "short"
DEFAULT_SEATS = 190
DEFAULT_AIRLINE = "XX"

# The value of the passenger dashboard's flight filter that switches the filter off.
ALL_FLIGHTS = "__all"
