"""Building blocks of the DuckDB reference SQL that tests compare the queries with.

Each reference query reads the stored tables as views under their table names, with the session
time zone at UTC; timestamps are returned as UTC wall-clock values.
"""

# Valid scans: a bag id and a scan time after the epoch.
VALID_SCAN = ("bag_id IS NOT NULL AND bag_id <> '' "
              "AND event_time > TIMESTAMPTZ '1970-01-01 00:00:00+00'")

# The latest valid scan of each bag.
LATEST_BAGS = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bag_id
                                 ORDER BY event_time DESC, ingest_time DESC, event_id DESC,
                                          event_type DESC NULLS LAST,
                                          flight_id DESC NULLS LAST, airport DESC NULLS LAST,
                                          leg_index DESC NULLS LAST, itinerary_id DESC NULLS LAST,
                                          customer_id DESC NULLS LAST,
                                          cardinality(attributes) DESC NULLS LAST,
                                          list_sort(map_entries(attributes)) DESC NULLS LAST) AS rn
    FROM bag_scans WHERE {VALID_SCAN}
  ) WHERE rn = 1
)"""

# The latest scan of each itinerary across its bags, ignoring scans without a time.
LATEST_ITINERARIES = """
iti AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY itinerary_id
                                 ORDER BY event_time DESC, ingest_time DESC, event_id DESC,
                                          event_type DESC NULLS LAST,
                                          flight_id DESC NULLS LAST, airport DESC NULLS LAST,
                                          leg_index DESC NULLS LAST, itinerary_id DESC NULLS LAST,
                                          customer_id DESC NULLS LAST) AS rn
    FROM bag_scans
    WHERE itinerary_id IS NOT NULL AND itinerary_id <> '' AND event_time IS NOT NULL
  ) WHERE rn = 1
)"""

# Served status of flagged itineraries, built on LATEST_ITINERARIES.
FLAGGED_STATUS = """
status AS (
  SELECT itinerary_id,
         CASE event_type WHEN 'TransferIn' THEN 'AT_RISK_FOR_CONNECTION'
                         WHEN 'Offloaded' THEN 'DELAYED_OR_REROUTED'
                         ELSE 'EXCEPTION' END AS journey_state,
         event_type AS latest_event,
         timezone('UTC', date_trunc('second', event_time)) AS latest_event_time,
         airport AS connection_airport,
         CASE event_type WHEN 'TransferIn' THEN 'transfer_in'
                         WHEN 'Offloaded' THEN 'offloaded'
                         ELSE 'unexpected_event' END AS risk_reason
  FROM iti
  WHERE (event_type IS NULL OR event_type NOT IN ('ReassociatedToNextLeg', 'LoadedOnAircraft'))
    AND event_time > TIMESTAMPTZ '1970-01-01 00:00:00+00'
)"""

# The stage bucket of an event type.
BUCKET = """CASE WHEN event_type = 'CheckedIn' THEN 'checked_in'
     WHEN event_type IN ('Inducted', 'ScreenedCleared', 'MakeupArrived') THEN 'in_transit'
     WHEN event_type = 'LoadedOnAircraft' THEN 'on_plane'
     WHEN event_type IN ('Offloaded', 'CarouselArrived') THEN 'arrived'
     ELSE 'other' END"""

# KPI windows per flight and 10-second arrival window, with freshness in whole seconds.
KPI_WINDOWS = """
win AS (
  SELECT flight_id, make_timestamp((epoch_us(ingest_time) // 10000000) * 10000000) AS ws,
         count(*) AS events,
         count(*) FILTER (WHERE event_type = 'LoadedOnAircraft') AS loaded,
         max(event_time) AS max_et
  FROM bag_scans WHERE flight_id IS NOT NULL
  GROUP BY 1, 2
),
kpi AS (
  SELECT flight_id, ws, ws + INTERVAL 10 SECOND AS we, events, loaded, events - loaded AS missing,
         CAST(trunc((epoch_us(ws) + 10000000 - epoch_us(max_et)) / 1000000.0) AS BIGINT) AS fresh
  FROM win
)"""

# Five bucket counts of the latest bags in a scope, as one row; fill in {scope}.
STAGE_MIX_TEMPLATE = f"""SELECT count(*) FILTER (WHERE b = 'checked_in') AS checked_in,
       count(*) FILTER (WHERE b = 'in_transit') AS in_transit,
       count(*) FILTER (WHERE b = 'on_plane') AS on_plane,
       count(*) FILTER (WHERE b = 'arrived') AS arrived,
       count(*) FILTER (WHERE b = 'other') AS other
FROM (SELECT {BUCKET} AS b FROM latest WHERE {{scope}})"""

# Latest bags per non-empty bucket in a scope, largest first; fill in {scope}.
STAGE_TOTALS_TEMPLATE = f"""SELECT {BUCKET} AS stage, count(*) AS bags FROM latest WHERE {{scope}}
GROUP BY 1 ORDER BY bags DESC, stage"""
