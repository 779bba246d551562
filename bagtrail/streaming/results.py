"""The three tracking results kept together: latest scan per bag, counts per flight window, latest scan per itinerary.

One pass over a batch of scans updates all three and tells what changed. Two jobs build on it: one publishes
the changes as keyed changelog topics, the other loads the raw scan topic into the five serving tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagtrail.functions import vocab
from bagtrail.functions.columns import (SCAN_ORDER, after_epoch, col, is_flagged, journey_state, present, risk_reason,
                                        to_seconds, valid_scan)
from bagtrail.operators import kpis
from bagtrail.operators.latest import BAG_COLUMNS, latest_rows, top_one
from bagtrail.schemas import SCAN, SCAN_COLUMNS
from bagtrail.sources.changelog import current_versions
from bagtrail.sources.topics import REJECT_NOT_OBJECT, decode_scan_messages
from bagtrail.streaming.jobs import KPI_KEYS, REPLAY, Trigger, _start, sum_kpi_parts, write_history
from bagtrail.streaming.merged import MergedTable
from bagtrail.streaming.versioned import DELETED, VERSION, read_current, write_version

BAG_ROW = [*BAG_COLUMNS, "event_id"]


@dataclass
class Changes:
    """Current rows of the keys that a batch touched."""
    bags: DataFrame
    windows: DataFrame
    itineraries: DataFrame


class TrackingResults:
    def __init__(self, spark: SparkSession, folder: str):
        none = spark.createDataFrame([], SCAN)
        self.tables = {
            "bags": (["bag_id"], self._bags(none), latest_rows),
            "windows": (KPI_KEYS, kpis.window_kpis(none), sum_kpi_parts),
            "itineraries": (["itinerary_id"], self._itineraries(none), lambda rows: top_one(rows, ["itinerary_id"])),
        }
        self.merged = {name: MergedTable(spark, f"{folder}/{name}", rows.schema, merge)
                       for name, (_, rows, merge) in self.tables.items()}

    @staticmethod
    def _bags(scans: DataFrame) -> DataFrame:
        return latest_rows(scans.where(valid_scan()).select(*BAG_ROW))

    @staticmethod
    def _itineraries(scans: DataFrame) -> DataFrame:
        rows = scans.where(col("itinerary_id").isNotNull() & col("event_time").isNotNull())
        return top_one(rows.select(*SCAN_ORDER), ["itinerary_id"])

    def update(self, scans: DataFrame, batch_id: int) -> Changes:
        """Add a batch of scans; a batch that is added again replaces itself."""
        parts = {"bags": self._bags(scans), "windows": kpis.window_kpis(scans), "itineraries": self._itineraries(scans)}
        changes = {}
        for name, (keys, _, _) in self.tables.items():
            self.merged[name].add(parts[name], batch_id)
            changes[name] = self.merged[name].changed(batch_id, keys)
        return Changes(**changes)


def served_bags(bags: DataFrame) -> DataFrame:
    """Latest bags as they are served, times cut to seconds."""
    return bags.select(*[to_seconds(c).alias(c) if c in ("event_time", "ingest_time") else c for c in BAG_COLUMNS])


# -- changelog topics -------------------------------------------------------------------------------

TOPIC_BAGS, TOPIC_KPIS, TOPIC_FLIGHT_ALERTS, TOPIC_NOTIFICATIONS = (
    "bag.latest", "flight.kpis", "flight.alerts", "itinerary.notifications")


def message(topic: str, keys: list[str], rows: DataFrame, withdrawn: Column | None = None) -> DataFrame:
    """Rows as messages ``(topic, key, value)``: compact JSON, with a null value where ``withdrawn`` holds."""
    options = {"ignoreNullFields": "false"}
    value = F.to_json(F.struct(*[c for c in rows.columns if c != DELETED]), options)
    return rows.select(F.lit(topic).alias("topic"),
                       F.to_json(F.struct(*keys), options | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}).alias("key"),
                       (value if withdrawn is None else F.when(~withdrawn, value)).alias("value"))


def change_messages(changes: Changes) -> DataFrame:
    """The messages that bring the four result topics up to date."""
    graded = kpis.with_severity(changes.windows)
    state = journey_state("event_type")
    notes = changes.itineraries.select(
        "itinerary_id", state.alias("journey_state"), F.col("event_type").alias("last_event_type"),
        F.col("airport").alias("last_airport"), F.col("event_time").alias("last_event_time"),
        F.col("ingest_time").alias("updated_at"), (~is_flagged(state)).alias(DELETED))
    window = ["flight_id", "window_start"]
    return (message(TOPIC_BAGS, ["bag_id"], served_bags(changes.bags))
            .unionByName(message(TOPIC_KPIS, window, graded))
            .unionByName(message(TOPIC_FLIGHT_ALERTS, window, kpis.window_alerts(graded)))
            .unionByName(message(TOPIC_NOTIFICATIONS, ["itinerary_id"], notes, F.col(DELETED))))


def start_result_topics(scans: DataFrame, folder: str, checkpoint: str, trigger: Trigger = REPLAY) -> StreamingQuery:
    """Publish the tracking results to the table ``topics`` below ``folder``: after each micro-batch a message for
    every key whose result it touched, with a null value when an itinerary needs no attention (any more)."""
    results = TrackingResults(scans.sparkSession, f"{folder}/results")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(change_messages(results.update(batch, batch_id)), batch_id, f"{folder}/topics")

    return _start(scans, checkpoint, trigger, "append", publish)


def last_messages(spark: SparkSession, folder: str) -> DataFrame:
    """``(topic, key, value, deleted)``: what a compacted topic keeps of every key."""
    log = spark.read.schema(f"topic string, key string, value string, {VERSION} long").parquet(f"{folder}/topics")
    if log.select(VERSION).distinct().count() > 1:  # a micro-batch sends one message per key
        log = current_versions(log, ["topic", "key"], VERSION)
    return log.select("topic", "key", "value", F.col("value").isNull().alias("deleted"))


# -- serving tables ---------------------------------------------------------------------------------

SERVING_KEYS = {"bag_events": ["bag_id"], "bag_latest": ["bag_id"], "flight_kpis": ["flight_id", "dep_time"],
                "alerts": ["flight_id", "window_start"], "itinerary_status": ["itinerary_id"]}
LEDGER = f"partition int, offset long, {VERSION} long"


def load_serving_tables(records: DataFrame, folder: str) -> int:
    """Bring the five serving tables below ``folder`` up to date from scan messages; return how many were new.

    A ledger holds the last offset loaded from each partition, and only later messages are loaded. It is
    written last, so a load that was interrupted is repeated as a whole and replaces what it had written.
    Undecodable messages are set aside in the table ``rejected``. Itineraries that recover are deleted.
    """
    spark = records.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{folder}/ledger")
    ledger = spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
    load = (ledger.agg(F.max(VERSION)).first()[0] if not ledger.isEmpty() else -1) + 1
    marks = ledger.groupBy("partition").agg(F.max("offset").alias("_loaded"))  # a row per partition of the topic
    new = (records.where(F.col("topic") == vocab.TOPIC_SCANS).join(F.broadcast(marks), "partition", "left")
           .where(F.col("_loaded").isNull() | (F.col("offset") > F.col("_loaded"))))

    write_version(decode_scan_messages(new), load, f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages").where(F.col(VERSION) == load).drop(VERSION)
    loaded = messages.groupBy("partition").agg(F.max("offset").alias("offset"), F.count(F.lit(1)).alias("n")).collect()
    if not loaded:
        return 0
    broken = F.coalesce(F.col("reject_reason") == REJECT_NOT_OBJECT, F.lit(False))
    write_version(messages.where(broken).select("partition", "offset", "value", "reject_reason"), load, f"{folder}/rejected")
    scans = messages.where(~broken).select(*SCAN_COLUMNS)

    changes = TrackingResults(spark, f"{folder}/results").update(scans, load)
    graded = kpis.with_severity(changes.windows)
    write_history(scans, load, f"{folder}/bag_events")
    now = F.current_timestamp().alias("updated_at")
    write_version(served_bags(changes.bags).select("*", now), load, f"{folder}/bag_latest")
    write_version(kpis.serve_kpis(graded), load, f"{folder}/flight_kpis")
    write_version(kpis.serve_alerts(graded), load, f"{folder}/alerts")
    write_version(status_changes(changes.itineraries).select("*", now), load, f"{folder}/itinerary_status")
    write_version(spark.createDataFrame([(r["partition"], r["offset"]) for r in loaded], "partition int, offset long"),
                  load, f"{folder}/ledger")
    return sum(r["n"] for r in loaded)


def status_changes(latest: DataFrame) -> DataFrame:
    """Upserts of the served itinerary status from the latest scans of itineraries, and deletes of those that need
    no attention."""
    state = journey_state("event_type")
    return latest.where(present("itinerary_id")).select(
        "itinerary_id", state.alias("journey_state"), F.col("event_type").alias("latest_event"),
        to_seconds("event_time").alias("latest_event_time"), F.col("airport").alias("connection_airport"),
        risk_reason(state).alias("risk_reason"), (~is_flagged(state) | ~after_epoch("event_time")).alias(DELETED))


def read_serving_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the five serving tables as it is now."""
    if name == "bag_events":
        return spark.read.parquet(f"{folder}/bag_events").drop("event_date", "load_batch")
    return read_current(spark, f"{folder}/{name}", SERVING_KEYS[name])
