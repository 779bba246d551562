"""Writers of the feed: newline-delimited JSON exports and keyed JSON messages for the topics.

Serialisation is ``to_json`` over a struct of the record's fields, run inside the executors; the
counts a publisher reports are gathered with ``observe`` while the messages are written, so
nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.functions.columns import iso_millis
from bagtrail.schemas import SCAN_COLUMNS

# Timestamps in exported JSON: UTC ISO-8601 with milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def export_ndjson(scans: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write scans (without the payload map) as newline-delimited JSON, one object per scan, in compressed
    text files; ``compression="none"`` writes them plain."""
    (scans.select(*SCAN_COLUMNS).write.mode("overwrite")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("compression", compression)
     .json(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of text files in ``folder``, one row per line in column ``line``."""
    return spark.read.text(folder).withColumnRenamed("value", "line")


def _message(topic: str, key, fields) -> list:
    return [F.lit(topic).alias("topic"), key.alias("key"), F.to_json(F.struct(*fields)).alias("value")]


def schedule_messages(schedules: DataFrame, *keep: str) -> DataFrame:
    """Messages of the schedule topic keyed by flight id, times as the text received, after the columns ``keep``."""
    fields = ["flight_id", *vocab.SCHEDULE_VALUE_COLUMNS]
    return schedules.select(*keep, *_message(vocab.TOPIC_SCHEDULES, F.col("flight_id"),
                                      [F.col(c) for c in fields]))


def assignment_messages(assignments: DataFrame, *keep: str) -> DataFrame:
    """Messages of the assignment topic keyed by bag id, legs as a JSON array."""
    fields = ["bag_id", "itinerary_id", "customer_id", "bags_in_itinerary", "legs"]
    return assignments.select(*keep, *_message(vocab.TOPIC_ASSIGNMENTS, F.col("bag_id"),
                                        [F.col(c) for c in fields]))


def scan_messages(scans: DataFrame, *keep: str) -> DataFrame:
    """Messages of the scan topic keyed by bag id: times as UTC ISO-8601 with milliseconds and
    ``+00:00``, confidence to at most 4 decimals."""
    fields = []
    for c in SCAN_COLUMNS:
        if c in ("event_time", "ingest_time"):
            fields.append(iso_millis(c).alias(c))
        elif c == "confidence":
            fields.append(F.bround(c, 4).alias(c))
        else:
            fields.append(F.col(c))
    return scans.select(*keep, *_message(vocab.TOPIC_SCANS, F.col("bag_id"), fields))


def publish_messages(schedules: DataFrame, assignments: DataFrame, scans: DataFrame) -> DataFrame:
    """All messages of the three topics as ``(topic, key, value)`` rows."""
    return (schedule_messages(schedules)
            .unionByName(assignment_messages(assignments))
            .unionByName(scan_messages(scans)))


def replay_messages(schedules: DataFrame, assignments: DataFrame, scans: DataFrame, lead_seconds: int = 30) -> DataFrame:
    """All messages of a replay whose clock ticks every minute, as ``(sent_at, topic, key, value)`` rows.

    Each tick sends the scans up to ``lead_seconds`` after it that no earlier tick sent, and once each the
    current schedules and assignments of the flights and bags among them. All ticks are made at once: a
    scan's tick follows from its scan time. Scans without one are never sent.
    """
    minute, lead = 60_000_000, lead_seconds * 1_000_000
    tick = F.timestamp_micros(F.ceil((F.unix_micros("event_time") - lead) / F.lit(minute)) * minute)
    due = scans.where(F.col("event_time").isNotNull()).withColumn("sent_at", tick)
    flights = due.select("sent_at", "flight_id").distinct().join(schedules, "flight_id")
    bags = due.select("sent_at", "bag_id").distinct().join(assignments, "bag_id")
    return (schedule_messages(flights, "sent_at").unionByName(assignment_messages(bags, "sent_at"))
            .unionByName(scan_messages(due, "sent_at")))


def write_topics(messages: DataFrame, folder: str) -> dict[str, int]:
    """Write messages as one folder per topic (the shape a Kafka sink takes) and return the
    number of messages per topic."""
    obs = Observation("published")
    counted = messages.observe(obs, *[F.count_if(F.col("topic") == t).alias(t)
                                      for t in (vocab.TOPIC_SCHEDULES, vocab.TOPIC_ASSIGNMENTS,
                                                vocab.TOPIC_SCANS)])
    counted.write.mode("overwrite").option("compression", "zstd").partitionBy("topic").parquet(folder)
    return {topic: int(n) for topic, n in obs.get.items()}


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish messages to Kafka (needs the Spark Kafka connector on the classpath)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
