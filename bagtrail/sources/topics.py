"""Decoding raw scan messages: typed rows for the good ones, a quarantine for the rest.

Messages are ``(topic, partition, offset, key, value)`` rows as a Kafka source or a capture of one
delivers them. Values are JSON objects decoded with the declared scan schema in permissive mode: a
field that is missing, of the wrong JSON type or holding an unparsable time becomes null, and a
broken message never fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from bagtrail.functions import vocab
from bagtrail.functions.columns import after_epoch, col, parse_iso_time, present
from bagtrail.schemas import SCAN_COLUMNS, SCAN_MESSAGE

REJECT_NOT_OBJECT = "not_json_object"
REJECT_NO_BAG = "no_bag"
REJECT_BAD_TIME = "bad_time"

# Text fields are read with their JSON type: a number sent for one would otherwise pass as its digits.
TYPED_MESSAGE = StructType([StructField(f.name, VariantType()) if f.dataType == StringType() else f
                            for f in SCAN_MESSAGE.fields])


def _text(field: str) -> Column:
    """A field as text if JSON text was sent for it."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(F.col(field), "$", "string"))


def decode_scan_messages(records: DataFrame) -> DataFrame:
    """Every scan message with its decoded fields and a ``reject_reason`` (null when accepted)."""
    rows = records.where(col("topic") == vocab.TOPIC_SCANS)
    decoded = rows.select(
        "topic", "partition", "offset", "key", "value",
        F.json_object_keys("value").isNotNull().alias("_is_object"),
        F.from_json("value", TYPED_MESSAGE, {"mode": "PERMISSIVE"}).alias("_m"))
    fields = [parse_iso_time(_text(f"_m.{c}")).alias(c) if c in ("event_time", "ingest_time")
              else _text(f"_m.{c}").alias(c) if TYPED_MESSAGE[c].dataType == VariantType()
              else F.col(f"_m.{c}").alias(c) for c in SCAN_COLUMNS]
    typed = decoded.select("topic", "partition", "offset", "key", "value", "_is_object", *fields)
    reason = (F.when(~F.col("_is_object"), F.lit(REJECT_NOT_OBJECT))
              .when(~present("bag_id"), F.lit(REJECT_NO_BAG))
              .when(~after_epoch("event_time"), F.lit(REJECT_BAD_TIME)))
    return typed.withColumn("reject_reason", reason).drop("_is_object")


def accepted_scans(decoded: DataFrame) -> DataFrame:
    """Accepted messages as typed scan rows with their partition and offset."""
    return decoded.where(col("reject_reason").isNull()).select(*SCAN_COLUMNS, "partition", "offset")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected messages as received, with the reason."""
    return decoded.where(col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reject_reason")


def decode_messages(records: DataFrame, topic: str, schema, time_fields=(),
                    key_field: str | None = None) -> DataFrame:
    """Typed rows of one topic's JSON messages, for any declared schema: time fields (declared as
    text) are parsed as ISO-8601, a broken message gives a row of nulls that ``key_field``
    (required non-empty when given) filters out, and null values (deletes) give no row."""
    rows = records.where((col("topic") == topic) & col("value").isNotNull())
    decoded = rows.select("partition", "offset", "timestamp",
                          F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("_m"))
    out = decoded.select("partition", "offset", "timestamp", *[
        parse_iso_time(f"_m.{f.name}").alias(f.name) if f.name in time_fields
        else F.col(f"_m.{f.name}").alias(f.name) for f in schema.fields])
    return out.where(present(key_field)) if key_field else out


@dataclass
class IngestCounts:
    accepted: int
    rejected: int


def ingest_scan_messages(records: DataFrame, accepted_path: str,
                         quarantine_path: str) -> IngestCounts:
    """Decode scan messages, append accepted rows and quarantine the rejects; return both counts.

    Counts are gathered with ``observe`` while each table is written, so the input is read once
    per table and nothing is collected.
    """
    from pyspark.sql import Observation

    decoded = decode_scan_messages(records)
    ok_obs, bad_obs = Observation("accepted"), Observation("rejected")
    (accepted_scans(decoded).observe(ok_obs, F.count(F.lit(1)).alias("n"))
     .write.mode("append").parquet(accepted_path))
    (rejected_messages(decoded).observe(bad_obs, F.count(F.lit(1)).alias("n"))
     .write.mode("append").partitionBy("reject_reason").parquet(quarantine_path))
    return IngestCounts(accepted=int(ok_obs.get["n"]), rejected=int(bad_obs.get["n"]))
