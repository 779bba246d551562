"""Streaming readers of the scan feed.

A stored scan table streams file by file with the declared scan schema (no inference), so it can
be replayed in micro-batches. A Kafka topic streams ``(key, value)`` messages that are decoded
like any other capture of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.functions.columns import parse_iso_time
from bagtrail.schemas import SCAN, SCHEDULE_TABLE
from bagtrail.session import configure
from bagtrail.sources.topics import accepted_scans, decode_scan_messages


def _is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isFile()


def _file_stream(spark: SparkSession, path: str, schema, fmt: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    """Stream a stored dataset, a folder of files or a single file, with a declared schema."""
    configure(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def scan_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream a stored scan table (a folder of files, or a single file) with the scan schema."""
    return _file_stream(spark, path, SCAN, fmt, max_files_per_trigger)


def schedule_stream(spark: SparkSession, path: str, lateness: str = "5 seconds",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored schedule changelog with parsed times and a watermark ``lateness`` behind the
    departure time, for jobs that window or expire schedule state by departure."""
    rows = _file_stream(spark, path, SCHEDULE_TABLE, "parquet", max_files_per_trigger)
    return (rows.withColumn("dep_ts", parse_iso_time("dep_time"))
            .withColumn("arr_ts", parse_iso_time("arr_time"))
            .withColumn("cutoff_ts", parse_iso_time("bag_cutoff_time"))
            .withWatermark("dep_ts", lateness))


def kafka_scan_stream(spark: SparkSession, servers: str, topic: str = "bag.scan.events",
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream and decode scan messages from Kafka; broken messages are dropped, never fatal.

    Needs the Spark Kafka connector on the classpath.
    """
    configure(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load().select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp")
    return accepted_scans(decode_scan_messages(raw))
