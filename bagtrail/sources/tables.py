"""Readers of the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet`` (a single file or a
folder of part files). Reads declare only the table; Catalyst prunes the columns each query uses
and pushes its filters into the Parquet scan. All times of the feed are UTC, so reading a table
pins the session time zone (and the engine's other settings) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagtrail.session import configure

SCANS = "bag_scans"
TOPIC_RECORDS = "topic_records"
SCHEDULES = "flight_schedules"
ASSIGNMENTS = "bag_assignments"
RAW_DEPARTURES = "raw_departures"
AIRCRAFT_SEATS = "aircraft_seats"
ROUTE_BLOCKS = "route_blocks"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCANS)


def schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCHEDULES)


def assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ASSIGNMENTS)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_RECORDS)


def aircraft_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AIRCRAFT_SEATS)


def route_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROUTE_BLOCKS)
