"""Current value per key of the keyed changelogs: flight schedules, bag assignments and the raw
schedule and assignment topics.

A changelog keeps every version of a key; the greatest log position is current. The reduction is a
top-1 per key that Spark runs as a partial top-1 before the shuffle, so a key with many versions
sends one row per input partition. Readers can cut the log at a publication instant (``as_of``) to
see the schedule as it was known then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from bagtrail.functions import vocab
from bagtrail.functions.columns import col, parse_iso_time, ts_literal
from bagtrail.operators.latest import top_one


def current_versions(log: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key; copies of one version count once."""
    return top_one(log, keys, [version])


def published_by(log: DataFrame, as_of: str | dt.datetime | None,
                 column: str = "published_at") -> DataFrame:
    return log if as_of is None else log.where(col(column) <= ts_literal(as_of))


def cancelled() -> Column:
    """A schedule version whose value columns are all null cancels the flight."""
    cond = None
    for name in vocab.SCHEDULE_VALUE_COLUMNS:
        cond = col(name).isNull() if cond is None else cond & col(name).isNull()
    return cond


def current_schedules(schedules: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Current, not cancelled schedule per flight with parsed times (``dep_ts``, ``arr_ts``,
    ``cutoff_ts``); versions published after ``as_of`` are not yet known."""
    current = current_versions(published_by(schedules, as_of), ["flight_id"], "msg_offset")
    return (current.where(~cancelled())
            .select("flight_id", "airport_origin", "airport_dest",
                    parse_iso_time("dep_time").alias("dep_ts"),
                    parse_iso_time("arr_time").alias("arr_ts"),
                    parse_iso_time("bag_cutoff_time").alias("cutoff_ts"),
                    "expected_bags", "msg_offset",
                    "dep_time", "arr_time", "bag_cutoff_time"))


def schedule_snapshot(schedules: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Current schedule per flight with departure, arrival and cutoff times parsed."""
    return current_schedules(schedules, as_of).select(
        "flight_id", "airport_origin", "airport_dest", "dep_ts", "arr_ts", "cutoff_ts",
        "expected_bags", "msg_offset")


def current_assignments(assignments: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Current assignment per bag, legs as received."""
    current = current_versions(published_by(assignments, as_of), ["bag_id"], "msg_offset")
    return current.select("bag_id", "itinerary_id", "customer_id", "bags_in_itinerary", "legs",
                          "msg_offset")


def topic_snapshot(records: DataFrame,
                   topics: Sequence[str] = (vocab.TOPIC_SCHEDULES, vocab.TOPIC_ASSIGNMENTS)
                   ) -> DataFrame:
    """Current record per (topic, key) of compacted topics; a null value deletes the key.

    Running it on its own output gives the same output.
    """
    rows = records.where(col("topic").isin(list(topics)))
    current = current_versions(rows.select("topic", "key", "value", "partition", "offset"),
                               ["topic", "key"], "offset")
    return current.where(col("value").isNotNull())


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a topic snapshot as a table partitioned by topic, sorted by key within files."""
    (snapshot.repartition("topic", "key").sortWithinPartitions("topic", "key")
     .write.mode("overwrite").partitionBy("topic").parquet(path))

