"""Transfer times at the hub: how long connecting bags take from coming off the inbound flight to
reaching the makeup area of the onward flight.

The at-risk rule assumes a fixed transfer allowance (a P90 of 35 minutes); this measures it. Per
bag, the transfer is the first onward-leg makeup scan minus the first inbound-leg offload scan.
Per day of the offload, quantiles come from ``percentile_approx``, a mergeable sketch, so a busy
day is summarised without gathering its bags into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagtrail.functions.columns import after_epoch, col, present


def bag_transfers(scans: DataFrame) -> DataFrame:
    """One row per bag that was offloaded from leg 0 and reached makeup on leg 1 afterwards."""
    rows = scans.where(present("bag_id") & after_epoch("event_time"))
    firsts = rows.groupBy("bag_id").agg(
        F.min(F.when((col("leg_index") == 0) & (col("event_type") == "Offloaded"),
                     col("event_time"))).alias("offloaded_at"),
        F.min(F.when((col("leg_index") == 1) & (col("event_type") == "MakeupArrived"),
                     col("event_time"))).alias("makeup_at"))
    return (firsts.where(col("offloaded_at").isNotNull() & col("makeup_at").isNotNull()
                         & (col("makeup_at") >= col("offloaded_at")))
            .withColumn("transfer_minutes",
                        (F.unix_micros("makeup_at") - F.unix_micros("offloaded_at")) / 60_000_000))


def transfer_time_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the offload: bags, median, P90 and longest transfer in minutes."""
    minutes = F.col("transfer_minutes")
    return (transfers.groupBy(F.to_date("offloaded_at").alias("transfer_date"))
            .agg(F.count(F.lit(1)).alias("bags"),
                 F.percentile_approx(minutes, 0.5, accuracy).alias("p50_minutes"),
                 F.percentile_approx(minutes, 0.9, accuracy).alias("p90_minutes"),
                 F.max(minutes).alias("max_minutes")))
