"""Laws the queries must obey on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from bagtrail.functions import vocab
from bagtrail.operators import dashboard, kpis
from bagtrail.operators.latest import latest_bags
from bagtrail.plans import feeds, journeys
from bagtrail.sources import changelog, tables
from tests.conftest import rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple(str(v) for v in r))


def test_latest_bags_ignore_copies_and_order(spark, tables_dir):
    scans = tables.scans(spark, tables_dir)
    noisy = scans.unionByName(scans).orderBy(F.rand(7)).repartition(5)
    assert _sorted(latest_bags(noisy)) == _sorted(latest_bags(scans))


def test_kpi_counts_add_up(spark, tables_dir):
    k = kpis.flight_kpis(tables.scans(spark, tables_dir))
    assert k.where(F.col("events") != F.col("loaded") + F.col("missing")).count() == 0


def test_stage_buckets_sum_to_the_bags(spark, tables_dir):
    bags = latest_bags(tables.scans(spark, tables_dir))
    mix = dashboard.stage_mix(bags).first()
    assert sum(mix) == bags.count()


def test_stage_changes_strictly_rise(spark, tables_dir):
    from pyspark.sql import Window

    ch = journeys.stage_changes(spark, tables_dir)
    w = Window.partitionBy("bag_id", "leg_index").orderBy("changed_at", "event_id")
    names = F.array(*[F.lit(n) for _, _, n in vocab.STAGED_EVENT_TYPES])
    rank = F.array_position(names, F.col("to_stage"))
    ranked = ch.withColumn("r", rank).withColumn("prev", F.lag("r").over(w))
    assert ranked.where(F.col("prev") >= F.col("r")).count() == 0


def test_expected_bags_reconcile_with_assignments(spark, tables_dir):
    records = feeds.schedule_records(spark, tables_dir)
    current = changelog.current_assignments(tables.assignments(spark, tables_dir))
    legs = current.select(F.explode("legs").alias("leg")).select("leg.flight_id")
    known = legs.join(records.select("flight_id"), "flight_id", "left_semi").count()
    assert records.agg(F.sum("expected_bags")).first()[0] == known


def test_topic_snapshot_is_idempotent(spark, tables_dir):
    snap = feeds.topic_snapshot(spark, tables_dir)
    again = changelog.topic_snapshot(snap)
    assert _sorted(again) == _sorted(snap)
