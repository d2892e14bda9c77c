"""Results do not depend on input row order or partitioning, and counts add up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandcast.functions.calendar import parse_local_time
from demandcast.operators import demand, features, grid, validation
from demandcast.sources.tables import load_grid, read_table
from support import data_root, sf_dir


def _zone_hours(trips):
    timed = trips.withColumn("pickup_datetime", parse_local_time("pickup_datetime"))
    return demand.zone_hour_counts(grid.assign_data_grid(timed))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_and_partitioning_do_not_matter(spark):
    trips = read_table(spark, sf_dir("0.01"), "trips")
    shuffled = trips.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a, b = _zone_hours(trips.coalesce(1)), _zone_hours(shuffled)
    assert _same(a, b)
    assert _same(features.lag_features(a), features.lag_features(b.repartition(5)))
    rows_a = features.positional_split(features.training_rows(a))
    rows_b = features.positional_split(features.training_rows(b.repartition(3, F.rand(1))))
    assert _same(rows_a, rows_b)


def test_zone_hour_counts_add_up(spark):
    trips = read_table(spark, sf_dir("0.01"), "trips")
    counts = _zone_hours(trips)
    timed = trips.where(parse_local_time("pickup_datetime").isNotNull()
                        & ~F.isnan("pickup_latitude") & ~F.isnan("pickup_longitude")
                        & F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    assert counts.agg(F.sum("pickups")).first()[0] == timed.count()


def test_split_laws(spark):
    data = sf_dir("0.01")
    box = load_grid(spark, data)
    zone_hour = demand.zone_hour_counts(grid.assign_data_grid(
        validation.validate_trips(read_table(spark, data, "trips"), box)))
    rows = features.positional_split(features.training_rows(zone_hour)).collect()
    n = len(rows)
    train = [r for r in rows if r.split == "train"]
    assert len(train) == int(0.8 * n)
    last_train = max((r.zone_id, r.hour_ts) for r in train)
    assert all((r.zone_id, r.hour_ts) > last_train for r in rows if r.split == "test")


def test_dedup_is_idempotent(spark):
    trips = read_table(spark, os.path.join(data_root(), "odd"), "trips")
    once = validation.dedup_trips(trips)
    assert _same(validation.dedup_trips(once), once)
    assert once.count() == trips.distinct().count()
