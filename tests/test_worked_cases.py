"""Small hand-worked cases: bin edges, lag features, splits, weekdays, metrics, distance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.geo import haversine_km, with_edge_bin
from demandcast.operators import demand, features, grid, scoring


def ts(day, hour):
    return dt.datetime(2022, 1, day, hour)


def test_bins_are_closed_on_the_right(spark):
    xs = [0.0, 1.0, 1.5, 2.0, 19.0, 19.5, 20.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    out = with_edge_bin(df, "b", F.col("x"), 0.0, 20.0, 20).collect()
    assert [r.b for r in out] == [0, 0, 1, 1, 18, 19, 19, None]


def test_bins_match_edge_counting_for_many_values(spark):
    # every value on and between the edges of an awkward extent
    lo, hi, n = 40.55, 40.92, 20
    w = (hi - lo) / n
    xs = [lo + i * w + d for i in range(n + 1) for d in (-1e-12, 0.0, 1e-12)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.b for r in with_edge_bin(df, "b", F.col("x"), lo, hi, n).collect()]
    want = [sum(1 for i in range(1, n) if x > lo + i * ((hi - lo) / n)) for x in xs]
    assert got == want


def test_counting_leaves_no_filter_on_the_zone(spark):
    trips = [(ts(1, 0), 0.0, 0.0), (ts(1, 0), 0.1, 0.1), (ts(1, 1), 9.0, 9.0), (ts(1, 1), None, 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double")
    zoned = grid.assign_data_grid(df, {"lat_min": 0.0, "lat_max": 9.0, "lon_min": 0.0, "lon_max": 9.0})
    counts = demand.zone_hour_counts(zoned)
    assert {tuple(r) for r in counts.collect()} == {("0_0", ts(1, 0), 2), ("19_19", ts(1, 1), 1)}
    filters = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("ceil" in line.lower() for line in filters)


# A zone-hour table with a gap in time, a one-row zone, and zones whose text
# order differs from their numeric order.
ZONE_HOURS = [
    ("0_0", ts(1, 0), 2), ("0_0", ts(1, 1), 4), ("0_0", ts(1, 2), 6), ("0_0", ts(1, 5), 8),
    ("10_0", ts(2, 0), 5),
    ("1_0", ts(3, 0), 10), ("1_0", ts(3, 1), 20), ("1_0", ts(3, 2), 30),
    ("2_0", ts(3, 0), 1), ("2_0", ts(3, 1), 3),
]


@pytest.fixture()
def zone_hours(spark):
    return spark.createDataFrame(ZONE_HOURS, "zone_id string, hour_ts timestamp_ntz, pickups bigint")


def _by_key(df, col):
    return {(r.zone_id, r.hour_ts): r[col] for r in df.collect()}


def test_lag_features_per_zone(zone_hours):
    out = features.lag_features(zone_hours)
    prev = _by_key(out, "prev_1h")
    mean = _by_key(out, "prev_3h_mean")
    assert [prev[("0_0", ts(1, h))] for h in (0, 1, 2, 5)] == [0, 2, 4, 6]
    assert [mean[("0_0", ts(1, h))] for h in (0, 1, 2, 5)] == [None, 2, 3, 4]
    assert mean[("10_0", ts(2, 0))] is None
    assert mean[("1_0", ts(3, 1))] == 10 and mean[("1_0", ts(3, 2))] == 15


def test_lag_features_carry_over_crosses_zones(zone_hours):
    mean = _by_key(features.lag_features_carry_over(zone_hours), "prev_3h_mean")
    assert mean[("10_0", ts(2, 0))] == 5
    assert mean[("1_0", ts(3, 0))] == 6
    assert mean[("2_0", ts(3, 0))] == 15
    assert mean[("2_0", ts(3, 1))] == 10.5
    assert mean[("0_0", ts(1, 5))] == 4


def test_clock_features(zone_hours):
    out = features.clock_features(zone_hours)
    target = _by_key(out, "target")
    assert target[("0_0", ts(1, 2))] == 0
    assert _by_key(out, "prev_1h")[("0_0", ts(1, 5))] == 0
    assert _by_key(out, "prev_3h_mean")[("0_0", ts(1, 5))] == 2
    # the latest hour of the whole input has no label
    assert target[("1_0", ts(3, 2))] is None


def test_training_rows_and_positional_split(zone_hours):
    rows = features.training_rows(zone_hours)
    assert rows.count() == len(ZONE_HOURS) - 4
    split = {(r.zone_id, r.hour_ts): r.split for r in features.positional_split(rows).collect()}
    assert split == {("0_0", ts(1, 0)): "train", ("0_0", ts(1, 1)): "train",
                     ("0_0", ts(1, 2)): "train", ("1_0", ts(3, 0)): "train",
                     ("1_0", ts(3, 1)): "test", ("2_0", ts(3, 0)): "test"}


def test_weekday_numbering(spark):
    from demandcast.functions.calendar import batch_weekday, day_name, stream_weekday
    df = spark.createDataFrame([(ts(d, 0),) for d in (1, 2, 3)], "t timestamp_ntz")
    got = [tuple(r) for r in df.select(day_name("t"), batch_weekday("t"), stream_weekday("t")).collect()]
    assert got == [("Saturday", 5, 7), ("Sunday", 6, 1), ("Monday", 0, 2)]


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)], "target double, prediction double")
    r = scoring.regression_metrics(df).first()
    assert (r.n, r.mae, r.rmse) == (4, 0.625, 0.75)
    assert r.r2 == pytest.approx(0.55)


def test_r2_for_constant_labels(spark):
    exact = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "target double, prediction double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "target double, prediction double")
    none = spark.createDataFrame([], "target double, prediction double")
    assert scoring.regression_metrics(exact).first().r2 == 1.0
    assert scoring.regression_metrics(off).first().r2 == 0.0
    r = scoring.regression_metrics(none).first()
    assert r.n == 0 and r.mae is None and r.r2 is None


def test_distance_examples(spark):
    pairs = [(40.55, -74.15, 40.92, -73.70), (40.70, -74.00, 40.71, -74.00), (40.70, -74.00, 40.70, -74.00)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got == pytest.approx([55.948462, 1.111949, 0.0], abs=1e-6)


def test_python_predictor_is_shipped_by_value(spark, zone_hours):
    lagged = features.lag_features(zone_hours)
    scored = scoring.score_with_predictor(lagged, scoring.LinearPredictor())
    want = lagged.withColumn("want", scoring.linear_prediction())
    rows = scored.join(want.select("zone_id", "hour_ts", "want"), ["zone_id", "hour_ts"]).collect()
    assert len(rows) == len(ZONE_HOURS)
    assert all(r.predicted == pytest.approx(r.want) for r in rows)


def test_r2_of_equal_labels(spark):
    from demandcast.operators.scoring import regression_metrics

    rows = spark.range(196, numPartitions=4).selectExpr("1.0D as target", "1.0D + id % 2 as prediction")
    assert regression_metrics(rows).first().r2 == 0.0
    assert regression_metrics(rows.selectExpr("target", "target as prediction")).first().r2 == 1.0
