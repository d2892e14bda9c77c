"""Day-ahead forecasts, choice of depth, forecast ranges and shuffled importance."""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.jobs import day_ahead, forecast_range, tune
from demandcast.operators import features, models, scoring
from demandcast.operators.models import GBT
from demandcast.plans import demand
from demandcast.sources.csv_files import write_headed_csv
from support import sf_dir

SMALL = replace(GBT, trees=5)


@pytest.fixture(scope="module")
def zone_hour(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("counts") / "zone_hour")
    write_headed_csv(demand.demand_zone_hours(spark, sf_dir("0.01")), path)
    return path


def test_day_ahead_ignores_what_comes_later(spark, tmp_path):
    data, out, origin = sf_dir("0.01"), str(tmp_path), dt.datetime(2022, 1, 31)
    day_ahead.main(["--trips", f"{data}/trips.parquet", "--grid-spec", f"{data}/grid_spec.parquet", "--out", f"{out}/all",
                    "--origin", origin.isoformat()])
    got = spark.read.schema(day_ahead.FORECAST_SCHEMA).option("header", True).csv(f"{out}/all/forecast")
    zones = got.select("zone_id").distinct().count()
    assert got.count() == 24 * zones and got.where("not predicted_pickups >= 0 or isnan(predicted_pickups)").count() == 0
    assert got.where(F.col("hour_ts") != F.lit(origin) + F.make_dt_interval(hours=F.col("horizon") - 1)).count() == 0

    spark.read.parquet(f"{data}/trips.parquet").where("not pickup_datetime >= '2022-01-31'").write.parquet(f"{out}/trips")
    again = day_ahead.run(spark, f"{out}/trips", f"{data}/grid_spec.parquet", f"{out}/early", origin)
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()

    known = spark.read.parquet(f"{out}/all/zone_hour").groupBy("zone_id").agg((F.sum("pickups") / 720).alias("mean"))
    full = day_ahead.run(spark, f"{data}/trips.parquet", f"{data}/grid_spec.parquet", f"{out}/next", dt.datetime(2022, 2, 1))
    assert full.count() >= got.count()
    counts = spark.read.parquet(f"{out}/next/zone_hour")
    both = got.join(counts, ["zone_id", "hour_ts"], "left").fillna(0, ["pickups"]).join(known, "zone_id")
    error = lambda c: F.sqrt(F.avg((F.col("pickups") - F.col(c)) ** 2))
    ours, mean = both.select(error("predicted_pickups"), error("mean")).first()
    assert ours < mean


def test_day_ahead_without_trips_or_with_one_day(spark, tmp_path):
    data, out = sf_dir("0.001"), str(tmp_path)
    run = lambda name, origin: day_ahead.run(spark, f"{data}/trips.parquet", f"{data}/grid_spec.parquet", f"{out}/{name}", origin)
    assert run("none", dt.datetime(2022, 1, 1)).count() == 0
    assert run("one", dt.datetime(2022, 1, 2)).where("predicted_pickups >= 0").count() % 24 == 0
    with pytest.raises(ValueError, match="whole hour"):
        run("half", dt.datetime(2022, 1, 2, 0, 30))


def test_depth_is_chosen_on_later_training_rows(spark, zone_hour, tmp_path):
    cutoff = dt.datetime(2022, 1, 20)
    table = tune.run(spark, zone_hour, str(tmp_path / "t"), (2, 4), cutoff, SMALL).collect()
    rows = features.positional_split(features.training_rows(tune.read_zone_hour(spark, zone_hour)))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    n_fit = train.where(F.col("hour_ts") < F.lit(cutoff)).count()
    assert {(r.n_fit, r.n_valid) for r in table} == {(n_fit, train.count() - n_fit)}
    best = min(table, key=lambda r: (r.valid_mae, r.depth))
    assert [r.depth for r in table if r.chosen] == [best.depth] and sum(r.test_mae is not None for r in table) == 1
    model, meta = models.load(str(tmp_path / "t" / "model"))
    assert meta["spec"]["depth"] == best.depth
    again = scoring.regression_metrics(models.predict(model, test, "prediction")).first()["mae"]
    assert best.test_mae == pytest.approx(again)


def test_depths_are_refitted_while_they_are_judged(spark, zone_hour, tmp_path, monkeypatch):
    together, fit = threading.Barrier(4, timeout=60), models.fit
    monkeypatch.setattr(models, "fit", lambda *a: together.wait() >= 0 and fit(*a))
    table = tune.run(spark, zone_hour, str(tmp_path / "t"), (1, 2), dt.datetime(2022, 1, 15), replace(GBT, trees=2)).collect()
    assert sum(r.chosen for r in table) == 1


def test_range_is_set_on_unseen_hours(spark, zone_hour, tmp_path):
    out = str(tmp_path / "r")
    got = forecast_range.run(spark, zone_hour, out, spec=SMALL).toPandas()
    assert set(got.part) == {"fit", "calibrate", "test"}
    unit = np.sqrt(np.maximum(got.predicted, 1))
    held = got[got.part == "calibrate"]
    miss = np.sort((held.target - held.predicted) / unit[held.index])
    low, high = miss[int(np.ceil(0.05 * len(miss))) - 1], miss[int(np.ceil(0.95 * len(miss))) - 1]
    assert np.allclose(got.low, got.predicted + low * unit) and np.allclose(got.high, got.predicted + high * unit)
    test = got[got.part == "test"]
    assert ((test.target >= test.low) & (test.target <= test.high)).mean() > 0.85
    late = forecast_range.run(spark, zone_hour, f"{out}2", dt.datetime(2022, 1, 25), spec=replace(SMALL, trees=1))
    assert late.where("low is not null or high is not null").count() == 0


def test_importance_equals_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = [(f"{k}", *map(float, draw.integers(0, 9, 3)), 7.0, float(draw.integers(0, 9))) for k in range(60)]
    df = spark.createDataFrame(rows, "zone_id string, a double, b double, c double, d double, target double")
    predictor = scoring.LinearPredictor([0.5, 0.0, -1.0, 2.0])
    got = {r.feature: r for r in scoring.permutation_importance(df, predictor, "abcd").collect()}
    x, y = np.array([r[1:5] for r in rows]), np.array([r[5] for r in rows])
    mae = np.abs(predictor.predict(x) - y).mean()
    for k, name in enumerate("abcd"):
        swapped = np.repeat(x[:, None], len(x), axis=1)
        swapped[:, :, k] = x[:, k]
        want = np.abs(swapped @ predictor.weights - y[:, None]).mean()
        assert (got[name].n, got[name].mae, got[name].shuffled_mae) == (60, pytest.approx(mae), pytest.approx(want))
    assert got["b"].importance == got["d"].importance == 0
    again = scoring.permutation_importance(df.orderBy(F.desc("a")).repartition(3), predictor, "abcd")
    assert {r.feature: r.importance for r in again.collect()} == {k: pytest.approx(r.importance) for k, r in got.items()}
    none = scoring.permutation_importance(df.where("false"), predictor, "abcd").collect()
    assert len(none) == 4 and all(r.mae is None and r.n is None for r in none)
