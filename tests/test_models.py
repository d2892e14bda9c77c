"""Forecasters: determinism, persistence, importances and skill against naive baselines.

Checks that depend only on the fitting machinery use a small tree count on a
table with a planted daily pattern; the registered queries run with their full
settings.  Skill is judged at sf0.01: on the smallest set nearly every label is
1, so no model can beat the mean there.
"""

from __future__ import annotations

import datetime as dt
import math
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from demandcast.operators import models
from demandcast.operators.models import GBT
from demandcast.plans import forecast
from demandcast.plans import models as model_plans
from support import sf_dir

SMALL = replace(GBT, trees=10)


@pytest.fixture(scope="module")
def planted(spark):
    """Labelled rows whose next count follows the hour of day."""
    rows = []
    for zone in range(4):
        for h in range(24 * 6):
            t = dt.datetime(2022, 1, 1) + dt.timedelta(hours=h)
            level = 2 + 8 * (7 <= t.hour <= 19) + zone
            rows.append((f"{zone}_0", t, level, float(level), None, t.hour, t.weekday(),
                         float(2 + 8 * (7 <= (t.hour + 1) % 24 <= 19) + zone)))
    return spark.createDataFrame(rows, "zone_id string, hour_ts timestamp_ntz, pickups bigint, "
                                       "prev_1h double, prev_3h_mean double, hour int, weekday int, target double")


def test_same_seed_same_predictions(planted):
    a = models.predict(models.fit(planted, SMALL), planted, "p").select("zone_id", "hour_ts", "p")
    b = models.predict(models.fit(planted, SMALL), planted, "p").select("zone_id", "hour_ts", "p")
    assert a.exceptAll(b).count() == 0


def test_learns_a_planted_pattern(planted):
    scored = models.predict(models.fit(planted, SMALL), planted, "prediction")
    mae = scored.select(F.avg(F.abs(F.col("target") - F.col("prediction")))).first()[0]
    mean = planted.select(F.avg("target")).first()[0]
    spread = planted.select(F.avg(F.abs(F.col("target") - F.lit(mean)))).first()[0]
    assert mae < 0.25 * spread


def test_save_and_load_predict_the_same(planted, tmp_path):
    model = models.fit(planted, SMALL)
    path = str(tmp_path / "m")
    models.save(model, path, SMALL, grid_bounds={"lat_min": 1.0})
    with pytest.raises(Exception):
        models.save(model, path, SMALL, grid_bounds={"lat_min": 1.0})
    models.save(model, path, SMALL, grid_bounds={"lat_min": 1.0}, overwrite=True)
    loaded, meta = models.load(path)
    assert meta["spec"]["kind"] == "gbt" and meta["grid_bounds"] == {"lat_min": 1.0}
    a = models.predict(model, planted, "p")
    b = models.predict(loaded, planted, "p")
    assert a.exceptAll(b).count() == 0


def test_fallback_is_used_only_when_asked(planted):
    broken = replace(GBT, kind="no-such-model")
    with pytest.raises(ValueError):
        models.fit_with_fallback(planted, broken)
    _, used = models.fit_with_fallback(planted, broken, replace(models.FOREST, trees=5))
    assert used.kind == "forest"


@pytest.fixture(scope="module")
def small_data():
    return sf_dir("0.001")


@pytest.fixture(scope="module")
def data():
    return sf_dir("0.01")


def test_gbt_forecast_beats_the_mean(spark, data):
    out = model_plans.gbt_forecast(spark, data).collect()
    split = forecast.split_rows(spark, data)
    mean_train = split.where(F.col("split") == "train").select(F.avg("target")).first()[0]
    assert len(out) == split.where(F.col("split") == "test").count()
    assert all(math.isfinite(r.predicted) for r in out)
    mae = sum(abs(r.target - r.predicted) for r in out) / len(out)
    mean_mae = sum(abs(r.target - mean_train) for r in out) / len(out)
    assert mae < mean_mae


def test_forest_predictions_stay_in_the_label_range(spark, small_data):
    out = model_plans.forest_forecast(spark, small_data).collect()
    train = forecast.split_rows(spark, small_data).where(F.col("split") == "train")
    lo, hi = train.select(F.min("target"), F.max("target")).first()
    assert all(lo <= r.predicted <= hi for r in out)


def test_importances_rank_and_sum_to_one(spark, small_data):
    rows = model_plans.feature_importance(spark, small_data).collect()
    assert sorted(r.feature for r in rows) == sorted(forecast.features.FEATURE_COLUMNS)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]
    assert all(a.importance >= b.importance for a, b in zip(ranked, ranked[1:]))


def test_model_persistence_query(spark, small_data):
    rows = model_plans.model_persistence(spark, small_data).collect()
    assert rows and all(r.predicted_before == r.predicted_after for r in rows)


def test_model_persistence_builds_its_rows_once(spark, small_data, monkeypatch):
    built, build = [], forecast.demand_zone_hours
    monkeypatch.setattr(forecast, "demand_zone_hours", lambda *a: built.append(a) or build(*a))
    monkeypatch.setattr(model_plans, "GBT", replace(GBT, trees=2, depth=2))
    rows = model_plans.model_persistence(spark, small_data).collect()
    assert len(built) == 1 and rows and all(r.predicted_before == r.predicted_after for r in rows)


def test_holdout_metrics_match_recomputed(spark, small_data):
    m = model_plans.holdout_metrics(spark, small_data).first()
    preds = model_plans.gbt_forecast(spark, small_data).collect()
    assert m.model == "gbt" and m.n == len(preds)
    assert m.mae == pytest.approx(sum(abs(r.target - r.predicted) for r in preds) / len(preds))


def test_model_comparison(spark, data):
    rows = {r.model: r for r in model_plans.model_comparison(spark, data).collect()}
    assert set(rows) == {"gbt", "forest", "persistence", "mean"}
    assert rows["persistence"].asDict() | {"model": None} == \
        forecast.persistence_baseline_metrics(spark, data).first().asDict() | {"model": None}
    assert rows["gbt"].mae < rows["mean"].mae and rows["forest"].mae < rows["mean"].mae


def test_compared_models_are_fitted_side_by_side(spark, small_data, monkeypatch):
    together, fit = threading.Barrier(2, timeout=60), models.fit
    monkeypatch.setattr(models, "fit", lambda *a: together.wait() >= 0 and fit(*a))
    for kind in ("GBT", "FOREST"):
        monkeypatch.setattr(model_plans, kind, replace(getattr(models, kind), trees=3, depth=2))
    got = model_plans.model_comparison(spark, small_data).collect()
    assert sorted(r.model for r in got) == ["forest", "gbt", "mean", "persistence"]


def test_gbt_clock_forecast_beats_the_mean(spark, data):
    out = model_plans.gbt_clock_forecast(spark, data).collect()
    spec = replace(GBT, basis="clock")
    split = model_plans.split_rows_for(spark, data, spec)
    mean_train = split.where(F.col("split") == "train").select(F.avg("target")).first()[0]
    assert len(out) == split.where(F.col("split") == "test").count()
    mae = sum(abs(r.target - r.predicted) for r in out) / len(out)
    assert mae < sum(abs(r.target - mean_train) for r in out) / len(out)


def test_walk_forward_counts(spark, small_data):
    from support import duck
    rows = {r.day: r for r in model_plans.walk_forward_backtest(spark, small_data).collect()}
    con = duck(small_data)
    want = con.execute(f"""
        SELECT d::DATE AS day,
               (SELECT count(*) FROM ({forecast.TRAINING_ROWS_SQL}) WHERE hour_ts < d) AS n_train,
               (SELECT count(*) FROM ({forecast.TRAINING_ROWS_SQL}) WHERE hour_ts::DATE = d::DATE) AS n_test
        FROM (SELECT unnest(generate_series(TIMESTAMP '2022-01-22', TIMESTAMP '2022-01-31', INTERVAL 1 DAY)) AS d)
    """).fetchall()
    want = {day: (n_train, n_test) for day, n_train, n_test in want if n_test > 0}
    assert {d: (r.n_train, r.n_test) for d, r in rows.items()} == want
    assert all(math.isfinite(r.mae) and r.rmse >= r.mae for r in rows.values())


def test_stream_zone_scores_use_the_clock_model(spark, data):
    from demandcast.plans import stream
    scored = stream.stream_zone_scores(spark, data)
    model, _ = model_plans.stored_model(spark, data, model_plans.CLOCK_GBT)
    again = models.predict(model, scored, "again")
    rows = again.collect()
    assert rows and all(r.again == r.predicted_next_hour_pickups for r in rows)
    assert scored.count() == stream.stream_zone_features(spark, data).count()


def test_stored_models_follow_the_files(spark, tmp_path):
    for table in ("trips", "grid_spec"):
        spark.range(3).write.parquet(f"{tmp_path}/{table}.parquet")
    before = model_plans._fingerprint(spark, str(tmp_path), GBT)
    assert model_plans._fingerprint(spark, str(tmp_path), GBT) == before
    assert model_plans._fingerprint(spark, str(tmp_path), replace(GBT, depth=3)) != before
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/trips.parquet")
    assert model_plans._fingerprint(spark, str(tmp_path), GBT) != before
