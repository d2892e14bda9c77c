"""Forecaster queries: fit, predict the hold-out, evaluate, persist, compare, backtest.

Queries over the same data and model settings share one fitted model: the first
fit is saved under the session's checkpoint folder in a model store keyed by
the input files and the settings, and later queries load it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators import features, grid, models, scoring
from demandcast.operators.models import FOREST, GBT, ForecasterSpec
from demandcast.plans import forecast
from demandcast.plans.demand import demand_zone_hours, valid_trips
from demandcast.session import checkpoint_root, scratch_dir
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv
from demandcast.sources.tables import table_path

KEY = ["zone_id", "hour_ts"]
IMPORTANCE_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                                  T.StructField("importance", T.DoubleType()),
                                  T.StructField("rank", T.IntegerType())])
# Boosted trees on clock-hour features (absent hours read as 0 pickups).
CLOCK_GBT = replace(GBT, basis="clock")


def _fingerprint(spark: SparkSession, data_dir: str, spec: ForecasterSpec) -> str:
    """Names the data by path, size and time of every file, and the settings of the model."""
    def state(table):
        # Only the files are listed; without their content column none is opened.
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, table))
                 .select("path", "length", "modificationTime"))
        return str(files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())

    text = json.dumps({"data": [state("trips"), state("grid_spec")], "spec": asdict(spec)}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def grid_bounds_record(spark: SparkSession, data_dir: str) -> dict:
    """Extent of the data-driven grid the zone ids come from (one aggregate row)."""
    return grid.data_bounds(valid_trips(spark, data_dir)).first().asDict()


def split_rows_for(spark: SparkSession, data_dir: str, spec: ForecasterSpec) -> DataFrame:
    """Labelled rows with features and the positional split, on the spec's basis."""
    if spec.basis == "clock":
        rows = (features.clock_features(demand_zone_hours(spark, data_dir))
                .where(F.col("target").isNotNull()))
        return features.positional_split(rows)
    return forecast.split_rows(spark, data_dir)


def stored_model(spark: SparkSession, data_dir: str,
                 spec: ForecasterSpec = GBT, rows: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The model of ``spec`` fitted on the train rows of ``data_dir``, and its path.

    Fitted once and saved in the model store; later calls load it. ``rows`` are the split rows
    of ``data_dir``, if the caller has them already.
    """
    path = f"{checkpoint_root(spark)}/demandcast/models/{spec.kind}-{spec.basis}-" \
           f"{_fingerprint(spark, data_dir, spec)}"
    if models.exists(path):
        return models.load(path)[0], path
    rows = split_rows_for(spark, data_dir, spec) if rows is None else rows
    train = rows.where(F.col("split") == "train")
    model = models.fit(train, spec)
    try:
        models.save(model, path, spec, grid_bounds=grid_bounds_record(spark, data_dir))
    except Exception:
        # an unfinished save of another run is left alone; this fit goes beside it
        path = f"{path}-{uuid.uuid4().hex[:8]}"
        models.save(model, path, spec, grid_bounds=grid_bounds_record(spark, data_dir))
    return model, path


def _test_predictions(spark: SparkSession, data_dir: str, spec: ForecasterSpec, rows: DataFrame | None = None) -> DataFrame:
    rows = split_rows_for(spark, data_dir, spec) if rows is None else rows
    model, _ = stored_model(spark, data_dir, spec, rows)
    return models.predict(model, rows.where(F.col("split") == "test"), "predicted").select(*KEY, "target", "predicted")


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecasts of the hold-out rows (200 trees, depth 6, seed 42)."""
    return _test_predictions(spark, data_dir, GBT)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecasts of the hold-out rows (200 trees, seed 42, all features)."""
    return _test_predictions(spark, data_dir, FOREST)


def gbt_clock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on clock-hour features (absent hours as 0), hold-out forecasts."""
    return _test_predictions(spark, data_dir, CLOCK_GBT)


def evaluate_saved(spark: SparkSession, model_path: str, test: DataFrame) -> DataFrame:
    """Kind, n, mae, rmse and r2 of a saved model on ``test`` rows."""
    model, meta = models.load(model_path)
    scored = models.predict(model, test, "prediction")
    return (scoring.regression_metrics(scored)
            .select(F.lit(meta["spec"]["kind"]).alias("model"), "n", "mae", "rmse", "r2"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the saved boosted-tree forecaster on the hold-out rows."""
    _, path = stored_model(spark, data_dir, GBT)
    return evaluate_saved(spark, path, forecast.test_rows(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees' importance of each feature, normalised and ranked,
    written as a headed CSV table and read back."""
    model, _ = stored_model(spark, data_dir, GBT)
    path = scratch_dir(spark, "importance")
    write_headed_csv(models.importance_frame(spark, model), path, overwrite=True)
    return read_headed_csv(spark, path, IMPORTANCE_SCHEMA)


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model before saving and after loading it back."""
    rows = forecast.split_rows(spark, data_dir)  # the zone-hour table is built once for the fit and the test
    model, _ = stored_model(spark, data_dir, GBT, rows)
    path = f"{scratch_dir(spark, 'model-copy')}/forecaster"
    bounds = grid_bounds_record(spark, data_dir)
    models.save(model, path, GBT, grid_bounds=bounds)
    # saving again replaces the copy this query just made
    models.save(model, path, GBT, grid_bounds=bounds, overwrite=True)
    reloaded, _ = models.load(path)
    test = rows.where(F.col("split") == "test")
    before = models.predict(model, test, "predicted_before")
    both = models.predict(reloaded, before, "predicted_after")
    return both.select(*KEY, "predicted_before", "predicted_after")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, random forest and the two naive baselines on the same hold-out.

    The two fits don't depend on each other, so they run side by side.
    """
    rows = forecast.split_rows(spark, data_dir)  # the zone-hour table is built once for all four

    def tree_metrics(spec):
        scored = _test_predictions(spark, data_dir, spec, rows).withColumnRenamed("predicted", "prediction")
        return scoring.regression_metrics(scored).select(F.lit(spec.kind).alias("model"), "*")

    naive = [forecast.persistence_metrics(rows).select(F.lit("persistence").alias("model"), "*"),
             forecast.mean_metrics(rows).select(F.lit("mean").alias("model"), "*")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        out, forest = pool.map(tree_metrics, (GBT, FOREST))
    for df in (forest, *naive):
        out = out.unionByName(df)
    return out


# Days scored by the walk-forward backtest.
BACKTEST_FIRST_DAY = dt.date(2022, 1, 22)
BACKTEST_LAST_DAY = dt.date(2022, 1, 31)


def walk_forward_backtest(spark: SparkSession, data_dir: str, spec: ForecasterSpec = GBT,
                          first: dt.date = BACKTEST_FIRST_DAY, last: dt.date = BACKTEST_LAST_DAY,
                          parallel: int = 10) -> DataFrame:
    """For each day: fit on all labelled rows before it, score the day.

    The daily fits are independent, so they run as concurrent Spark jobs from a
    small thread pool; each returns one metrics row.
    """
    rows = forecast.training_rows(spark, data_dir).persist()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

    def one_day(day):
        start = F.lit(day.isoformat()).cast("timestamp_ntz")
        test = rows.where(F.to_date("hour_ts") == F.lit(day))
        train = rows.where(F.col("hour_ts") < start)
        n_test = test.count()
        if n_test == 0:
            return None
        n_train = train.count()
        mean_train = train.select(F.avg("target")).first()[0]
        model = models.fit(train, spec)
        scored = models.predict(model, test, "prediction")
        m = scoring.regression_metrics(scored).first()
        base = scoring.regression_metrics(test.withColumn("prediction", F.lit(mean_train))).first()
        return (day, n_train, n_test, m["mae"], m["rmse"], base["mae"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            results = [r for r in pool.map(one_day, days) if r is not None]
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        results, "day date, n_train bigint, n_test bigint, mae double, rmse double, mean_mae double")
