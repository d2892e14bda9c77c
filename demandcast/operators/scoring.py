"""Forecast scoring and evaluation.

The fixed linear predictor gives every scoring path a value that can be
checked independently of a trained model.  Metrics are computed in one
aggregation; R-squared follows the usual convention for a constant label
(1 if the predictions are exact, else 0).
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.features import FEATURE_COLUMNS

# Weights of the fixed predictor over (pickups, prev_1h, prev_3h_mean, hour, weekday).
FIXED_WEIGHTS = (0.6, 0.25, 0.15, 0.01, 0.02)


def linear_prediction(weights=FIXED_WEIGHTS, columns=FEATURE_COLUMNS) -> Column:
    """Weighted sum of the features, nulls read as 0."""
    terms = [F.lit(w) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
             for w, c in zip(weights, columns)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def regression_metrics(df: DataFrame, label: str = "target", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """n, mae, rmse and r2 of all rows (null metrics when there are none), or of each group that ``by`` names."""
    y, p = F.col(label), F.col(prediction)
    err = y - p
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.max(F.abs(err)).alias("max_err"),
        (F.min(y) == F.max(y)).alias("constant"))
    r2 = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
          .when(F.col("constant"), F.when(F.col("max_err") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("sse") / F.col("sst")))
    return agg.select(*by, "n", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def error_by_zone(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per zone: n, mae, bias (mean p - y), max absolute error."""
    err = F.col(label) - F.col(prediction)
    return (scored.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(-err).alias("bias"), F.max(F.abs(err)).alias("max_abs_error")))


class LinearPredictor:
    """A plain Python row predictor: ``predict(X) = X @ weights``.

    It stands for any object with a ``predict`` method over a feature matrix,
    such as a model trained outside Spark.
    """

    def __init__(self, weights=FIXED_WEIGHTS):
        self.weights = np.asarray(weights, dtype="float64")

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.asarray(features, dtype="float64") @ self.weights


def _dumps_by_value(obj) -> bytes:
    """Pickle ``obj`` with its class definition included, so Python workers can
    load it without the defining module being installed on them."""
    module = sys.modules.get(type(obj).__module__)
    by_value = module is not None and module.__name__ not in ("builtins", "__main__")
    if by_value:
        cloudpickle.register_pickle_by_value(module)
    try:
        return cloudpickle.dumps(obj)
    finally:
        if by_value:
            cloudpickle.unregister_pickle_by_value(module)


def score_with_predictor(df: DataFrame, predictor, columns=FEATURE_COLUMNS,
                         output: str = "predicted") -> DataFrame:
    """Score rows with a Python object's ``predict``, in Arrow batches.

    The object is shipped once per executor as a broadcast variable, and each
    batch of rows becomes one matrix (nulls read as 0), so Python runs once per
    batch, not once per row.  A worker unpickles the object once and reuses it.
    """
    bc = df.sparkSession.sparkContext.broadcast(_dumps_by_value(predictor))
    loaded = {}

    @F.pandas_udf("double")
    def _predict(features: pd.DataFrame) -> pd.Series:
        if "model" not in loaded:
            loaded["model"] = pickle.loads(bc.value)
        matrix = features.astype("float64").fillna(0.0).to_numpy()
        return pd.Series(np.asarray(loaded["model"].predict(matrix), dtype="float64"))

    packed = F.struct(*[F.col(c).cast("double").alias(c) for c in columns])
    return df.withColumn(output, _predict(packed))


#: Rows within which a feature's values are shuffled, and how many shuffled rows each such group scores at least.
SHUFFLE_ROWS, SHUFFLED_SCORES = 1000, 65_536


def permutation_importance(rows: DataFrame, predictor, columns=FEATURE_COLUMNS, label: str = "target") -> DataFrame:
    """How much a predictor's mean absolute error grows when one feature's values are shuffled among the rows.

    Returns feature, n, mae, shuffled_mae and importance, their difference; all but the feature are null
    without rows. Rows are dealt into groups by a hash of their content and shuffled within them by
    turning the column round, many times for a small group, so the result doesn't depend on
    their order and no task holds all of them. Nulls are read as 0. ``rows`` must be distinct.
    """
    spark, names = rows.sparkSession, list(columns)
    bc = spark.sparkContext.broadcast(_dumps_by_value(predictor))
    content = F.xxhash64(*sorted(rows.columns))
    groups = F.greatest(F.ceil(rows.select(F.count(F.lit(1))).scalar() / SHUFFLE_ROWS), F.lit(1))
    dealt = rows.select(F.pmod(content, groups).alias("_group"), content.alias("_order"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names], F.col(label).alias("_label"))

    def errors(group: pd.DataFrame) -> pd.DataFrame:
        model = pickle.loads(bc.value)
        group = group.sort_values(["_order", *names, "_label"])
        matrix, labels, n = group[names].to_numpy("float64"), group["_label"].to_numpy("float64"), len(group)
        error = np.abs(np.asarray(model.predict(matrix), dtype="float64") - labels)
        turns = np.random.default_rng(n).permutation(n)[:max(1, -(-SHUFFLED_SCORES // n))]
        out = []
        for k, name in enumerate(names):
            grown = 0.0
            for turn in turns:
                shuffled = matrix.copy()
                shuffled[:, k] = np.roll(matrix[:, k], turn)
                grown += (np.abs(np.asarray(model.predict(shuffled), dtype="float64") - labels) - error).sum()
            out.append((name, n, error.sum(), grown / len(turns)))
        return pd.DataFrame(out, columns=["feature", "n", "error", "grown"])

    parts = dealt.groupBy("_group").applyInPandas(errors, "feature string, n long, error double, grown double")
    sums = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", "error", "grown")])
    importance = F.col("grown") / F.col("n")
    mae = F.col("error") / F.col("n")
    return spark.createDataFrame([(name,) for name in names], "feature string").join(sums, "feature", "left").select(
        "feature", "n", mae.alias("mae"), (mae + importance).alias("shuffled_mae"), importance.alias("importance"))
