"""Feature, split and fixed-predictor scoring queries over the zone-hour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import features, scoring
from demandcast.plans.demand import demand_zone_hours
from demandcast.plans.demand import ZONE_HOUR_SQL


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(demand_zone_hours(spark, data_dir))


def lag_features_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features_carry_over(demand_zone_hours(spark, data_dir))


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.clock_features(demand_zone_hours(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_rows(demand_zone_hours(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with features and the positional train/test split."""
    return features.positional_split(training_rows(spark, data_dir))


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("zone_id", "hour_ts", "target", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return (features.time_split(training_rows(spark, data_dir))
            .select("zone_id", "hour_ts", "target", "split"))


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == "test")


def _fixed_scored(df: DataFrame, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, scoring.linear_prediction())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of the fixed predictor on the hold-out rows."""
    return scoring.regression_metrics(_fixed_scored(test_rows(spark, data_dir)))


def validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out actual/predicted pairs with the label's range."""
    test = test_rows(spark, data_dir)
    lo = test.select(F.min("target")).scalar()
    hi = test.select(F.max("target")).scalar()
    return _fixed_scored(test, "predicted").select(
        "zone_id", "hour_ts", F.col("target").alias("actual"), "predicted",
        lo.alias("actual_min"), hi.alias("actual_max"))


def linear_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone-hour row with its features and the fixed predictor's forecast."""
    return _fixed_scored(lag_features(spark, data_dir), "predicted_next_hour_pickups")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: actual pickups and the sum of forecasts made in that hour."""
    scored = linear_batch_scores(spark, data_dir)
    return (scored.groupBy("hour_ts")
            .agg(F.sum("pickups").cast("bigint").alias("actual"),
                 F.sum("predicted_next_hour_pickups").alias("predicted")))


def udf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a plain Python predictor object applied in Arrow batches."""
    scored = scoring.score_with_predictor(lag_features(spark, data_dir), scoring.LinearPredictor())
    return scored.select("zone_id", "hour_ts", "predicted")


def forecast_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed predictor error per zone over all labelled rows."""
    return scoring.error_by_zone(_fixed_scored(training_rows(spark, data_dir)))


def persistence_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of 'next count equals this count' on the hold-out rows."""
    return persistence_metrics(split_rows(spark, data_dir))


def persistence_metrics(rows: DataFrame) -> DataFrame:
    test = rows.where(F.col("split") == "test").withColumn("prediction", F.col("pickups").cast("double"))
    return scoring.regression_metrics(test)


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the constant 'mean training label' forecast on the hold-out rows."""
    return mean_metrics(split_rows(spark, data_dir))


def mean_metrics(rows: DataFrame) -> DataFrame:
    mean_train = rows.where(F.col("split") == "train").select(F.avg("target")).scalar()
    test = rows.where(F.col("split") == "test").withColumn("prediction", mean_train)
    return scoring.regression_metrics(test)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fixed predictor's hold-out error grows when each feature is shuffled."""
    rows = test_rows(spark, data_dir).select("zone_id", "hour_ts", *features.FEATURE_COLUMNS, "target")
    return scoring.permutation_importance(rows, scoring.LinearPredictor())


# --- reference SQL -------------------------------------------------------------------
# Plain SQL (DuckDB dialect) stating what each query of the same name returns.


_CAL = "hour(hour_ts)::INT AS hour, (isodow(hour_ts) - 1)::INT AS weekday"

LAG_FEATURES_SQL = f"""
SELECT zone_id, hour_ts, pickups,
       coalesce(lag(pickups) OVER w, 0)::DOUBLE AS prev_1h,
       avg(pickups) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev_3h_mean, {_CAL}
FROM ({ZONE_HOUR_SQL}) WINDOW w AS (PARTITION BY zone_id ORDER BY hour_ts)"""

LAG_FEATURES_CARRY_OVER_SQL = f"""
WITH l AS (SELECT *, (lag(pickups) OVER (PARTITION BY zone_id ORDER BY hour_ts))::DOUBLE AS lagged
           FROM ({ZONE_HOUR_SQL}))
SELECT zone_id, hour_ts, pickups, coalesce(lagged, 0) AS prev_1h,
       avg(lagged) OVER (ORDER BY zone_id, hour_ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS prev_3h_mean,
       {_CAL}
FROM l"""

CLOCK_FEATURES_SQL = f"""
WITH zh AS ({ZONE_HOUR_SQL})
SELECT a.zone_id, a.hour_ts, a.pickups, coalesce(p1.pickups, 0)::DOUBLE AS prev_1h,
       CASE WHEN p1.pickups IS NULL AND p2.pickups IS NULL AND p3.pickups IS NULL THEN NULL
            ELSE (coalesce(p1.pickups, 0) + coalesce(p2.pickups, 0) + coalesce(p3.pickups, 0)) / 3.0
       END AS prev_3h_mean,
       hour(a.hour_ts)::INT AS hour, (isodow(a.hour_ts) - 1)::INT AS weekday,
       CASE WHEN a.hour_ts + INTERVAL 1 HOUR > (SELECT max(hour_ts) FROM zh) THEN NULL
            ELSE coalesce(n1.pickups, 0) END::DOUBLE AS target
FROM zh a
LEFT JOIN zh p1 ON p1.zone_id = a.zone_id AND p1.hour_ts = a.hour_ts - INTERVAL 1 HOUR
LEFT JOIN zh p2 ON p2.zone_id = a.zone_id AND p2.hour_ts = a.hour_ts - INTERVAL 2 HOUR
LEFT JOIN zh p3 ON p3.zone_id = a.zone_id AND p3.hour_ts = a.hour_ts - INTERVAL 3 HOUR
LEFT JOIN zh n1 ON n1.zone_id = a.zone_id AND n1.hour_ts = a.hour_ts + INTERVAL 1 HOUR"""

TRAINING_ROWS_SQL = f"""
SELECT * FROM (
  SELECT zone_id, hour_ts, pickups,
         coalesce(lag(pickups) OVER w, 0)::DOUBLE AS prev_1h,
         avg(pickups) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev_3h_mean, {_CAL},
         (lead(pickups) OVER w)::DOUBLE AS target
  FROM ({ZONE_HOUR_SQL}) WINDOW w AS (PARTITION BY zone_id ORDER BY hour_ts))
WHERE target IS NOT NULL"""

SPLIT_ROWS_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (ORDER BY zone_id, hour_ts) <= floor(0.8 * count(*) OVER ())
               THEN 'train' ELSE 'test' END AS split
FROM ({TRAINING_ROWS_SQL})"""

POSITIONAL_SPLIT_SQL = f"SELECT zone_id, hour_ts, target, split FROM ({SPLIT_ROWS_SQL})"

TIME_SPLIT_SQL = f"""
SELECT zone_id, hour_ts, target,
       CASE WHEN hour_ts < TIMESTAMP '2022-01-25 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM ({TRAINING_ROWS_SQL})"""

_P = ("0.6 * pickups + 0.25 * prev_1h + 0.15 * coalesce(prev_3h_mean, 0) "
      "+ 0.01 * hour + 0.02 * weekday")

_TEST_SQL = f"SELECT *, {_P} AS p FROM ({SPLIT_ROWS_SQL}) WHERE split = 'test'"


def _metrics_sql(rows: str, y: str = "target", p: str = "p") -> str:
    return f"""
SELECT count(*) AS n, avg(abs({y} - {p})) AS mae, sqrt(avg(({y} - {p}) ^ 2)) AS rmse,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN max({y}) = min({y}) THEN CASE WHEN max(abs({y} - {p})) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(({y} - {p}) ^ 2) / sum(({y} - ym) ^ 2) END AS r2
FROM (SELECT *, avg({y}) OVER () AS ym FROM ({rows}))"""


REGRESSION_METRICS_SQL = _metrics_sql(_TEST_SQL)

PERSISTENCE_BASELINE_METRICS_SQL = _metrics_sql(_TEST_SQL, p="pickups")

MEAN_BASELINE_METRICS_SQL = _metrics_sql(
    f"SELECT *, (SELECT avg(target) FROM ({SPLIT_ROWS_SQL}) WHERE split = 'train') AS m "
    f"FROM ({SPLIT_ROWS_SQL}) WHERE split = 'test'", p="m")

VALIDATION_PAIRS_SQL = f"""
SELECT zone_id, hour_ts, target AS actual, p AS predicted,
       min(target) OVER () AS actual_min, max(target) OVER () AS actual_max
FROM ({_TEST_SQL})"""

LINEAR_BATCH_SCORES_SQL = f"SELECT *, {_P} AS predicted_next_hour_pickups FROM ({LAG_FEATURES_SQL})"

ACTUAL_VS_PREDICTED_SQL = f"""
SELECT hour_ts, sum(pickups)::BIGINT AS actual, sum(predicted_next_hour_pickups) AS predicted
FROM ({LINEAR_BATCH_SCORES_SQL}) GROUP BY 1"""

UDF_SCORES_SQL = f"SELECT zone_id, hour_ts, {_P} AS predicted FROM ({LAG_FEATURES_SQL})"

FORECAST_ERROR_BY_ZONE_SQL = f"""
SELECT zone_id, count(*) AS n, avg(abs(target - p)) AS mae, avg(p - target) AS bias,
       max(abs(target - p)) AS max_abs_error
FROM (SELECT *, {_P} AS p FROM ({TRAINING_ROWS_SQL})) GROUP BY 1"""
