"""Range job: next-hour forecasts with a range that holds about nine of ten outcomes.

The model is fitted on early hours. How far its forecasts miss is measured on later hours that
it never saw, in units of the square root of the forecast, since busy zones miss by more. Writes
under ``out``: ``model``, ``range`` (its two factors), ``forecast`` and ``coverage``, the share
of test outcomes within their range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import features, models
from demandcast.operators.models import GBT, ForecasterSpec
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv

CALIBRATE_FROM, TEST_FROM = dt.datetime(2022, 1, 18), dt.datetime(2022, 1, 25)
FORECAST_SCHEMA = "zone_id string, hour_ts timestamp_ntz, part string, target double, predicted double, low double, high double"
RANGE_SCHEMA = "low_factor double, high_factor double"


def range_factors(scored: DataFrame, share: float) -> DataFrame:
    """One row: the quantiles of (target - predicted) / sqrt(max(predicted, 1)) that ``share`` of the rows lie between."""
    miss = (F.col("target") - F.col("predicted")) / F.sqrt(F.greatest("predicted", F.lit(1.0)))
    side = round((1 - share) / 2, 12)
    quantile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY miss)")
    return scored.select(miss.alias("miss")).agg(quantile(side).alias("low_factor"),
                                                 quantile(round(1 - side, 12)).alias("high_factor"))


def with_range(scored: DataFrame, low: float | None, high: float | None) -> DataFrame:
    """``scored`` with low and high, null without factors."""
    unit = F.sqrt(F.greatest("predicted", F.lit(1.0)))
    return scored.withColumns({name: F.col("predicted") + F.lit(factor).cast("double") * unit
                               for name, factor in (("low", low), ("high", high))})


def run(spark: SparkSession, zone_hour_path: str, out: str, calibrate_from: dt.datetime = CALIBRATE_FROM,
        test_from: dt.datetime = TEST_FROM, share: float = 0.9, spec: ForecasterSpec = GBT, overwrite: bool = False) -> DataFrame:
    """Run the job and return the forecast table as written."""
    hour = F.col("hour_ts")
    part = F.when(hour < F.lit(calibrate_from), "fit").when(hour >= F.lit(test_from), "test").otherwise("calibrate")
    rows = features.training_rows(read_zone_hour(spark, zone_hour_path)).withColumn("part", part).persist()
    try:
        models.save(models.fit(rows.where("part = 'fit'"), spec), f"{out}/model", spec, overwrite=overwrite)
        model, _ = models.load(f"{out}/model")
        scored = models.predict(model, rows, "predicted")
        write_headed_csv(range_factors(scored.where("part = 'calibrate'"), share), f"{out}/range", overwrite)
        factors = read_headed_csv(spark, f"{out}/range", spark.createDataFrame([], RANGE_SCHEMA).schema).first()
        ranged = with_range(scored, factors.low_factor, factors.high_factor)
        write_headed_csv(ranged.select("zone_id", "hour_ts", "part", "target", "predicted", "low", "high"),
                         f"{out}/forecast", overwrite)
    finally:
        rows.unpersist()
    forecast = read_headed_csv(spark, f"{out}/forecast", spark.createDataFrame([], FORECAST_SCHEMA).schema)
    within = F.col("target").between(F.col("low"), F.col("high")).cast("int")
    write_headed_csv(forecast.where("part = 'test'").agg(F.count("*").alias("n"), F.avg(within).alias("within")),
                     f"{out}/coverage", overwrite)
    return forecast


def main(argv=None) -> None:
    p = parser("Forecast next-hour pickups with a range for each forecast.")
    p.add_argument("--zone-hour", required=True, help="headed zone-hour CSV folder")
    p.add_argument("--out", required=True)
    p.add_argument("--calibrate-from", type=dt.datetime.fromisoformat, default=CALIBRATE_FROM)
    p.add_argument("--test-from", type=dt.datetime.fromisoformat, default=TEST_FROM)
    p.add_argument("--share", type=float, default=0.9, help="share of outcomes that a range should hold")
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "forecast-range")

    def body():
        run(spark, a.zone_hour, a.out, a.calibrate_from, a.test_from, a.share, overwrite=a.overwrite)
        print(spark.read.option("header", True).csv(f"{a.out}/coverage").first().asDict())
    run_cli(body)


if __name__ == "__main__":
    main()
