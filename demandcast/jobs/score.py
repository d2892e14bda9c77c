"""Batch scoring job: forecast next-hour pickups for every zone-hour row.

Loads a saved forecaster, rebuilds the lag features of every zone-hour row
(including each zone's last row, which has no label) and writes the features
with ``predicted_next_hour_pickups`` as a headed CSV folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import features, models
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType()), T.StructField("hour_ts", T.TimestampNTZType()),
    T.StructField("pickups", T.LongType()), T.StructField("prev_1h", T.DoubleType()),
    T.StructField("prev_3h_mean", T.DoubleType()), T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("predicted_next_hour_pickups", T.DoubleType())])


def score(zone_hour: DataFrame, model) -> DataFrame:
    """Lag features of every zone-hour row with the model's forecast."""
    return models.predict(model, features.lag_features(zone_hour), "predicted_next_hour_pickups")


def run(spark: SparkSession, zone_hour_path: str, model_path: str, out: str,
        overwrite: bool = False) -> DataFrame:
    """Run the job and return the predictions table as written (an existing
    ``out`` is replaced only with ``overwrite``)."""
    model, _ = models.load(model_path)
    write_headed_csv(score(read_zone_hour(spark, zone_hour_path), model), out, overwrite)
    return read_headed_csv(spark, out, PREDICTIONS_SCHEMA)


def main(argv=None) -> None:
    p = parser("Forecast next-hour pickups for every zone-hour row.")
    p.add_argument("--zone-hour", required=True)
    p.add_argument("--model", required=True, help="folder written by the training job")
    p.add_argument("--out", required=True, help="headed CSV folder for the predictions")
    p.add_argument("--overwrite", action="store_true", help="replace an existing output")
    a = p.parse_args(argv)
    spark = session(a, "batch-scoring")
    run_cli(lambda: print(f"wrote {run(spark, a.zone_hour, a.model, a.out, a.overwrite).count()} "
                          f"predictions to {a.out}"))


if __name__ == "__main__":
    main()
