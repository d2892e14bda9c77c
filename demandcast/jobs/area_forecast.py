"""Area forecast job: next-hour pickups for named areas instead of grid cells.

Reads raw trips and the areas' borders, counts pickups per area and hour, fits the forecaster
on the first 80% of the labelled rows by area and hour, and writes under ``out``: ``area_hour``
(the counts), ``model``, ``metrics`` on the other rows and ``predictions`` for every area and
hour (headed CSV).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import areas, features, models, scoring, validation
from demandcast.operators.models import GBT
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv, write_mode
from demandcast.sources.tables import load_grid_at

PREDICTIONS_SCHEMA = ("area_id long, area_name string, borough string, hour_ts timestamp_ntz, pickups long, prev_1h double, "
                      "prev_3h_mean double, hour int, weekday int, predicted_next_hour_pickups double")


def run(spark: SparkSession, trips_path: str, grid_spec_path: str, areas_path: str, out: str, grid_id: int = 1,
        trees: int | None = None, overwrite: bool = False) -> DataFrame:
    """Run the job and return the predictions as written, one row per area and hour with pickups.

    Without labelled rows to train on there is no model and no prediction.
    """
    box = load_grid_at(spark, grid_spec_path, grid_id)
    trips = validation.valid_pickups(spark.read.parquet(trips_path), box)
    (areas.area_hour_counts(trips, spark.read.parquet(areas_path), box)
     .write.mode(write_mode(overwrite)).parquet(f"{out}/area_hour"))
    counts = spark.read.parquet(f"{out}/area_hour")
    # An area takes the place of a zone. Its id stays a number, so areas are ordered by number.
    zones = counts.withColumnRenamed("area_id", "zone_id")
    split = features.positional_split(features.training_rows(zones)).persist()
    schema = spark.createDataFrame([], PREDICTIONS_SCHEMA).schema
    try:
        train = split.where("split = 'train'")
        if not train.take(1):
            return spark.createDataFrame([], schema)
        spec = replace(GBT, trees=trees) if trees else GBT
        models.save(models.fit(train, spec), f"{out}/model", spec, overwrite=overwrite)
        model, _ = models.load(f"{out}/model")
        held_out = models.predict(model, split.where("split = 'test'"), "prediction")
        write_headed_csv(scoring.regression_metrics(held_out), f"{out}/metrics", overwrite)
    finally:
        split.unpersist()
    scored = models.predict(model, features.lag_features(zones), "predicted_next_hour_pickups")
    names = counts.groupBy("area_id").agg(F.min("area_name").alias("area_name"), F.min("borough").alias("borough"))
    write_headed_csv(scored.withColumnRenamed("zone_id", "area_id").join(names, "area_id").select(*schema.names),
                     f"{out}/predictions", overwrite)
    return read_headed_csv(spark, f"{out}/predictions", schema)


def main(argv=None) -> None:
    p = parser("Forecast next-hour pickups per named area.")
    p.add_argument("--trips", required=True, help="Parquet trip table")
    p.add_argument("--grid-spec", required=True, help="Parquet grid_spec table (validation box)")
    p.add_argument("--areas", required=True, help="Parquet table of named areas")
    p.add_argument("--out", required=True)
    p.add_argument("--grid-id", type=int, default=1)
    p.add_argument("--trees", type=int, default=None)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "area-forecast")
    run_cli(lambda: print(f"{run(spark, a.trips, a.grid_spec, a.areas, a.out, a.grid_id, a.trees, a.overwrite).count()} "
                          f"predictions in {a.out}/predictions"))


if __name__ == "__main__":
    main()
