"""Day-ahead job: forecast every zone's pickups for each of the next 24 hours.

Reads raw trips, keeps what was picked up before the origin, counts it per fixed-grid
zone and hour, and writes under ``out``: ``zone_hour`` (the counts), ``model`` and
``forecast`` (headed CSV).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import day_ahead, demand, grid, validation
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv, write_mode
from demandcast.sources.tables import load_grid_at

FORECAST_SCHEMA = "zone_id string, hour_ts timestamp_ntz, horizon int, predicted_pickups double"


def run(spark: SparkSession, trips_path: str, grid_spec_path: str, out: str, origin: dt.datetime, grid_id: int = 1,
        overwrite: bool = False) -> DataFrame:
    """Run the job and return the forecast as written; without trips before ``origin`` it has no rows."""
    if origin.replace(minute=0, second=0, microsecond=0) != origin:
        raise ValueError(f"the origin must be a whole hour, not {origin}")
    box = load_grid_at(spark, grid_spec_path, grid_id)
    known = validation.validate_trips(spark.read.parquet(trips_path), box).where(F.col("pickup_datetime") < F.lit(origin))
    demand.zone_hour_counts(grid.assign_fixed_grid(known, box)).write.mode(write_mode(overwrite)).parquet(f"{out}/zone_hour")
    counts = spark.read.parquet(f"{out}/zone_hour")
    if not counts.take(1):
        forecast = spark.createDataFrame([], FORECAST_SCHEMA)
    else:
        days = day_ahead.day_table(counts, origin).persist()
        model = day_ahead.fit(days)
        (model.write().overwrite() if overwrite else model.write()).save(f"{out}/model")
        forecast = day_ahead.forecast(model, days, origin)
    write_headed_csv(forecast, f"{out}/forecast", overwrite)
    return read_headed_csv(spark, f"{out}/forecast", spark.createDataFrame([], FORECAST_SCHEMA).schema)


def main(argv=None) -> None:
    p = parser("Forecast pickups per zone for the 24 hours after an origin.")
    p.add_argument("--trips", required=True, help="Parquet trip table")
    p.add_argument("--grid-spec", required=True, help="Parquet grid_spec table")
    p.add_argument("--origin", required=True, type=dt.datetime.fromisoformat, help="first forecast hour, e.g. 2022-01-31T00:00:00")
    p.add_argument("--out", required=True)
    p.add_argument("--grid-id", type=int, default=1)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "day-ahead")
    run_cli(lambda: print(f"wrote {run(spark, a.trips, a.grid_spec, a.out, a.origin, a.grid_id, a.overwrite).count()} "
                          f"forecasts to {a.out}/forecast"))


if __name__ == "__main__":
    main()
