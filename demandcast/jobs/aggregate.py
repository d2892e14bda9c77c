"""Aggregation job: validate trips, profile them and count pickups per zone and hour.

Outputs under ``out``: ``clean_trips`` and ``quarantine`` (Parquet), and the
headed CSV folders ``hour_profile``, ``weekday_profile`` and ``zone_hour``.  The
zone-hour table uses the 20x20 grid spanned by the clean trips' own extent;
its bounds are written to ``grid_bounds`` so models and reports can state them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import demand, grid, validation
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv, write_mode
from demandcast.sources.tables import load_grid_at

ZONE_HOUR_SCHEMA = T.StructType([T.StructField("zone_id", T.StringType()),
                                 T.StructField("hour_ts", T.TimestampNTZType()),
                                 T.StructField("pickups", T.LongType())])


def run(spark: SparkSession, trips_path: str, grid_spec_path: str, out: str,
        grid_id: int = 1, bins: int = 20, overwrite: bool = False) -> DataFrame:
    """Run the job and return the zone-hour table as written.  Existing outputs
    are replaced only with ``overwrite``."""
    mode = write_mode(overwrite)
    box = load_grid_at(spark, grid_spec_path, grid_id)
    raw = spark.read.parquet(trips_path)
    validation.quarantine_trips(raw, box).write.mode(mode).parquet(f"{out}/quarantine")
    validation.validate_trips(raw, box).write.mode(mode).parquet(f"{out}/clean_trips")
    # later steps read the written table, so they do not recompute validation
    clean = spark.read.parquet(f"{out}/clean_trips")
    write_headed_csv(demand.hour_profile(clean), f"{out}/hour_profile", overwrite)
    write_headed_csv(demand.weekday_profile(clean), f"{out}/weekday_profile", overwrite)
    grid.data_bounds(clean).write.mode(mode).json(f"{out}/grid_bounds")
    zoned = grid.assign_data_grid(clean, spark.read.json(f"{out}/grid_bounds"), bins=bins)
    write_headed_csv(demand.zone_hour_counts(zoned), f"{out}/zone_hour", overwrite)
    return read_zone_hour(spark, f"{out}/zone_hour")


def read_zone_hour(spark: SparkSession, path: str) -> DataFrame:
    """A headed zone-hour CSV folder, bound by header name; zone ids stay text."""
    return read_headed_csv(spark, path, ZONE_HOUR_SCHEMA)


def main(argv=None) -> None:
    p = parser("Validate trips and count pickups per grid zone and hour.")
    p.add_argument("--trips", required=True, help="Parquet trip table")
    p.add_argument("--grid-spec", required=True, help="Parquet grid_spec table (validation box)")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--grid-id", type=int, default=1)
    p.add_argument("--bins", type=int, default=20)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "demand-aggregation")

    def body():
        zone_hour = run(spark, a.trips, a.grid_spec, a.out, a.grid_id, a.bins, a.overwrite)
        print(f"wrote {zone_hour.count()} zone-hour rows to {a.out}/zone_hour")
    run_cli(body)


if __name__ == "__main__":
    main()
