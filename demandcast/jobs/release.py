"""Release job: trip counts by area and day for the public.

Writes under ``out``: ``release`` (Parquet), where every row stands for at least ``k``
trips, and ``withheld`` (headed CSV), the number of trips that no row could take in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import release, validation
from demandcast.session import scratch_dir
from demandcast.sources.csv_files import write_headed_csv, write_mode
from demandcast.sources.tables import load_grid_at


def run(spark: SparkSession, trips_path: str, grid_spec_path: str, areas_path: str, out: str, k: int = 5,
        grid_id: int = 1, overwrite: bool = False) -> DataFrame:
    """Run the job and return the release table as written."""
    box = load_grid_at(spark, grid_spec_path, grid_id)
    trips = validation.validate_trips(spark.read.parquet(trips_path), box)
    groups = release.grouped_trips(release.with_ends(trips, spark.read.parquet(areas_path), box), k)
    # Small groups must not lie beside the published ones, so they are kept with the session's own files.
    counted = scratch_dir(spark, "release")
    groups.write.parquet(counted)
    groups = spark.read.parquet(counted)
    groups.where("level != 'withheld'").write.mode(write_mode(overwrite)).parquet(f"{out}/release")
    withheld = groups.where("level = 'withheld'").agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    write_headed_csv(withheld, f"{out}/withheld", overwrite)
    return spark.read.parquet(f"{out}/release")


def main(argv=None) -> None:
    p = parser("Write trip counts by area and day that stand for at least k trips each.")
    p.add_argument("--trips", required=True, help="Parquet trip table")
    p.add_argument("--grid-spec", required=True, help="Parquet grid_spec table (validation box)")
    p.add_argument("--areas", required=True, help="Parquet table of named areas")
    p.add_argument("--out", required=True)
    p.add_argument("--k", type=int, default=5, help="least trips of a published row")
    p.add_argument("--grid-id", type=int, default=1)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "trip-release")

    def body():
        rows = run(spark, a.trips, a.grid_spec, a.areas, a.out, a.k, a.grid_id, a.overwrite).count()
        withheld = spark.read.option("header", True).csv(f"{a.out}/withheld").first()[0]
        print(f"wrote {rows} rows to {a.out}/release; withheld {withheld} trips")
    run_cli(body)


if __name__ == "__main__":
    main()
