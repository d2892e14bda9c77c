"""Forecast job on CSV exports: from a folder of headed trip files to next-hour forecasts.

Under ``out`` it writes ``ingest`` (typed trips and bad lines with file name, line
number and text), ``rejected`` (trips outside the period or the grid's box, with the
reason), ``zone_hour``, ``grid_bounds``, ``training`` (model, metrics and importances)
and ``predictions``; ``lines`` and ``marked`` are steps between. A trip delivered in several files counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs import ingest, score, train
from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import demand, grid, validation
from demandcast.operators.csv_ingest import EXPORT_COLUMNS
from demandcast.sources.csv_files import read_numbered_lines, write_headed_csv, write_mode
from demandcast.sources.tables import load_grid_at


def run(spark: SparkSession, exports: str, grid_spec_path: str, out: str, grid_id: int = 1, bins: int = 20,
        trees: int | None = None, overwrite: bool = False) -> DataFrame:
    """Run the job and return the predictions as written, one row per zone and hour."""
    mode = write_mode(overwrite)
    lines = read_numbered_lines(spark, exports, f"{out}/lines", overwrite)
    trips = ingest.run(spark, lines, f"{out}/ingest", overwrite)
    reason = validation.reason_for(F.col("pickup_datetime"), load_grid_at(spark, grid_spec_path, grid_id))
    marked = trips.select(*[name for name, _ in EXPORT_COLUMNS]).dropDuplicates().withColumn("reason", reason)
    marked.write.mode(mode).parquet(f"{out}/marked")
    marked = spark.read.parquet(f"{out}/marked")
    marked.where("reason is not null").write.mode(mode).parquet(f"{out}/rejected")
    clean = marked.where("reason is null")
    grid.data_bounds(clean).write.mode(mode).json(f"{out}/grid_bounds")
    zoned = grid.assign_data_grid(clean, spark.read.json(f"{out}/grid_bounds"), bins=bins)
    write_headed_csv(demand.zone_hour_counts(zoned), f"{out}/zone_hour", overwrite)
    train.run(spark, f"{out}/zone_hour", f"{out}/training", trees=trees, grid_bounds_path=f"{out}/grid_bounds",
              overwrite=overwrite)
    return score.run(spark, f"{out}/zone_hour", f"{out}/training/model", f"{out}/predictions", overwrite)


def main(argv=None) -> None:
    p = parser("Forecast next-hour pickups from a folder of headed CSV trip exports.")
    p.add_argument("--exports", required=True, help="folder of headed CSV files")
    p.add_argument("--grid-spec", required=True, help="Parquet grid_spec table (validation box)")
    p.add_argument("--out", required=True)
    p.add_argument("--grid-id", type=int, default=1)
    p.add_argument("--trees", type=int, default=None)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "csv-forecast")
    run_cli(lambda: print(f"{run(spark, a.exports, a.grid_spec, a.out, a.grid_id, trees=a.trees, overwrite=a.overwrite).count()} "
                          f"predictions in {a.out}/predictions"))


if __name__ == "__main__":
    main()
