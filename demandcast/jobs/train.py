"""Training job: fit the next-hour forecaster on zone-hour lag features.

Reads a headed zone-hour CSV folder, builds the five features and the label,
splits by position (first 80% in zone-then-hour order train), fits boosted
trees (or a random forest when asked, or as a logged fallback), and writes
under ``out``: ``model`` (with metadata), ``feature_importance``,
``pred_vs_actual`` and ``metrics`` as headed CSV folders.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import features, models, scoring
from demandcast.operators.models import FOREST, GBT
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv

METRICS_SCHEMA = "model string, n_train bigint, n_test bigint, mae double, rmse double, r2 double"


def run(spark: SparkSession, zone_hour_path: str, out: str, algorithm: str = "gbt",
        fallback: bool = False, trees: int | None = None,
        grid_bounds_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Run the job and return its one-row metrics table as written.  Existing
    outputs are replaced only with ``overwrite``."""
    spec = GBT if algorithm == "gbt" else FOREST
    if trees:
        spec = replace(spec, trees=trees)
    zone_hour = read_zone_hour(spark, zone_hour_path)
    rows = features.positional_split(features.training_rows(zone_hour)).persist()
    try:
        train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
        model, used = models.fit_with_fallback(train, spec, FOREST if fallback else None)
        bounds = spark.read.json(grid_bounds_path).first().asDict() if grid_bounds_path else None
        models.save(model, f"{out}/model", used, grid_bounds=bounds, overwrite=overwrite)
        reloaded, _ = models.load(f"{out}/model")
        scored = models.predict(reloaded, test, "prediction").persist()
        write_headed_csv(scored.select("zone_id", "hour_ts", F.col("target").alias("actual"),
                                       F.col("prediction").alias("predicted")),
                         f"{out}/pred_vs_actual", overwrite)
        write_headed_csv(models.importance_frame(spark, reloaded), f"{out}/feature_importance", overwrite)
        counts = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                    F.count_if(F.col("split") == "test").alias("n_test"))
        metrics = (scoring.regression_metrics(scored).crossJoin(counts)
                   .select(F.lit(used.kind).alias("model"), "n_train", "n_test", "mae", "rmse", "r2"))
        write_headed_csv(metrics, f"{out}/metrics", overwrite)
        scored.unpersist()
    finally:
        rows.unpersist()
    return read_headed_csv(spark, f"{out}/metrics", spark.createDataFrame([], METRICS_SCHEMA).schema)


def main(argv=None) -> None:
    p = parser("Train the next-hour pickup forecaster.")
    p.add_argument("--zone-hour", required=True, help="headed zone-hour CSV folder")
    p.add_argument("--out", required=True, help="output folder for model and reports")
    p.add_argument("--algorithm", choices=["gbt", "forest"], default="gbt")
    p.add_argument("--fallback", action="store_true",
                   help="fit a random forest if boosted trees fail (the cause is logged)")
    p.add_argument("--trees", type=int, default=None)
    p.add_argument("--grid-bounds", default=None, help="grid bounds written by the aggregation job")
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "forecast-training")
    def body():
        for row in run(spark, a.zone_hour, a.out, a.algorithm, a.fallback, a.trees, a.grid_bounds,
                       a.overwrite).collect():
            print(row.asDict())
    run_cli(body)


if __name__ == "__main__":
    main()
