"""Report job: the data behind the demand report.

Four tables, each a headed CSV folder under ``out``: ``hourly_totals`` (city-wide
pickups per hour of the zone-hour table), ``batch_actual_vs_predicted`` and
``stream_actual_vs_predicted`` (per hour, the actual count beside the sum of
forecasts made in that hour, as the report plots them), and
``feature_importance`` ranked.  The stream's part files are read with the
writer's schema, so no column is misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.jobs.score import PREDICTIONS_SCHEMA
from demandcast.jobs.stream import STREAM_SCHEMA
from demandcast.operators import demand, models
from demandcast.sources.csv_files import read_headed_csv, read_part_files, write_headed_csv

REPORT_SCHEMA = ("section string, hour_ts timestamp_ntz, actual bigint, predicted double, "
                 "feature string, importance double, rank int")


def actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    return (predictions.groupBy("hour_ts")
            .agg(F.sum("pickups").cast("bigint").alias("actual"),
                 F.sum("predicted_next_hour_pickups").alias("predicted")))


def run(spark: SparkSession, zone_hour_path: str, predictions_path: str, stream_path: str,
        model_path: str, out: str, overwrite: bool = False) -> DataFrame:
    """Write the four report tables and return them as one long table with a
    ``section`` column."""
    sections = {
        "hourly_totals": demand.hourly_totals(read_zone_hour(spark, zone_hour_path))
        .select("hour_ts", F.col("pickups").alias("actual")),
        "batch_actual_vs_predicted": actual_vs_predicted(
            read_headed_csv(spark, predictions_path, PREDICTIONS_SCHEMA)),
        "stream_actual_vs_predicted": actual_vs_predicted(read_part_files(spark, stream_path, STREAM_SCHEMA)),
        "feature_importance": models.importance_frame(spark, models.load(model_path)[0]),
    }
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    out_df = empty
    for name, df in sections.items():
        write_headed_csv(df, f"{out}/{name}", overwrite)
        long = empty.unionByName(df.withColumn("section", F.lit(name)), allowMissingColumns=True)
        out_df = out_df.unionByName(long)
    return out_df


def main(argv=None) -> None:
    p = parser("Write the data behind the demand report.")
    p.add_argument("--zone-hour", required=True)
    p.add_argument("--predictions", required=True)
    p.add_argument("--stream-out", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "demand-report")
    run_cli(lambda: run(spark, a.zone_hour, a.predictions, a.stream_out, a.model, a.out, a.overwrite)
            .groupBy("section").count().show())


if __name__ == "__main__":
    main()
