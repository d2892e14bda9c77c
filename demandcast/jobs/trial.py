"""Trial job: compare prediction models made outside Spark and forecast with the best one.

Takes a folder of Python files that each define ``predict(matrix)``, as the replay job does.
Every file scores the same hold-out rows of the zone-hour table. A file that can't be loaded or
raises an error is logged and left out of the choice. Writes under ``out``: ``trial``
(the hold-out rows with every file's prediction), ``metrics`` and, scored by the file with
the lowest mean absolute error, ``predictions`` for every zone and hour (headed CSV).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.jobs.replay import FilePredictor
from demandcast.jobs.score import PREDICTIONS_SCHEMA
from demandcast.operators import features, scoring
from demandcast.operators.features import FEATURE_COLUMNS
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv, write_mode

log = logging.getLogger(__name__)

METRICS_SCHEMA = "model string, ok boolean, n bigint, mae double, rmse double, r2 double, chosen boolean"


def load_predictors(folder: str) -> tuple[dict[str, FilePredictor], dict[str, str]]:
    """The predictors of a folder by file name without its ending, and why others couldn't be loaded."""
    found, failed = {}, {}
    for file in sorted(os.listdir(folder)):
        name, ending = os.path.splitext(file)
        if ending != ".py":
            continue
        try:
            found[name] = FilePredictor(os.path.join(folder, file))
            found[name].load()
        except (Exception, SystemExit) as exc:  # whatever a user's file does when it runs
            failed[name] = f"{type(exc).__name__}: {exc}"
    return {name: p for name, p in found.items() if name not in failed}, failed


def predictions_of_all(rows: DataFrame, predictors: dict[str, FilePredictor]) -> DataFrame:
    """(model, target, prediction, error) of each labelled row and predictor, in one pass over ``rows``.

    prediction is null where a file raised an error, which then says what it was.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = batch[FEATURE_COLUMNS].to_numpy("float64")
            for name, predictor in predictors.items():
                predicted, error = None, None
                try:
                    predicted = np.asarray(predictor.predict(matrix.copy()), dtype="float64")
                    if predicted.shape != (len(batch),):
                        raise ValueError(f"{len(batch)} rows gave predictions of shape {predicted.shape}")
                except (Exception, SystemExit) as exc:  # a broken file mustn't end the others' trial
                    predicted, error = None, f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"model": name, "zone_id": batch["zone_id"], "hour_ts": batch["hour_ts"],
                                    "target": batch["target"], "prediction": predicted, "error": error})

    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    return rows.select("zone_id", "hour_ts", "target", *inputs).mapInPandas(
        score, "model string, zone_id string, hour_ts timestamp_ntz, target double, prediction double, error string")


def run(spark: SparkSession, zone_hour: DataFrame, predictor_folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Run the trial and return its metrics as written, one row per file; of equally good ones the first is chosen."""
    predictors, failed = load_predictors(predictor_folder)
    if not predictors and not failed:
        raise ValueError(f"no Python files in {predictor_folder}")
    test = features.positional_split(features.training_rows(zone_hour)).where("split = 'test'")
    predictions_of_all(test, predictors).write.mode(write_mode(overwrite)).parquet(f"{out}/trial")
    trial = spark.read.parquet(f"{out}/trial")
    failed |= {r.model: r.error for r in trial.groupBy("model").agg(F.min("error").alias("error"))
               .where("error is not null").collect()}
    for name, error in failed.items():
        log.warning("predictor %s failed: %s", name, error)

    names = spark.createDataFrame([(name, name not in failed) for name in sorted({*predictors, *failed})], "model string, ok boolean")
    metrics = names.join(scoring.regression_metrics(trial.where(~F.col("model").isin(list(failed))), by=["model"]), "model", "left")
    best = F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), "model")) == 1  # one row per file
    n = F.when(F.col("ok"), F.coalesce("n", F.lit(0)))
    write_headed_csv(metrics.select("model", "ok", n.alias("n"), "mae", "rmse", "r2", (best & F.col("mae").isNotNull()).alias("chosen")),
                     f"{out}/metrics", overwrite)
    result = read_headed_csv(spark, f"{out}/metrics", spark.createDataFrame([], METRICS_SCHEMA).schema)
    chosen = result.where("chosen").first()
    if chosen:
        scored = scoring.score_with_predictor(features.lag_features(zone_hour), predictors[chosen.model],
                                              output="predicted_next_hour_pickups")
        write_headed_csv(scored.select(*PREDICTIONS_SCHEMA.names), f"{out}/predictions", overwrite)
    return result


def main(argv=None) -> None:
    p = parser("Compare Python predictor files on hold-out hours and forecast with the best one.")
    p.add_argument("--zone-hour", required=True, help="headed zone-hour CSV folder")
    p.add_argument("--predictors", required=True, help="folder of Python files that define predict(matrix)")
    p.add_argument("--out", required=True)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "predictor-trial")

    def body():
        for row in run(spark, read_zone_hour(spark, a.zone_hour), a.predictors, a.out, a.overwrite).collect():
            print(row.asDict())
    run_cli(body)


if __name__ == "__main__":
    main()
