"""Tuning job: choose the depth of the boosted trees, then fit and test the chosen one once.

The candidates are fitted on the training rows before a cut-off and judged on those after it.
The hold-out rows are read only after the choice. Writes under ``out``: ``model`` (the chosen
depth, fitted again on all training rows) and ``tuning`` (headed CSV, one row a depth).

A fit is a long chain of small Spark jobs that leaves most cores idle. So every depth is fitted on
all training rows while the candidates are still judged, and only the chosen one is kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.jobs.aggregate import read_zone_hour
from demandcast.jobs.common import parser, run_cli, session
from demandcast.operators import features, models, scoring
from demandcast.operators.models import GBT, ForecasterSpec
from demandcast.sources.csv_files import read_headed_csv, write_headed_csv

DEPTHS = (3, 6, 9)
CUTOFF = dt.datetime(2022, 1, 25)
TUNING_SCHEMA = "depth int, n_fit bigint, n_valid bigint, valid_mae double, chosen boolean, test_mae double"


def choose_depth(fit_rows: DataFrame, valid: DataFrame, depths: Sequence[int], spec: ForecasterSpec) -> dict[int, float | None]:
    """The mean absolute error of each depth on ``valid``; the fits run side by side."""
    def error(depth: int) -> float | None:
        model = models.fit(fit_rows, replace(spec, depth=depth))
        return scoring.regression_metrics(models.predict(model, valid, "prediction")).first()["mae"]

    with ThreadPoolExecutor(max_workers=len(depths)) as pool:
        return dict(zip(depths, pool.map(error, depths)))


def run(spark: SparkSession, zone_hour_path: str, out: str, depths: Sequence[int] = DEPTHS, cutoff: dt.datetime = CUTOFF,
        spec: ForecasterSpec = GBT, overwrite: bool = False) -> DataFrame:
    """Run the job and return its table as written. Of depths with the same error the smallest is chosen."""
    rows = features.positional_split(features.training_rows(read_zone_hour(spark, zone_hour_path))).persist()
    try:
        train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
        early = F.col("hour_ts") < F.lit(cutoff)
        fit_rows, valid = train.where(early), train.where(~early)
        n_fit, n_valid = fit_rows.count(), valid.count()
        if not n_fit:
            raise ValueError(f"no training rows before {cutoff}")
        with ThreadPoolExecutor(max_workers=len(depths)) as pool:
            refits = {depth: pool.submit(models.fit, train, replace(spec, depth=depth)) for depth in depths}
            errors = choose_depth(fit_rows, valid, depths, spec)
        best = min(depths, key=lambda depth: (errors[depth] or 0.0, depth))
        models.save(refits[best].result(), f"{out}/model", replace(spec, depth=best), overwrite=overwrite)
        model, _ = models.load(f"{out}/model")
        test_mae = scoring.regression_metrics(models.predict(model, test, "prediction")).first()["mae"]
    finally:
        rows.unpersist()
    table = [(d, n_fit, n_valid, errors[d], d == best, test_mae if d == best else None) for d in depths]
    write_headed_csv(spark.createDataFrame(table, TUNING_SCHEMA), f"{out}/tuning", overwrite)
    return read_headed_csv(spark, f"{out}/tuning", spark.createDataFrame([], TUNING_SCHEMA).schema)


def main(argv=None) -> None:
    p = parser("Choose the depth of the next-hour forecaster's trees.")
    p.add_argument("--zone-hour", required=True, help="headed zone-hour CSV folder")
    p.add_argument("--out", required=True, help="output folder for the model and the table of depths")
    p.add_argument("--depths", type=int, nargs="+", default=list(DEPTHS))
    p.add_argument("--cutoff", type=dt.datetime.fromisoformat, default=CUTOFF, help="training rows from here on judge the candidates")
    p.add_argument("--trees", type=int, default=GBT.trees)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    a = p.parse_args(argv)
    spark = session(a, "forecast-tuning")

    def body():
        for row in run(spark, a.zone_hour, a.out, a.depths, a.cutoff, replace(GBT, trees=a.trees), a.overwrite).collect():
            print(row.asDict())
    run_cli(body)


if __name__ == "__main__":
    main()
