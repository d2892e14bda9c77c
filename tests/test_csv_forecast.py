"""From a folder of headed CSV exports to forecasts, with files made for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandcast.jobs import csv_forecast
from demandcast.operators import features, models
from demandcast.sources.csv_files import read_numbered_lines
from support import sf_dir

HEADER = ["pickup_datetime", "pickup_latitude", "pickup_longitude", "fare_amount"]


def _trips():
    """Invented trips: two places, one to three pickups in each of 60 hours."""
    return [[f"2022-01-{1 + h // 24:02d} {h % 24:02d}:{m:02d}:00", str(40.7 + p / 10), str(-73.9 - p / 10), "5.0"]
            for h in range(60) for p in range(2) for m in range(1 + (h + p) % 3)]


def _write(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    order = [HEADER.index(c) for c in header]
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([",".join(header)] + [",".join(r[i] for i in order) for r in rows]) + "\n")


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    _write(tmp_path / "in", "a.csv", HEADER, _trips())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
        got = [(r.line_number, r.line) for r in lines.orderBy("line_number").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    text = (tmp_path / "in" / "a.csv").read_text().splitlines()
    assert got == list(enumerate(text, 1))


def test_folder_of_exports_to_forecasts(spark, tmp_path):
    rows = _trips()
    _write(tmp_path / "in", "a.csv", HEADER, rows[:100] + [["2022-03-01 00:00:00", "40.7", "-73.9", "5.0"]])
    _write(tmp_path / "in", "b.csv", HEADER[::-1], rows[100:])
    _write(tmp_path / "in", "again.csv", HEADER, rows[:100])
    with open(tmp_path / "in" / "b.csv", "a") as f:
        f.write("one field\n")
    out = str(tmp_path / "out")
    got = csv_forecast.run(spark, str(tmp_path / "in"), f"{sf_dir('0.001')}/grid_spec.parquet", out, trees=3)
    assert got.agg(F.sum("pickups")).first()[0] == len(rows)
    assert got.count() == 120
    assert [r.line for r in spark.read.parquet(f"{out}/ingest/quarantine").collect()] == ["one field"]
    assert [r.reason for r in spark.read.parquet(f"{out}/rejected").collect()] == ["pickup_time"]
    model, _ = models.load(f"{out}/training/model")
    own = models.predict(model, features.lag_features(got.select("zone_id", "hour_ts", "pickups")), "own")
    both = got.join(own.select("zone_id", "hour_ts", "own"), ["zone_id", "hour_ts"])
    assert both.where(F.abs(F.col("own") - F.col("predicted_next_hour_pickups")) < 1e-9).count() == 120
