"""Forecasts for named areas on the smallest data set, with few trees."""

from __future__ import annotations

import pytest

from demandcast.jobs import area_forecast
from demandcast.operators import features
from demandcast.sources.tables import read_table
from support import sf_dir


def test_no_trips_in_areas_give_no_forecast(spark, tmp_path):
    data = sf_dir("0.001")
    read_table(spark, data, "named_areas").limit(0).write.parquet(str(tmp_path / "areas"))
    got = area_forecast.run(spark, f"{data}/trips.parquet", f"{data}/grid_spec.parquet", str(tmp_path / "areas"), str(tmp_path / "out"))
    assert got.count() == 0
