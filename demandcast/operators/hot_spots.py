"""Clusters of demand in space and time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import ntz_epoch_seconds, ntz_from_epoch_seconds
from demandcast.functions.geo import zone_key


def hot_spots(counts: DataFrame, lat_bins: int, lon_bins: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Getis-Ord Gi* of each cell of ``counts`` (lat_bin, lon_bin, hour_ts, pickups).

    A cell is a zone in an hour of [``start``, ``end``); its neighbourhood are the cells that differ
    by at most one in row, column and hour. Cells without pickups count as 0. Returns
    zone_id, hour_ts, pickups, near_pickups and z_score: by how many standard deviations the
    neighbourhood's sum exceeds what the mean of all cells would give. Each cell hands its count
    to its 27 neighbours, so one shuffle of the counts does it.
    """
    first, hours = ntz_epoch_seconds(F.lit(start)) / 3600, int((end - start).total_seconds() // 3600)
    n = lat_bins * lon_bins * hours
    cells = counts.select("lat_bin", "lon_bin", (ntz_epoch_seconds("hour_ts") / 3600 - first).cast("long").alias("h"), "pickups")
    mean = cells.select(F.sum("pickups") / n).scalar()
    square = cells.select(F.sum(F.col("pickups") * F.col("pickups")) / n).scalar()
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    handed = (cells.withColumn("y", F.explode(step)).withColumn("x", F.explode(step)).withColumn("t", F.explode(step))
              .withColumn("own", (F.col("y") == 0) & (F.col("x") == 0) & (F.col("t") == 0)))
    sums = (handed.groupBy((F.col("lat_bin") + F.col("y")).alias("lat_bin"), (F.col("lon_bin") + F.col("x")).alias("lon_bin"),
                           (F.col("h") + F.col("t")).alias("h"))
            .agg(F.max(F.when(F.col("own"), F.col("pickups"))).alias("pickups"), F.sum("pickups").alias("near_pickups"))
            .where("pickups is not null"))

    def span(name: str, size: int) -> Column:
        return F.least(F.col(name) + 1, F.lit(size - 1)) - F.greatest(F.col(name) - 1, F.lit(0)) + 1

    m = span("lat_bin", lat_bins) * span("lon_bin", lon_bins) * span("h", hours)
    spread = F.sqrt(square - mean * mean) * F.sqrt((n * m - m * m) / (n - 1))
    return sums.select(zone_key("lat_bin", "lon_bin").alias("zone_id"),
                       ntz_from_epoch_seconds((F.col("h") + first) * 3600).alias("hour_ts"), "pickups", "near_pickups",
                       ((F.col("near_pickups") - mean * m) / spread).alias("z_score"))
