"""Zones drawn by demand: a box is quartered wherever pickups crowd.

Every trip gets the path of its smallest possible zone, one digit per split. Only the
counts of these paths are looked at afterwards, so the trips are read and shuffled once
however often a zone is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.sources.tables import Grid

#: Splits after which a zone stays whole, so that one crowded point can't go on for ever.
DEPTH = 10


def _quarter(zone: Column, north, east) -> Column:
    """The quarter of ``zone`` that ``north`` and ``east`` choose; both get the middle line they are asked about."""
    lat, lon = (zone["lat_min"] + zone["lat_max"]) / 2, (zone["lon_min"] + zone["lon_max"]) / 2
    up, right = north(lat), east(lon)
    return F.struct(F.when(up, lat).otherwise(zone["lat_min"]).alias("lat_min"),
                    F.when(up, zone["lat_max"]).otherwise(lat).alias("lat_max"),
                    F.when(right, lon).otherwise(zone["lon_min"]).alias("lon_min"),
                    F.when(right, zone["lon_max"]).otherwise(lon).alias("lon_max"),
                    F.concat(zone["path"], (F.when(up, 2).otherwise(0) + F.when(right, 1).otherwise(0)).cast("string"))
                    .alias("path"))


def _box(grid: Grid) -> Column:
    return F.struct(*[F.lit(getattr(grid, side)).alias(side) for side in ("lat_min", "lat_max", "lon_min", "lon_max")],
                    F.lit("").alias("path"))


def adaptive_zones(trips: DataFrame, grid: Grid, share: float = 0.01, depth: int = DEPTH) -> DataFrame:
    """Zones of at most ``share`` of all ``trips`` each: zone_id, depth, borders and trips.

    A zone with more trips is split at the middle of both axes, ``depth`` times at most. zone_id has one
    digit per split: 0 south-west, 1 south-east, 2 north-west, 3 north-east. A point on a middle line belongs
    to the lower half. Zones without trips are left out; points must lie in the box of ``grid``.
    """
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    smallest = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), _box(grid),
                           lambda zone, _: _quarter(zone, lambda line: lat > line, lambda line: lon > line))
    # At most 4 ** depth rows whatever the number of trips; each then counts towards every zone that could hold it.
    counts = trips.groupBy(smallest["path"].alias("path")).agg(F.count(F.lit(1)).alias("n"))
    zones = (counts.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda k: F.substring("path", F.lit(1), k)))
                           .alias("zone_id"), "n")
             .groupBy("zone_id").agg(F.sum("n").alias("trips")).withColumn("depth", F.length("zone_id")))
    # A crowded zone is one of at most 1 / share on its level, so a handful of rows say what is split.
    total = trips.sparkSession.createDataFrame([("",)], "zone_id string").join(zones, "zone_id").select("trips")
    crowded = F.col("trips") > F.coalesce(total.scalar(), F.lit(0)) * F.lit(share)
    split = zones.where(crowded & (F.col("depth") < depth)).select(F.col("zone_id").alias("parent"))
    parent = F.when(F.col("depth") > 0, F.substring("zone_id", F.lit(1), F.col("depth") - 1))
    whole = (zones.where(~crowded | (F.col("depth") == depth)).withColumn("parent", parent)
             .join(split.withColumn("found", F.lit(True)), "parent", "left").where("found or depth = 0"))
    digits = F.filter(F.split("zone_id", ""), lambda d: d != "")
    borders = F.aggregate(digits, _box(grid), lambda zone, d: _quarter(
        zone, lambda _: d.isin("2", "3"), lambda _: d.isin("1", "3")))
    return whole.withColumn("b", borders).select("zone_id", "depth", "b.lat_min", "b.lat_max", "b.lon_min", "b.lon_max", "trips")
