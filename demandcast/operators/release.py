"""Trip counts that can be published: no row stands for only a few trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators import areas
from demandcast.sources.tables import Grid

AREAS, BOROUGHS = ["from_area", "to_area"], ["from_borough", "to_borough"]


def with_ends(trips: DataFrame, named_areas: DataFrame, grid: Grid) -> DataFrame:
    """day of pickup, and area and borough of both ends of each trip; null where no area holds the point."""
    points = trips.select(F.to_date("pickup_datetime").alias("day"), "pickup_latitude", "pickup_longitude",
                          "dropoff_latitude", "dropoff_longitude")
    for end, place in (("from", "pickup"), ("to", "dropoff")):
        points = (areas.assign_areas(points, named_areas, grid, f"{place}_latitude", f"{place}_longitude", keep_outside=True)
                  .withColumnsRenamed({"area_id": f"{end}_area", "borough": f"{end}_borough"}).drop("area_name"))
    return points.select("day", *AREAS, *BOROUGHS)


def grouped_trips(ends: DataFrame, k: int = 5) -> DataFrame:
    """Groups of ``ends`` with their level: 'area', 'borough', or 'withheld' for what must not be published.

    Trips are counted by day and areas. Groups of fewer than ``k`` trips are put together by day and
    boroughs, and those that are still too small are withheld. Nulls group together. The second level
    adds up the counts of the first, so the trips are shuffled once.
    """
    if k < 1:
        raise ValueError(f"a group needs at least one trip, not {k}")
    counts = ends.groupBy("day", *AREAS).agg(*[F.min(b).alias(b) for b in BOROUGHS], F.count(F.lit(1)).alias("trips"))
    small = F.col("trips") < k
    level = F.when(small, "borough").otherwise("area")
    place = [F.when(~small, F.col(a)).alias(a) for a in AREAS]
    groups = counts.groupBy("day", level.alias("level"), *place, *BOROUGHS).agg(F.sum("trips").alias("trips"))
    return groups.withColumn("level", F.when(small, "withheld").otherwise(F.col("level"))).select(
        "day", "level", *AREAS, *BOROUGHS, "trips")
