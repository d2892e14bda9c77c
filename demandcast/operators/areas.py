"""Named areas: which border encloses a point.

Areas are a dimension table of borders. Each border is registered in the cells of a
fixed grid that its extent touches, so a point is tested only against the areas of its
own cell. The cell table has at most one row per grid cell however many points there
are, and every point joins at most one of its rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_floor
from demandcast.functions.geo import with_edge_bin
from demandcast.sources.tables import Grid

#: Cells per axis of the lookup grid.
LOOKUP_BINS = 64
#: Degrees by which an extent is widened, so that rounding can't move a point out of its area's cells.
MARGIN = 1e-9


def encloses(boundary: Column, lat: Column, lon: Column) -> Column:
    """True if an odd number of the border's edges pass east of the point.

    Edges run from each point to the next and from the last to the first. A border
    without points encloses nothing.
    """
    following = F.concat(F.slice(boundary, 2, F.greatest(F.size(boundary) - 1, F.lit(0))), F.slice(boundary, 1, 1))

    def crosses(a: Column, b: Column) -> Column:
        spans = (a["lat"] > lat) != (b["lat"] > lat)
        return F.when(spans, lon < a["lon"] + (lat - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"]))

    edges = F.zip_with(boundary, following, crosses)
    return F.size(F.filter(edges, lambda hit: F.coalesce(hit, F.lit(False)))) % 2 == 1


def _cells(df: DataFrame, grid: Grid, name: str, lat: Column, lon: Column) -> DataFrame:
    out = with_edge_bin(df, f"{name}_lat", lat, grid.lat_min, grid.lat_max, grid.lat_bins)
    return with_edge_bin(out, f"{name}_lon", lon, grid.lon_min, grid.lon_max, grid.lon_bins)


def area_cells(areas: DataFrame, grid: Grid) -> DataFrame:
    """(cell_lat, cell_lon, candidates): the areas whose extent touches each cell, smallest area_id first."""
    lat, lon = F.col("boundary")["lat"], F.col("boundary")["lon"]
    low = _cells(areas, grid, "low", F.array_min(lat) - MARGIN, F.array_min(lon) - MARGIN)
    both = _cells(low, grid, "high", F.array_max(lat) + MARGIN, F.array_max(lon) + MARGIN)
    rows = both.withColumn("cell_lat", F.explode(F.sequence("low_lat", "high_lat")))
    return (rows.withColumn("cell_lon", F.explode(F.sequence("low_lon", "high_lon")))
            .groupBy("cell_lat", "cell_lon")
            .agg(F.array_sort(F.collect_list(F.struct("area_id", "area_name", "borough", "boundary")))
                 .alias("candidates")))


def assign_areas(points: DataFrame, areas: DataFrame, grid: Grid, lat: str = "pickup_latitude",
                 lon: str = "pickup_longitude", keep_outside: bool = False) -> DataFrame:
    """``points`` that lie in an area, with its area_id, area_name and borough.

    A point in several areas belongs to the one with the smallest area_id. With ``keep_outside``
    the other points stay too, with nulls.
    """
    lookup = replace(grid, lat_bins=LOOKUP_BINS, lon_bins=LOOKUP_BINS)
    placed = _cells(points, lookup, "cell", F.col(lat), F.col(lon))
    holding = F.filter("candidates", lambda area: encloses(area["boundary"], F.col(lat), F.col(lon)))
    return (placed.join(area_cells(areas, lookup), ["cell_lat", "cell_lon"], "left" if keep_outside else "inner")
            .withColumn("_area", F.get(holding, F.lit(0)))
            .where(F.col("_area").isNotNull() | F.lit(keep_outside))
            .select(*points.columns, "_area.area_id", "_area.area_name", "_area.borough"))


def area_hour_counts(trips: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Pickups per area and clock hour; trips outside every area aren't counted."""
    points = trips.select("pickup_latitude", "pickup_longitude", hour_floor("pickup_datetime").alias("hour_ts"))
    return (assign_areas(points, areas, grid)
            .groupBy("area_id", "area_name", "borough", "hour_ts").agg(F.count(F.lit(1)).alias("pickups")))
