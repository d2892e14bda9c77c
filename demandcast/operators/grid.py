"""Spatial grids: the data-driven 20x20 grid and fixed grids.

The data-driven grid takes its extent from the data itself: per axis the
minimum and maximum of the non-null, finite pickup coordinates.  The extent is
one aggregate row of four numbers, computed once and used as literals, so
binning is a projection over the scan with constant edges and no join.  A fixed grid takes its box from ``grid_spec`` and gives zone keys
that stay comparable across data sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.geo import finite_or_null, with_edge_bin, zone_key
from demandcast.sources.tables import Grid

LAT, LON = "pickup_latitude", "pickup_longitude"


def data_bounds(df: DataFrame, lat: str = LAT, lon: str = LON) -> DataFrame:
    """One row: lat_min, lat_max, lon_min, lon_max over non-null, finite values.

    Each axis is taken on its own; an axis without values gives nulls.
    """
    y, x = finite_or_null(F.col(lat)), finite_or_null(F.col(lon))
    return df.agg(F.min(y).alias("lat_min"), F.max(y).alias("lat_max"),
                  F.min(x).alias("lon_min"), F.max(x).alias("lon_max"))


def extent(df: DataFrame, lat: str = LAT, lon: str = LON) -> dict:
    """The data extent as four numbers (one aggregate row; None for an empty axis)."""
    return data_bounds(df, lat, lon).first().asDict()


def _widen(lo, hi):
    """Move both ends of a zero-width extent out by 0.1% of their size (0.001 at 0)."""
    if lo is None or hi is None or lo != hi:
        return lo, hi
    return (lo - (0.001 if lo == 0 else abs(lo) * 0.001),
            hi + (0.001 if hi == 0 else abs(hi) * 0.001))


def assign_data_grid(df: DataFrame, bounds: DataFrame | dict | None = None, bins: int = 20,
                     lat: str = LAT, lon: str = LON) -> DataFrame:
    """Add lat_bin, lon_bin and zone_id on the grid spanned by ``bounds``.

    ``bounds`` (a one-row bounds table or its values) defaults to the extent of
    ``df`` itself.  The extent is computed once and enters the plan as
    literals, so binning is a projection over the scan with constant edges.  A
    zero-width axis is widened by 0.1% at each end first.  Non-finite
    coordinates get a null bin.
    """
    if bounds is None:
        b = extent(df, lat, lon)
    elif isinstance(bounds, DataFrame):
        b = bounds.first().asDict()
    else:
        b = bounds
    y0, y1 = _widen(b.get("lat_min"), b.get("lat_max"))
    x0, x1 = _widen(b.get("lon_min"), b.get("lon_max"))
    out = _bin_axis(df, "lat_bin", finite_or_null(F.col(lat)), y0, y1, bins)
    out = _bin_axis(out, "lon_bin", finite_or_null(F.col(lon)), x0, x1, bins)
    return out.withColumn("zone_id", zone_key("lat_bin", "lon_bin"))


def _bin_axis(df: DataFrame, out: str, x, lo, hi, bins: int) -> DataFrame:
    if lo is None or hi is None:  # no values on this axis: every bin is null
        return df.withColumn(out, F.lit(None).cast("int"))
    return with_edge_bin(df, out, x, float(lo), float(hi), bins)


def assign_fixed_grid(df: DataFrame, grid: Grid, lat: str = LAT, lon: str = LON) -> DataFrame:
    """Add lat_bin, lon_bin and zone_id on a fixed grid.

    Points outside the box fall in the edge bins; a point never changes zone
    when other rows are added.
    """
    out = with_edge_bin(df, "lat_bin", finite_or_null(F.col(lat)), grid.lat_min, grid.lat_max,
                        grid.lat_bins)
    out = with_edge_bin(out, "lon_bin", finite_or_null(F.col(lon)), grid.lon_min, grid.lon_max,
                        grid.lon_bins)
    return out.withColumn("zone_id", zone_key("lat_bin", "lon_bin"))
