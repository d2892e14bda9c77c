"""Grid binning and great-circle distance.

A grid axis with extent ``[lo, hi]`` and ``n`` bins has the interior edges
``lo + i * ((hi - lo) / n)`` for ``i = 1 .. n-1``.  A value's bin is the number
of interior edges strictly below it, so bins are closed on the right, the
minimum falls in bin 0 and values outside the extent land in the edge bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for trip distances.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x: Column | str) -> Column:
    """Null for NaN or infinite doubles, the value otherwise."""
    c = _col(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def with_edge_bin(df: DataFrame, out: str, x: Column, lo: Column | float, hi: Column | float,
                  bins: Column | int) -> DataFrame:
    """Add column ``out``: the number of interior edges strictly below ``x``
    (an int in ``0 .. bins-1``; null when ``x`` is null).

    A closed-form guess ``ceil((x - lo) / width) - 1`` is corrected by one step
    against the edges computed in the defining arithmetic, so the result equals
    counting the edges one by one at a constant cost for any bin count.  The
    guess is materialised as its own column so the expression stays small.
    """
    lo = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi = hi if isinstance(hi, Column) else F.lit(float(hi))
    n = bins if isinstance(bins, Column) else F.lit(int(bins))
    t = f"_{out}"
    df = (df.withColumn(f"{t}_x", x)
          .withColumn(f"{t}_lo", lo)
          .withColumn(f"{t}_w", (hi - lo) / n)
          .withColumn(f"{t}_top", (n - 1).cast("int")))
    xc, loc, wc, top = (F.col(f"{t}_x"), F.col(f"{t}_lo"), F.col(f"{t}_w"), F.col(f"{t}_top"))
    raw = F.ceil((xc - loc) / wc) - 1
    df = df.withColumn(f"{t}_g", F.least(F.greatest(raw, F.lit(0)), top).cast("int"))
    g = F.col(f"{t}_g")

    def edge(i: Column) -> Column:
        return loc + i.cast("double") * wc

    # the guess may be one off when (x - lo) / width rounds across an integer
    too_high = F.when((g >= 1) & (edge(g) >= xc), 1).otherwise(0)
    too_low = F.when((g + 1 <= top) & (edge(g + 1) < xc), 1).otherwise(0)
    df = df.withColumn(out, F.when(xc.isNotNull(), (g - too_high + too_low).cast("int")))
    return df.drop(f"{t}_x", f"{t}_lo", f"{t}_w", f"{t}_top", f"{t}_g")


def zone_key(lat_bin: Column | str, lon_bin: Column | str) -> Column:
    """Zone id text, latitude bin first: '3_17'.  Null if either bin is null."""
    return F.concat(_col(lat_bin).cast("string"), F.lit("_"), _col(lon_bin).cast("string"))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlam = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))
