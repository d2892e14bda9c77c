"""Typing, validation and de-duplication of raw trip records.

Raw trips carry text times and may hold nulls, NaN or swapped coordinates,
times outside the month and exact repeats delivered twice.  Validation keeps a
record when its pickup time parses exactly and lies in the period and its
pickup point lies inside the grid box; exact repeats then count once.
Rejected records go to a quarantine with the reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import parse_local_time
from demandcast.sources.tables import Grid

# Columns of the raw trip feed, in order.
TRIP_COLUMNS = [
    "trip_id", "pickup_datetime", "dropoff_datetime", "pickup_latitude", "pickup_longitude",
    "dropoff_latitude", "dropoff_longitude", "trip_distance_km", "fare_amount", "tip_amount",
    "total_amount", "passenger_count", "vendor_id", "payment_type", "received_at",
]


@dataclass(frozen=True)
class Period:
    """Half-open interval ``[start, end)`` of valid pickup times."""

    start: dt.datetime = dt.datetime(2022, 1, 1)
    end: dt.datetime = dt.datetime(2022, 2, 1)

    def contains(self, ts: Column) -> Column:
        lo = F.lit(self.start.isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(self.end.isoformat(sep=" ")).cast("timestamp_ntz")
        return (ts >= lo) & (ts < hi)


def point_present(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def point_in_box(lat: Column, lon: Column, grid: Grid) -> Column:
    """Both coordinates present, finite and inside the grid box (ends included)."""
    return (point_present(lat, lon)
            & (lat >= grid.lat_min) & (lat <= grid.lat_max)
            & (lon >= grid.lon_min) & (lon <= grid.lon_max))


def rejection_reason(trips: DataFrame, grid: Grid, period: Period = Period()) -> Column:
    """'pickup_time', 'pickup_coordinates' or null for a valid record."""
    return reason_for(parse_local_time(F.col("pickup_datetime")), grid, period)


def reason_for(ts: Column, grid: Grid, period: Period = Period()) -> Column:
    """The rejection reason of a record whose pickup time is already typed."""
    time_ok = ts.isNotNull() & period.contains(ts)
    point_ok = point_in_box(F.col("pickup_latitude"), F.col("pickup_longitude"), grid)
    return (F.when(~F.coalesce(time_ok, F.lit(False)), F.lit("pickup_time"))
            .when(~F.coalesce(point_ok, F.lit(False)), F.lit("pickup_coordinates")))


def typed_trip_columns() -> list[Column]:
    """Trip columns with both times parsed to ``timestamp_ntz``."""
    out = []
    for c in TRIP_COLUMNS:
        if c in ("pickup_datetime", "dropoff_datetime"):
            out.append(parse_local_time(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def valid_rows(trips: DataFrame, grid: Grid, period: Period = Period()) -> DataFrame:
    """Raw records with a valid pickup time and point, repeats still included."""
    # Valid times sort as text: these bounds reach the scan and skip files of other months.
    raw = F.col("pickup_datetime")
    return (trips.select(*TRIP_COLUMNS)
            .where((raw >= period.start.isoformat(sep=" ")) & (raw < period.end.isoformat(sep=" ")))
            .where(point_in_box(F.col("pickup_latitude"), F.col("pickup_longitude"), grid))
            .where(rejection_reason(trips, grid, period).isNull()))


def validate_trips(trips: DataFrame, grid: Grid, period: Period = Period()) -> DataFrame:
    """Distinct valid trip records with typed times.

    The box test uses literal bounds, so it reaches the Parquet scan as pushed
    filters.  Exact repeats are removed on the raw columns (before typing, so
    two different unparseable drop-off texts stay different) after the filter,
    which keeps the de-duplication shuffle as small as possible.
    """
    return valid_rows(trips, grid, period).dropDuplicates().select(*typed_trip_columns())


def valid_pickups(trips: DataFrame, grid: Grid, period: Period = Period()) -> DataFrame:
    """Pickup time and point of each distinct valid trip record: all that counting by place and time needs.

    Repeats are told by 128 bits that stand for the whole record, so the shuffle carries
    these instead of its fifteen columns. Which columns are null is part of the digest.
    """
    rows = valid_rows(trips, grid, period)
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in TRIP_COLUMNS])
    digest = [F.xxhash64(F.lit(seed), nulls, *TRIP_COLUMNS).alias(f"_digest{seed}") for seed in (1, 2)]
    return (rows.select("pickup_datetime", "pickup_latitude", "pickup_longitude", *digest).dropDuplicates()
            .select(parse_local_time("pickup_datetime").alias("pickup_datetime"), "pickup_latitude", "pickup_longitude"))


def quarantine_trips(trips: DataFrame, grid: Grid, period: Period = Period()) -> DataFrame:
    """Every rejected raw record with its reason (repeats kept, values unchanged)."""
    return (trips.select(*TRIP_COLUMNS)
            .withColumn("reason", rejection_reason(trips, grid, period))
            .where(F.col("reason").isNotNull()))


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct record; null equals null and NaN equals NaN."""
    return trips.select(*TRIP_COLUMNS).dropDuplicates()


QUALITY_CHECKS = [
    "pickup_time_missing", "pickup_time_unparseable", "pickup_time_outside_period",
    "pickup_point_missing", "pickup_point_outside_box", "dropoff_before_pickup",
    "fare_negative", "repeat_rows",
]


def quality_report(trips: DataFrame, grid: Grid, period: Period = Period()) -> DataFrame:
    """Rows failing each data-quality check, eight rows.

    One scan and one shuffle: records are grouped on all columns (which also
    yields the exact-repeat count), each group's checks are weighted by its
    multiplicity, and the eight sums are unpivoted.
    """
    grouped = trips.select(*TRIP_COLUMNS).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    raw = F.col("pickup_datetime")
    pickup = parse_local_time(raw)
    dropoff = parse_local_time(F.col("dropoff_datetime"))
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    missing = raw.isNull() | (F.trim(raw) == "")
    checks = {
        "pickup_time_missing": missing,
        "pickup_time_unparseable": ~missing & pickup.isNull(),
        "pickup_time_outside_period": pickup.isNotNull() & ~period.contains(pickup),
        "pickup_point_missing": ~point_present(lat, lon),
        "pickup_point_outside_box": point_present(lat, lon) & ~point_in_box(lat, lon, grid),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "fare_negative": F.col("fare_amount") < 0,
    }
    sums = [F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("n")).otherwise(0)).alias(name)
            for name, cond in checks.items()]
    sums.append(F.sum(F.col("n") - 1).alias("repeat_rows"))
    totals = grouped.agg(*sums)
    stack = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check_name, rows)")
