"""Lag features, labels and train/test splits over the zone-hour table.

Two notions of "previous hour" are offered.  By default the previous hour is
the zone's previous *observed row*, which may lie days back in a sparse table;
``clock_features`` instead reads absent hours as zero pickups.  All windows are partitioned by zone: after aggregation
a zone holds at most one row per hour, so a busy zone never makes a large
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import batch_weekday, ntz_epoch_seconds

FEATURE_COLUMNS = ["pickups", "prev_1h", "prev_3h_mean", "hour", "weekday"]
LAG_COLUMNS = ["zone_id", "hour_ts", "pickups", "prev_1h", "prev_3h_mean", "hour", "weekday"]


def _zone_order() -> Window:
    return Window.partitionBy("zone_id").orderBy("hour_ts")


def _calendar(ts: str = "hour_ts") -> list[Column]:
    return [F.hour(ts).alias("hour"), batch_weekday(ts).alias("weekday")]


def lag_features(zone_hour: DataFrame) -> DataFrame:
    """prev_1h (previous row, 0 for a zone's first), prev_3h_mean (mean of up to
    three previous rows, null for the first), hour and weekday (Monday 0)."""
    w = _zone_order()
    return zone_hour.select(
        "zone_id", "hour_ts", "pickups",
        F.coalesce(F.lag("pickups", 1).over(w), F.lit(0)).cast("double").alias("prev_1h"),
        F.avg("pickups").over(w.rowsBetween(-3, -1)).alias("prev_3h_mean"),
        *_calendar())


def training_rows(zone_hour: DataFrame) -> DataFrame:
    """Lag features plus ``target``, the zone's next observed count; unlabelled rows dropped.

    Features and label share one window specification, so one sort per zone
    serves both.
    """
    w = _zone_order()
    return (zone_hour.select(
        "zone_id", "hour_ts", "pickups",
        F.coalesce(F.lag("pickups", 1).over(w), F.lit(0)).cast("double").alias("prev_1h"),
        F.avg("pickups").over(w.rowsBetween(-3, -1)).alias("prev_3h_mean"),
        *_calendar(),
        F.lead("pickups", 1).over(w).cast("double").alias("target"))
        .where(F.col("target").isNotNull()))


def lag_features_carry_over(zone_hour: DataFrame) -> DataFrame:
    """Lag features with the three-row mean running over the whole table in
    (zone text, hour) order, so a zone's first two rows take in counts of the
    zones sorted before it.

    Only a zone's first two rows can differ from the per-zone mean, and their
    values depend only on the last two rows of the preceding zones.  So the
    global order is applied to at most four rows per zone (first two and last
    two), a table bounded by the number of grid cells, and the corrected values
    are joined back.
    """
    w = _zone_order()
    base = zone_hour.select(
        "zone_id", "hour_ts", "pickups",
        F.lag("pickups", 1).over(w).cast("double").alias("lagged"),
        F.avg("pickups").over(w.rowsBetween(-3, -1)).alias("zone_mean"),
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("zone_id")).alias("zone_rows"))
    edge = base.where((F.col("rn") <= 2) | (F.col("rn") >= F.col("zone_rows") - 1))
    # unpartitioned window over at most 4 rows per grid cell
    g = Window.orderBy("zone_id", "hour_ts").rowsBetween(-2, 0)
    fixed = (edge.withColumn("carried", F.avg("lagged").over(g))
             .where(F.col("rn") <= 2).select("zone_id", "hour_ts", "carried"))
    return (base.join(fixed, ["zone_id", "hour_ts"], "left")
            .select("zone_id", "hour_ts", "pickups",
                    F.coalesce("lagged", F.lit(0.0)).alias("prev_1h"),
                    F.when(F.col("rn") <= 2, F.col("carried"))
                    .otherwise(F.col("zone_mean")).alias("prev_3h_mean"),
                    *_calendar()))


def clock_features(zone_hour: DataFrame) -> DataFrame:
    """Lags and label on the clock: absent hours count as zero pickups.

    prev_1h = count one hour earlier (0 if none); prev_3h_mean = sum of the
    three previous hours / 3, null if none has a row; target = count one hour
    later, 0 if none, null past the last hour of the whole input.
    """
    hn = (ntz_epoch_seconds("hour_ts") / 3600).cast("bigint")
    last = zone_hour.select(F.max(hn)).scalar()
    df = zone_hour.withColumn("_h", hn)
    w = Window.partitionBy("zone_id").orderBy("_h")
    prev3 = w.rangeBetween(-3, -1)
    return df.select(
        "zone_id", "hour_ts", "pickups",
        F.coalesce(F.sum("pickups").over(w.rangeBetween(-1, -1)), F.lit(0)).cast("double").alias("prev_1h"),
        F.when(F.count("pickups").over(prev3) > 0,
               F.sum("pickups").over(prev3) / 3.0).alias("prev_3h_mean"),
        *_calendar(),
        F.when(F.col("_h") + 1 <= last,
               F.coalesce(F.sum("pickups").over(w.rangeBetween(1, 1)), F.lit(0)))
        .cast("double").alias("target"))


def positional_split(rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Mark the first ``floor(train_fraction * n)`` rows in (zone text, hour) order as
    'train' and the rest 'test'.

    No global sort: rows are numbered within their zone, and each zone's offset
    is a running sum over the per-zone counts (one row per zone).
    """
    w = _zone_order()
    numbered = rows.withColumn("_rn", F.row_number().over(w))
    counts = rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_n"))
    # unpartitioned running sum over one row per zone
    offsets = counts.select(
        "zone_id",
        F.coalesce(F.sum("_n").over(Window.orderBy("zone_id").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    n_train = F.floor(rows.select(F.count(F.lit(1))).scalar() * F.lit(train_fraction))
    split = F.when(F.col("_offset") + F.col("_rn") <= n_train, "train").otherwise("test")
    return (numbered.join(offsets, "zone_id")
            .withColumn("split", split).drop("_rn", "_offset"))


def time_split(rows: DataFrame, cutoff: str = "2022-01-25 00:00:00") -> DataFrame:
    """'train' for rows before ``cutoff`` (a zone-less time), 'test' from it on."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return rows.withColumn("split", F.when(F.col("hour_ts") < cut, "train").otherwise("test"))
