"""Demand tables: zone-hour counts, profiles and their summaries.

The central table is ``(zone_id, hour_ts, pickups)``: one row per zone and
clock hour with at least one pickup.  It is sparse (empty hours have no row)
and its size is bounded by zones x hours however many trips there are, so
every query downstream of it works on a small table.  Counting aggregates
map-side first, so a hot pickup point costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import (DAY_NAMES, batch_weekday, day_name, hour_floor,
                                           stream_weekday)

ZONE_HOUR_COLUMNS = ["zone_id", "hour_ts", "pickups"]


def zone_hour_counts(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Count rows per (zone_id, hour of ``ts``); rows with a null zone or time are dropped.

    They are dropped by their count of 0. A filter on the zone would move down to the scan and
    work the zone out there a second time, in one expression too large to be compiled.
    """
    placed = F.col("zone_id").isNotNull() & F.col(ts).isNotNull()
    return (df.groupBy("zone_id", hour_floor(ts).alias("hour_ts"))
            .agg(F.count_if(placed).alias("pickups")).where(F.col("pickups") > 0))


def hour_profile(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Pickups per hour of day; hours without pickups have no row."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def weekday_profile(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Seven rows Monday..Sunday; a day without pickups has a null count, not 0."""
    spark = df.sparkSession
    days = spark.createDataFrame(list(enumerate(DAY_NAMES)), "day_number int, weekday string")
    counts = (df.where(F.col(ts).isNotNull())
              .groupBy(batch_weekday(ts).alias("day_number"))
              .agg(F.count(F.lit(1)).alias("pickups")))
    # seven fixed rows on one side, at most seven on the other
    return (F.broadcast(days).join(counts, "day_number", "left")
            .select("day_number", "weekday", "pickups"))


def calendar_fields(times: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Calendar fields of each distinct non-null time."""
    t = F.col(ts)
    return (times.select(t.alias("pickup_datetime")).where(t.isNotNull()).distinct()
            .select("pickup_datetime",
                    hour_floor("pickup_datetime").alias("hour_ts"),
                    F.hour("pickup_datetime").alias("hour"),
                    day_name("pickup_datetime").alias("day_name"),
                    batch_weekday("pickup_datetime").alias("weekday"),
                    stream_weekday("pickup_datetime").alias("stream_weekday")))


def hourly_totals(zone_hour: DataFrame) -> DataFrame:
    """Total pickups per clock hour over all zones; hours without rows are absent."""
    return (zone_hour.groupBy("hour_ts")
            .agg(F.sum("pickups").cast("bigint").alias("pickups")))


def hour_span(hourly: DataFrame, col: str = "hour_ts") -> tuple:
    """Scalar subqueries for the first and last hour of a table."""
    return (hourly.select(F.min(col)).scalar(), hourly.select(F.max(col)).scalar())


def _hours_between(first, last) -> object:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))


def dense_zone_hour(zone_hour: DataFrame) -> DataFrame:
    """Complete the sparse table: every present zone x every hour from first to last.

    Each zone row expands its own hour range (a generator, not a join), then
    real counts are merged by an aggregation, so no pair table is built.
    """
    h0, h1 = hour_span(zone_hour)
    zeros = (zone_hour.select("zone_id").distinct()
             .select("zone_id", _hours_between(h0, h1).alias("hour_ts"),
                     F.lit(0).cast("bigint").alias("pickups")))
    return (zeros.unionByName(zone_hour.select(*ZONE_HOUR_COLUMNS))
            .groupBy("zone_id", "hour_ts").agg(F.sum("pickups").cast("bigint").alias("pickups")))


def hourly_demand_change(hourly: DataFrame) -> DataFrame:
    """City-wide pickups per clock hour (gaps as 0) with the change from the previous hour.

    The previous hour is found by an equi-join on ``hour_ts - 1 hour`` rather
    than an unpartitioned window, so no single task sees the whole series.
    """
    h0, h1 = hour_span(hourly)
    spark = hourly.sparkSession
    hours = spark.range(1).select(_hours_between(h0, h1).alias("hour_ts"))
    dense = (hours.join(hourly, "hour_ts", "left")
             .select("hour_ts", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups")))
    prev = dense.select((F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_ts"),
                        F.col("pickups").alias("prev_pickups"))
    change = F.col("pickups") - F.col("prev_pickups")
    return (dense.join(prev, "hour_ts", "left")
            .select("hour_ts", "pickups", "prev_pickups", change.alias("change"),
                    F.when(F.col("prev_pickups") != 0,
                           change / F.col("prev_pickups")).alias("pct_change")))


def zone_daily_totals(zone_hour: DataFrame) -> DataFrame:
    """Per zone and day: pickups, active hours, and the peak hour (earliest on ties)."""
    peak = F.max(F.struct(F.col("pickups"), (-F.hour("hour_ts")).alias("neg_hour")))
    return (zone_hour.groupBy("zone_id", F.to_date("hour_ts").alias("day"))
            .agg(F.sum("pickups").cast("bigint").alias("pickups"),
                 F.count(F.lit(1)).cast("int").alias("active_hours"),
                 peak.alias("peak"))
            .select("zone_id", "day", "pickups", "active_hours",
                    (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("peak.pickups").cast("bigint").alias("peak_pickups")))


def zone_hour_of_day_profile(zone_hour: DataFrame) -> DataFrame:
    """Per zone and hour of day: total pickups, active days, and mean over all covered days."""
    first, last = hour_span(zone_hour)
    days = F.datediff(F.to_date(last), F.to_date(first)) + 1
    return (zone_hour.groupBy("zone_id", F.hour("hour_ts").alias("hour"))
            .agg(F.sum("pickups").cast("bigint").alias("pickups"),
                 F.count(F.lit(1)).cast("int").alias("active_days"))
            .withColumn("mean_pickups", F.col("pickups") / days))


def busiest_zone_hours(zone_hour: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest zone-hours of each day (ties: zone text, then hour).

    A rank filter over a window lets Spark keep only the top rows per task
    before the shuffle (window group limit).
    """
    day = F.to_date("hour_ts")
    w = Window.partitionBy("day").orderBy(F.desc("pickups"), "zone_id", "hour_ts")
    return (zone_hour.withColumn("day", day)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "zone_id", "hour_ts", "pickups"))


def weekday_hour_profile(trips: DataFrame, period_start: str = "2022-01-01",
                         period_end: str = "2022-02-01", ts: str = "pickup_datetime") -> DataFrame:
    """Pickups per weekday and hour with the mean per calendar day of that weekday.

    ``days`` counts the dates of ``[period_start, period_end)`` on each weekday;
    that calendar is a handful of rows generated from the two dates.
    """
    spark = trips.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(period_start)), F.date_sub(F.to_date(F.lit(period_end)), 1))).alias("d"))
    days = dates.groupBy(F.weekday("d").alias("weekday")).agg(F.count(F.lit(1)).cast("int").alias("days"))
    counts = (trips.where(F.col(ts).isNotNull())
              .groupBy(batch_weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("pickups")))
    return (counts.join(F.broadcast(days), "weekday", "left")
            .select("weekday", "hour", "pickups", "days",
                    (F.col("pickups") / F.col("days")).alias("mean_pickups")))
