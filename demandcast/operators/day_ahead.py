"""Forecasts of a whole day ahead, per zone and hour, from what was known when the day began.

Past time is cut into days that end at the forecast's origin. Each earlier day serves as a
forecast of its own: its features come from the days before it, its label is what happened.
So one regression learns how much yesterday, last week and the usual level count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import ntz_epoch_seconds, ntz_from_epoch_seconds

#: For a zone and hour of day: yesterday's count, last week's, the mean of all days before, the zone's mean
#: hour, and that mean scaled by how busy the whole city usually is at this hour.
FEATURES = ["yesterday", "last_week", "usual", "zone_mean", "city_shape"]


def day_table(counts: DataFrame, origin: dt.datetime) -> DataFrame:
    """Rows (zone_id, day, slot, pickups and ``FEATURES``) for every hour before ``origin`` and the 24 from it on.

    ``counts`` (zone_id, hour_ts, pickups) holds hours before ``origin`` only. Day 0 begins at ``origin`` and
    has no pickups yet; day -1 is the one before. ``slot`` is the hour within the day. Hours without
    a row count as 0. The table is bounded by zones times hours.
    """
    start = ntz_epoch_seconds(F.lit(origin))
    hour = F.floor((ntz_epoch_seconds("hour_ts") - start) / 3600)
    cells = counts.select("zone_id", F.floor(hour / 24).cast("int").alias("day"), F.pmod(hour, F.lit(24)).cast("int").alias("slot"),
                          "pickups")
    first = cells.select(F.min("day")).scalar()
    slots = (cells.select("zone_id").distinct()
             .withColumn("day", F.explode(F.sequence(first, F.lit(0)))).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    full = slots.join(cells, ["zone_id", "day", "slot"], "left").fillna(0, ["pickups"])
    before = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    same_slot = Window.partitionBy("zone_id", "slot").orderBy("day")
    past = F.col("day") - first  # days before this one
    mean = lambda total, hours: F.coalesce(total / F.nullif(past * hours, F.lit(0)), F.lit(0.0))
    city = (full.groupBy("day", "slot").agg(F.sum("pickups").alias("n"))
            .withColumn("at_slot", F.sum("n").over(before("slot"))).withColumn("all_day", F.sum("n").over(before()))
            .select("day", "slot", F.coalesce(24 * F.col("at_slot") / F.nullif("all_day", F.lit(0)), F.lit(1.0)).alias("shape")))
    return (full.withColumn("yesterday", F.coalesce(F.lag("pickups", 1).over(same_slot), F.lit(0)).cast("double"))
            .withColumn("usual", mean(F.sum("pickups").over(before("zone_id", "slot")), 1))
            .withColumn("last_week", F.coalesce(F.lag("pickups", 7).over(same_slot), "usual").cast("double"))
            .withColumn("zone_mean", mean(F.sum("pickups").over(before("zone_id")), 24))
            .join(city, ["day", "slot"]).withColumn("city_shape", F.col("zone_mean") * F.col("shape"))
            .select("zone_id", "day", "slot", "pickups", *FEATURES))


def fit(days: DataFrame) -> PipelineModel:
    """A regression on all days before day 0 that have a day before them; on the only day if there is just one."""
    first = days.select(F.min("day")).scalar()
    known = days.where((F.col("day") < 0) & ((F.col("day") > first) | (first == -1)))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(labelCol="pickups", regParam=1e-4, solver="normal")]).fit(known)


def forecast(model: PipelineModel, days: DataFrame, origin: dt.datetime) -> DataFrame:
    """zone_id, hour_ts, horizon (1 to 24) and predicted_pickups, at least 0, for each hour of day 0."""
    scored = model.transform(days.where("day = 0"))
    hour = ntz_from_epoch_seconds(ntz_epoch_seconds(F.lit(origin)) + F.col("slot") * 3600)
    # Rounded, as sums over partitions may differ in their last digits from run to run.
    return scored.select("zone_id", hour.alias("hour_ts"), (F.col("slot") + 1).alias("horizon"),
                         F.round(F.greatest("prediction", F.lit(0.0)), 6).alias("predicted_pickups"))
