"""Stateful event-time aggregates over pickup events.

Every aggregate groups by an event-time window under a one-hour watermark and
is written in append mode, so each window is emitted once, when the watermark
(latest event time seen minus one hour) passes its end, and its state is then
dropped.  Counting is a partial aggregate before the shuffle, so a hot pickup
point or a busy hour costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import (batch_weekday, hour_floor, instant_to_ntz, ntz_epoch_seconds,
                                           ntz_to_instant, stream_weekday)
from demandcast.operators.grid import assign_fixed_grid
from demandcast.operators.models import predict
from demandcast.operators.scoring import linear_prediction
from demandcast.operators.weather import WEATHER_COLUMNS, summed_up, timed_reports
from demandcast.sources.tables import Grid
from demandcast.streaming.events import HOUR, window_start_ntz

WATERMARK = "1 hour"
STREAM_COLUMNS = ["pickups", "hour_ts", "hour", "weekday", "prev_1h", "prev_3h_mean",
                  "predicted_next_hour_pickups"]


def hourly_counts(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """(hour_ts, pickups) per tumbling event-time hour over all places."""
    return (events.withWatermark("event_time", watermark)
            .groupBy(F.window("event_time", HOUR).alias("window"))
            .agg(F.count(F.lit(1)).alias("pickups"))
            .select(window_start_ntz().alias("hour_ts"), "pickups"))


def dedup_hourly_counts(messages_with_events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Hourly counts where byte-identical message bodies count once.

    Bodies are keyed by their SHA-256 digest together with the event time, so
    neither the shuffle nor the de-duplication state carries the bodies (which
    may hold kilobytes of device notes), and state is evicted by the same
    watermark as the counts.
    """
    keyed = (messages_with_events
             .select(F.sha2(F.col("msg_value"), 256).alias("body_key"), "event_time")
             .withWatermark("event_time", watermark)
             .dropDuplicates(["body_key", "event_time"]))
    return (keyed.groupBy(F.window("event_time", HOUR).alias("window"))
            .agg(F.count(F.lit(1)).alias("pickups"))
            .select(window_start_ntz().alias("hour_ts"), "pickups"))


def _history_windows(events: DataFrame, keys: list, watermark_hours: int,
                     marked: bool = False, counted: F.Column | None = None) -> DataFrame:
    """Pickups of each hour with its clock-hour history, from one aggregate.

    Every event is counted in its own hour and, shifted forward by one, two
    and three hours, as history of the three hours after it; the copies are
    grouped by tumbling hour of the shifted time.  All copies of an hour are
    final when its own events are, so the watermark on the shifted time is
    delayed by three more hours: an hour is emitted when its end is at most the
    latest event time minus ``watermark_hours``.  Hours with no event of their
    own are dropped.  (When ``marked`` the caller has already exploded and
    watermarked the events with ``shifted_events``.)
    """
    shifted = events if marked else shifted_events(events, watermark_hours)
    k = F.col("_shift")
    counts = F.lit(True) if counted is None else counted
    agg = (shifted.groupBy(*keys, F.window("_shifted_time", HOUR).alias("window"))
           .agg(F.count_if(counts & (k == 0)).alias("pickups"), F.count_if(counts & (k == 1)).alias("_prev1"),
                F.count_if(counts & (k > 0)).alias("_prev3")))
    return (agg.where(F.col("pickups") > 0)
            .select(*keys, window_start_ntz().alias("hour_ts"), "pickups",
                    F.col("_prev1").cast("double").alias("prev_1h"),
                    (F.col("_prev3") / 3.0).alias("prev_3h_mean")))


def shifted_events(events: DataFrame, watermark_hours: int, shifts: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """A copy of each event shifted by each of ``shifts`` hours, under a watermark delayed by the longest."""
    shifted = events.select("*", F.explode(F.array(*[F.lit(i) for i in shifts])).alias("_shift"))
    shifted = shifted.withColumn("_shifted_time",
                                 F.col("event_time") + F.make_dt_interval(hours=F.col("_shift")))
    return shifted.withWatermark("_shifted_time", f"{watermark_hours + max(shifts)} hours")


def sliding_history(events: DataFrame, watermark_hours: int = 1) -> DataFrame:
    """City-wide (hour_ts, pickups, prev_1h, prev_3h_mean) from one aggregate."""
    return _history_windows(events, [], watermark_hours)


def zone_features(events: DataFrame, grid: Grid, watermark_hours: int = 1) -> DataFrame:
    """Per fixed-grid zone and hour: pickups, clock-hour history, hour and weekday
    (Monday 0), the features of the batch ``clock_features``.

    The watermark follows every good event; only events with both coordinates
    are counted in a zone.
    """
    # Events without a point stay in the stream and count nowhere: a filter on them
    # would move below the watermark, which must follow them too.
    zoned = shifted_events(assign_fixed_grid(events, grid).drop("lat_bin", "lon_bin"), watermark_hours)
    located = F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    out = _history_windows(zoned, ["zone_id"], watermark_hours, marked=True, counted=located)
    return out.select("zone_id", "hour_ts", "pickups", "prev_1h", "prev_3h_mean",
                      F.hour("hour_ts").alias("hour"), batch_weekday("hour_ts").alias("weekday"))


def zone_demand_shift(events: DataFrame, grid: Grid, start: dt.datetime, days: int = 7,
                      watermark_hours: int = 1) -> DataFrame:
    """Per fixed-grid zone and closed hour: its pickups beside the mean of the same hour on the days before.

    Only days whose hour began at or after ``start`` count, ``days`` of them at most;
    hours without events count as 0. On the first day there is no usual value.
    """
    zoned = shifted_events(assign_fixed_grid(events, grid).drop("lat_bin", "lon_bin"), watermark_hours,
                           tuple(24 * day for day in range(days + 1)))
    located = F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    began = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    in_topic = hour_floor(instant_to_ntz(F.col("event_time"))) >= began
    counts = (zoned.groupBy("zone_id", F.window("_shifted_time", HOUR).alias("window"))
              .agg(F.count_if(located & (F.col("_shift") == 0)).alias("pickups"),
                   F.count_if(located & (F.col("_shift") > 0) & in_topic).alias("_before"))
              .where(F.col("pickups") > 0)
              .select("zone_id", window_start_ntz().alias("hour_ts"), "pickups", "_before"))
    age = F.floor((ntz_epoch_seconds("hour_ts") - ntz_epoch_seconds(began)) / 86400)
    past = F.greatest(F.least(age, F.lit(days)), F.lit(0)).cast("int")
    usual = F.when(F.col("past_days") > 0, F.col("_before") / F.col("past_days"))
    return (counts.withColumn("past_days", past).withColumn("usual_pickups", usual)
            .select("zone_id", "hour_ts", "pickups", "past_days", "usual_pickups",
                    (F.col("pickups") - F.col("usual_pickups")).alias("change")))


def forecast_accuracy(events: DataFrame, watermark_hours: int = 1) -> DataFrame:
    """Each hour's forecast, made from the hour before it, beside what the closed hour brought.

    One aggregate counts an hour's events and those of the hour before, so forecasts
    and counts need no join of two streams. Hours whose previous hour had no events
    have no forecast and no row.
    """
    shifted = shifted_events(events, watermark_hours, (0, 1))
    counts = (shifted.groupBy(F.window("_shifted_time", HOUR).alias("window"))
              .agg(F.count_if(F.col("_shift") == 0).alias("actual"), F.count_if(F.col("_shift") == 1).alias("pickups"))
              .where(F.col("pickups") > 0)
              .select((window_start_ntz() - F.expr("INTERVAL 1 HOUR")).alias("hour_ts"), "actual", "pickups"))
    forecast = stream_features(counts, "actual").withColumn("predicted", linear_prediction())
    return forecast.select((F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_ts"), "predicted", "actual",
                           (F.col("predicted") - F.col("actual")).alias("error"))


def pickup_bursts(events: DataFrame, grid: Grid, gap: dt.timedelta, watermark_hours: int = 1) -> DataFrame:
    """Runs of pickups in a fixed-grid zone with no pause longer than ``gap``, each emitted once it is over.

    Returns zone_id, burst_start, burst_end and pickups. A late event can join two open bursts. Event times
    are whole seconds, so sessions that close a microsecond later also take in an event right at the gap's
    end; the watermark makes up for that microsecond.
    """
    located = F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    pause = f"{int(gap.total_seconds() * 1_000_000) + 1} microseconds"
    runs = (assign_fixed_grid(events, grid).withWatermark("event_time", f"{watermark_hours * 3_600_000_000 - 1} microseconds")
            .groupBy("zone_id", F.session_window("event_time", pause).alias("window"))
            .agg(F.count_if(located).alias("pickups"), F.max("event_time").alias("_last")))
    # Events without a point count nowhere, but the watermark follows them; see ``zone_features``.
    return runs.where("pickups > 0").select("zone_id", window_start_ntz().alias("burst_start"),
                                            instant_to_ntz(F.col("_last")).alias("burst_end"), "pickups")


def counts_with_weather(events: DataFrame, reports: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Each closed hour's pickups with its weather, from a stream of events and one of weather reports.

    Both streams have their own watermark, and an hour closes when the earlier one passes it. They
    meet in one aggregate by hour, whose state holds a count and the hour's few reports. Report
    times are read as UTC. Hours without pickups have no row, hours without reports null weather.
    """
    report = F.struct("_at", "report_id", *WEATHER_COLUMNS)
    weather = (timed_reports(reports).withColumn("event_time", ntz_to_instant(F.col("_at"))).withWatermark("event_time", watermark)
               .select("event_time", report.alias("report")))
    pickups = events.select("event_time").withWatermark("event_time", watermark)
    both = pickups.unionByName(weather, allowMissingColumns=True)
    return (both.groupBy(F.window("event_time", HOUR).alias("window"))
            .agg(F.count_if(F.col("report").isNull()).alias("pickups"), F.collect_set("report").alias("_reports"))
            .where("pickups > 0")
            .select(window_start_ntz().alias("hour_ts"), "pickups", summed_up(F.col("_reports")).alias("_weather"))
            .select("hour_ts", "pickups", "_weather.*"))


def stream_features(counts: DataFrame, *keep: str) -> DataFrame:
    """The streaming scorer's features for each city-wide hour: hour of day,
    weekday numbered Sunday 1 to Saturday 7, and both history features 0.0.
    Columns named in ``keep`` stay."""
    return counts.select(*keep, "pickups", "hour_ts", F.hour("hour_ts").alias("hour"),
                         stream_weekday("hour_ts").alias("weekday"),
                         F.lit(0.0).alias("prev_1h"), F.lit(0.0).alias("prev_3h_mean"))


def score_fixed(features: DataFrame) -> DataFrame:
    """Add the fixed linear predictor's forecast, columns in sink order."""
    return features.withColumn("predicted_next_hour_pickups", linear_prediction()) \
        .select(*STREAM_COLUMNS)


def score_model(features: DataFrame, model) -> DataFrame:
    """Add a fitted forecaster's forecast (nulls read as 0), columns in sink order."""
    return predict(model, features, "predicted_next_hour_pickups").select(*STREAM_COLUMNS)
