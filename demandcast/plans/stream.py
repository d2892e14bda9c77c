"""Streaming queries over the pickup topic.

The topic is the ``pickup_messages`` table of a data folder, read as a file
stream from its earliest message (one micro-batch when drained with
``availableNow``), or a folder that a replay appends message files to.  Each
query writes to a file sink with its checkpoint in a fresh folder under the
session's checkpoint folder and returns what the sink holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_floor, instant_to_ntz
from demandcast.operators import models
from demandcast.plans.demand import ts_sql
from demandcast.plans.models import CLOCK_GBT, stored_model
from demandcast.sources.csv_files import read_part_files
from demandcast.sources.tables import load_grid, read_table, stream_table, table_path
from demandcast.sources.topic import append_messages, decode, read_message_stream
from demandcast.session import scratch_dir
from demandcast.streaming import hourly, late
from demandcast.streaming.events import decoded, good_events
from demandcast.streaming.runner import run_stream

# Broker time at which the restart demonstration stops its first run.
RESTART_AT = dt.datetime(2022, 1, 16)
# When the topic began: no earlier hour counts as history.
TOPIC_START = dt.datetime(2022, 1, 1)
STREAM_SCHEMA = ("pickups bigint, hour_ts timestamp_ntz, hour int, weekday int, prev_1h double, "
                 "prev_3h_mean double, predicted_next_hour_pickups double")


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, "pickup_messages"))


def _sink(spark: SparkSession, stream: DataFrame, purpose: str, conf: dict | None = None) -> DataFrame:
    """Drain ``stream`` into a fresh Parquet sink and return its committed rows."""
    work = scratch_dir(spark, purpose)
    run_stream(stream, f"{work}/out", f"{work}/out/_chk", conf=conf)
    return spark.read.parquet(f"{work}/out")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events per event-time hour, each hour emitted once the watermark passes it."""
    counts = hourly.hourly_counts(good_events(message_stream(spark, data_dir)))
    return _sink(spark, counts, "stream-hourly").select("hour_ts", "pickups")


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emitted hour scored by the fixed predictor on the stream's features,
    written as headerless CSV part files and read back by position."""
    work = scratch_dir(spark, "stream-scores")
    scored = hourly.score_fixed(hourly.stream_features(
        hourly.hourly_counts(good_events(message_stream(spark, data_dir)))))
    run_stream(scored, f"{work}/out", f"{work}/out/_chk", fmt="csv")
    return read_part_files(spark, f"{work}/out", STREAM_SCHEMA)


def _replay_in_two_runs(spark: SparkSession, data_dir: str, build, fmt: str, purpose: str,
                        tag_run: bool) -> str:
    """Replay the topic into a file topic in two parts split at ``RESTART_AT``
    (broker time), running the stream after each part with one checkpoint."""
    work = scratch_dir(spark, purpose)
    topic, out = f"{work}/topic", f"{work}/out"
    messages = read_table(spark, data_dir, "pickup_messages")
    cut = F.lit(RESTART_AT.isoformat(sep=" ")).cast("timestamp_ntz")
    broker_wall = instant_to_ntz(F.col("broker_time"))
    for run, part in ((1, broker_wall < cut), (2, broker_wall >= cut)):
        append_messages(messages.where(part), topic)
        stream = build(read_message_stream(spark, topic))
        if tag_run:
            stream = stream.withColumn("run", F.lit(run))
        run_stream(stream, out, f"{out}/_chk", fmt=fmt)
    return out


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts over two runs from one checkpoint; each row names its run."""
    def build(stream):
        return hourly.hourly_counts(good_events(stream))
    out = _replay_in_two_runs(spark, data_dir, build, "parquet", "stream-restart", tag_run=True)
    return spark.read.parquet(out).select("hour_ts", "pickups", F.col("run").cast("int"))


def stream_part_file_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the scoring stream wrote over a stop and a restart, read back from
    its headerless CSV part files by position with the writer's schema."""
    def build(stream):
        return hourly.score_fixed(hourly.stream_features(hourly.hourly_counts(good_events(stream))))
    out = _replay_in_two_runs(spark, data_dir, build, "csv", "stream-parts", tag_run=False)
    return read_part_files(spark, out, STREAM_SCHEMA)


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted pickups per hour over the stream's written predictions."""
    return (stream_part_file_union(spark, data_dir).groupBy("hour_ts")
            .agg(F.sum("pickups").cast("bigint").alias("actual"),
                 F.sum("predicted_next_hour_pickups").alias("predicted")))


def batch_hourly_counts(messages: DataFrame) -> DataFrame:
    """Good events per event-time hour counted in batch, without a watermark."""
    ev = good_events(messages)
    return (ev.groupBy(hour_floor(instant_to_ntz(F.col("event_time"))).alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts beside batch counts of the same good events, per emitted hour."""
    stream = stream_hourly_counts(spark, data_dir).withColumnRenamed("pickups", "stream_pickups")
    batch = batch_hourly_counts(read_table(spark, data_dir, "pickup_messages")) \
        .withColumnRenamed("pickups", "batch_pickups")
    return (stream.join(batch, "hour_ts", "left")
            .select("hour_ts", "stream_pickups", "batch_pickups",
                    F.coalesce(F.col("stream_pickups") == F.col("batch_pickups"), F.lit(False))
                    .alias("equal")))


def late_data_by_day(messages: DataFrame, watermark_hours: int = 1) -> DataFrame:
    """What a one-hour watermark drops when the topic is consumed one broker-time
    day per micro-batch.

    Batch k's watermark is the latest good event time of the batches before it
    minus the delay, so it is a running maximum over one row per day; that
    small table is joined back to the events by day.
    """
    ev = (good_events(messages, keep=("broker_time",))
          .select(F.to_date(instant_to_ntz(F.col("broker_time"))).alias("batch_day"),
                  instant_to_ntz(F.col("event_time")).alias("t")))
    delay = F.expr(f"INTERVAL {int(watermark_hours)} HOURS")
    per_day = ev.groupBy("batch_day").agg(F.max("t").alias("day_max"))
    before = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("batch_day", (F.max("day_max").over(before) - delay).alias("watermark"))
    final_mark = ev.select(F.max("t") - delay).scalar()
    hour_ts = hour_floor(F.col("t"))
    dropped = F.coalesce(hour_ts + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"), F.lit(False))
    # one row per broker day: bounded by the days the topic covers, not by events
    return (ev.join(F.broadcast(marks), "batch_day")
            .groupBy(hour_ts.alias("hour_ts"))
            .agg(F.count_if(~dropped).alias("counted"), F.count_if(dropped).alias("dropped"))
            .withColumn("emitted", F.coalesce(
                F.col("hour_ts") + F.expr("INTERVAL 1 HOUR") <= final_mark, F.lit(False))))


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window: events counted and dropped by the watermark in daily micro-batches."""
    return late_data_by_day(read_table(spark, data_dir, "pickup_messages"))


def counts_and_late_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic counted hour by hour, one broker-time day a run, with all late events listed.

    Every run resumes from the checkpoint of the day before, as a nightly job would.
    """
    work = scratch_dir(spark, "stream-late")
    day = F.to_date(instant_to_ntz(F.col("broker_time")))
    read_table(spark, data_dir, "pickup_messages").withColumn("day", day).write.partitionBy("day").parquet(f"{work}/days")
    messages = spark.read.parquet(f"{work}/days")
    days = [row.day for row in messages.select("day").distinct().orderBy("day").collect()]
    for day in days:
        append_messages(messages.where(F.col("day") == day), f"{work}/topic")
        events = good_events(read_message_stream(spark, f"{work}/topic"), keep=("topic_partition", "msg_offset"))
        # An hour that closes with a day's last event may be written the day after, except on the last day.
        conf = late.STATE_CONF | {"spark.sql.streaming.noDataMicroBatches.enabled": str(day == days[-1]).lower()}
        run_stream(late.counts_and_late_events(events), f"{work}/out", f"{work}/out/_chk", conf=conf)
    return spark.read.parquet(f"{work}/out")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event that came after its hour was closed, with the watermark that closed it."""
    return late.late_events(counts_and_late_by_day(spark, data_dir))


def stream_zone_features(spark: SparkSession, data_dir: str, grid_id: int = 1) -> DataFrame:
    """Per fixed-grid zone and emitted hour: pickups and real clock-hour history."""
    g = load_grid(spark, data_dir, grid_id)
    feats = hourly.zone_features(good_events(message_stream(spark, data_dir)), g)
    return _sink(spark, feats, "stream-zones")


def stream_zone_scores(spark: SparkSession, data_dir: str, grid_id: int = 1) -> DataFrame:
    """Per fixed-grid zone and closed stream hour: the clock-hour features and the
    forecast of the boosted trees fitted on the batch clock features, so live
    forecasts use the same history the model was trained on."""
    model, _ = stored_model(spark, data_dir, CLOCK_GBT)
    g = load_grid(spark, data_dir, grid_id)
    feats = hourly.zone_features(good_events(message_stream(spark, data_dir)), g)
    scored = models.predict(model, feats, "predicted_next_hour_pickups")
    return _sink(spark, scored, "stream-zone-scores")


def stream_sliding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide emitted hours with clock-hour history from one sliding aggregate."""
    feats = hourly.sliding_history(good_events(message_stream(spark, data_dir)))
    return _sink(spark, feats, "stream-history").select("hour_ts", "pickups", "prev_1h", "prev_3h_mean")


def stream_zone_demand_shift(spark: SparkSession, data_dir: str, start: dt.datetime = TOPIC_START,
                             grid_id: int = 1) -> DataFrame:
    """Each zone's closed hour beside its mean at that hour over the past week."""
    shift = hourly.zone_demand_shift(good_events(message_stream(spark, data_dir)), load_grid(spark, data_dir, grid_id),
                                     start)
    return _sink(spark, shift, "stream-shift")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live forecasts beside the counts of the hours they were made for, as those hours close."""
    return _sink(spark, hourly.forecast_accuracy(good_events(message_stream(spark, data_dir))), "stream-accuracy")


def stream_pickup_bursts(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=10),
                         grid_id: int = 1) -> DataFrame:
    """Runs of pickups in a zone without a pause longer than ``gap``, whatever clock hours they cross."""
    bursts = hourly.pickup_bursts(good_events(message_stream(spark, data_dir)), load_grid(spark, data_dir, grid_id), gap)
    return _sink(spark, bursts, "stream-bursts")


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed hour's pickups with its weather, from the two live streams."""
    joined = hourly.counts_with_weather(good_events(message_stream(spark, data_dir)),
                                        stream_table(spark, data_dir, "weather_reports"))
    return _sink(spark, joined, "stream-weather")


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad messages with the reason, routed to a quarantine sink."""
    bad = (decode(message_stream(spark, data_dir), keep=("topic_partition", "msg_offset"))
           .where(F.col("reason").isNotNull())
           .select("topic_partition", "msg_offset", "reason", "value_text"))
    return _sink(spark, bad, "stream-quarantine")


def stream_dedup_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts where producer retries (byte-identical bodies) count once."""
    ev = good_events(message_stream(spark, data_dir), keep=("msg_value",))
    return _sink(spark, hourly.dedup_hourly_counts(ev), "stream-dedup").select("hour_ts", "pickups")


def event_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic message decoded into a typed pickup event; bad ones keep nulls."""
    d = decoded(read_table(spark, data_dir, "pickup_messages"), keep=("topic_partition", "msg_offset"))
    return d.select("topic_partition", "msg_offset", "good",
                    instant_to_ntz(F.col("event_time")).alias("pickup_datetime"),
                    "pickup_latitude", "pickup_longitude")


# --- reference SQL -------------------------------------------------------------------
# Plain SQL (DuckDB dialect) stating what each query of the same name returns.  With
# the topic drained as one micro-batch nothing is late, and a window is emitted when
# its end is at most the latest good event time minus one hour.

_EVENT_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.000)?"

DECODED_MESSAGES_SQL = f"""
SELECT *, obj IS NOT NULL AND t IS NOT NULL AS good
FROM (
  SELECT *, CASE WHEN regexp_full_match(obj->>'pickup_datetime', '{_EVENT_TIME}')
                 THEN try_strptime(substr(obj->>'pickup_datetime', 1, 19), '%Y-%m-%dT%H:%M:%S') END AS t,
         TRY_CAST(obj->>'pickup_latitude' AS DOUBLE) AS lat,
         TRY_CAST(obj->>'pickup_longitude' AS DOUBLE) AS lon
  FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                       THEN txt END AS obj
        FROM (SELECT *, try(decode(msg_value)) AS txt FROM pickup_messages)))"""

_GOOD = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE good"
_CLOSED = f"date_trunc('hour', t) + INTERVAL 1 HOUR <= (SELECT max(t) FROM ({_GOOD})) - INTERVAL 1 HOUR"

EVENT_DECODING_SQL = f"""
SELECT topic_partition, msg_offset, good, CASE WHEN good THEN t END AS pickup_datetime,
       lat AS pickup_latitude, lon AS pickup_longitude
FROM ({DECODED_MESSAGES_SQL})"""

STREAM_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', t) AS hour_ts, count(*) AS pickups FROM ({_GOOD}) WHERE {_CLOSED} GROUP BY 1"""

_P_STREAM = "0.6 * pickups + 0.25 * 0.0 + 0.15 * 0.0 + 0.01 * hour + 0.02 * weekday"

STREAM_SCORES_SQL = f"""
SELECT pickups, hour_ts, hour, weekday, 0.0::DOUBLE AS prev_1h, 0.0::DOUBLE AS prev_3h_mean,
       {_P_STREAM} AS predicted_next_hour_pickups
FROM (SELECT *, hour(hour_ts)::INT AS hour, (dayofweek(hour_ts) + 1)::INT AS weekday
      FROM ({STREAM_HOURLY_COUNTS_SQL}))"""

STREAM_BATCH_PARITY_SQL = f"""
SELECT hour_ts, pickups AS stream_pickups, pickups AS batch_pickups, true AS equal
FROM ({STREAM_HOURLY_COUNTS_SQL})"""

STREAM_DEDUP_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', t) AS hour_ts, count(DISTINCT msg_value) AS pickups
FROM ({_GOOD}) WHERE {_CLOSED} GROUP BY 1"""

STREAM_MESSAGE_QUARANTINE_SQL = f"""
SELECT topic_partition, msg_offset, CASE WHEN obj IS NULL THEN 'not_json' ELSE 'no_time' END AS reason,
       txt AS value_text
FROM ({DECODED_MESSAGES_SQL}) WHERE NOT good"""

_SLIDING = """
SELECT {keys} h AS hour_ts, n AS pickups,
       coalesce((SELECT sum(n) FROM c c1 WHERE {match} c1.h = c.h - INTERVAL 1 HOUR), 0)::DOUBLE AS prev_1h,
       coalesce((SELECT sum(n) FROM c c3 WHERE {match} c3.h >= c.h - INTERVAL 3 HOUR AND c3.h < c.h), 0) / 3.0
         AS prev_3h_mean
FROM c WHERE h + INTERVAL 1 HOUR <= (SELECT max(t) FROM ({good})) - INTERVAL 1 HOUR"""

STREAM_SLIDING_HISTORY_SQL = (
    f"WITH c AS (SELECT date_trunc('hour', t) AS h, count(*) AS n FROM ({_GOOD}) GROUP BY 1)"
    + _SLIDING.format(keys="", match="", good=_GOOD))

_ZONE_COUNTS = f"""
WITH g AS (SELECT * FROM grid_spec WHERE grid_id = 1),
z AS (SELECT len([i FOR i IN range(1, g.lat_bins) IF lat > g.lat_min + i * ((g.lat_max - g.lat_min) / g.lat_bins)])::VARCHAR
             || '_' ||
             len([i FOR i IN range(1, g.lon_bins) IF lon > g.lon_min + i * ((g.lon_max - g.lon_min) / g.lon_bins)])::VARCHAR
             AS zone_id, t
      FROM ({_GOOD}), g WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT zone_id, date_trunc('hour', t) AS h, count(*) AS n FROM z GROUP BY 1, 2)"""

STREAM_ZONE_FEATURES_SQL = _ZONE_COUNTS + """
SELECT *, hour(hour_ts)::INT AS hour, (isodow(hour_ts) - 1)::INT AS weekday FROM (
""" + _SLIDING.format(keys="zone_id,", match="zone_id = c.zone_id AND", good=_GOOD).replace(
    "FROM c c1 WHERE zone_id", "FROM c c1 WHERE c1.zone_id").replace(
    "FROM c c3 WHERE zone_id", "FROM c c3 WHERE c3.zone_id") + ")"

STREAM_ZONE_DEMAND_SHIFT_SQL = _ZONE_COUNTS + f"""
SELECT *, pickups - usual_pickups AS change FROM (
  SELECT zone_id, h AS hour_ts, n AS pickups, past_days,
         CASE WHEN past_days > 0 THEN coalesce((
           SELECT sum(n) FROM c b WHERE b.zone_id = c.zone_id AND b.h >= TIMESTAMP '2022-01-01 00:00:00'
             AND b.h IN (c.h - INTERVAL 1 DAY, c.h - INTERVAL 2 DAY, c.h - INTERVAL 3 DAY, c.h - INTERVAL 4 DAY,
                         c.h - INTERVAL 5 DAY, c.h - INTERVAL 6 DAY, c.h - INTERVAL 7 DAY)), 0) / past_days
         END AS usual_pickups
  FROM (SELECT *, greatest(0, least(7, floor(epoch(h - TIMESTAMP '2022-01-01 00:00:00') / 86400)))::INT AS past_days
        FROM c) c
  WHERE h + INTERVAL 1 HOUR <= (SELECT max(t) FROM ({_GOOD})) - INTERVAL 1 HOUR)"""

STREAM_FORECAST_ACCURACY_SQL = f"""
WITH n AS (SELECT date_trunc('hour', t) AS h, count(*) AS n FROM ({_GOOD}) GROUP BY 1)
SELECT s.hour_ts + INTERVAL 1 HOUR AS hour_ts, predicted_next_hour_pickups AS predicted, coalesce(n.n, 0) AS actual,
       predicted_next_hour_pickups - coalesce(n.n, 0) AS error
FROM ({STREAM_SCORES_SQL}) s LEFT JOIN n ON n.h = s.hour_ts + INTERVAL 1 HOUR
WHERE s.hour_ts + INTERVAL 2 HOUR <= (SELECT max(t) FROM ({_GOOD})) - INTERVAL 1 HOUR"""

STREAM_PICKUP_BURSTS_SQL = _ZONE_COUNTS[:_ZONE_COUNTS.rindex(",\nc AS")] + f""",
s AS (SELECT *, coalesce(t > lag(t) OVER o + INTERVAL 10 MINUTE, true)::INT AS new FROM z WINDOW o AS (PARTITION BY zone_id ORDER BY t)),
b AS (SELECT *, sum(new) OVER (PARTITION BY zone_id ORDER BY t) AS burst FROM s)
SELECT zone_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS pickups FROM b GROUP BY zone_id, burst
HAVING max(t) + INTERVAL 10 MINUTE <= (SELECT max(t) FROM ({_GOOD})) - INTERVAL 1 HOUR"""

STREAM_WEATHER_JOIN_SQL = f"""
WITH r AS (SELECT *, {ts_sql('observed_at')} AS t FROM weather_reports),
c AS (SELECT * FROM r WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY t ORDER BY report_id DESC) = 1),
w AS (SELECT date_trunc('hour', t) AS hour_ts,
             avg(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS temperature_c,
             sum(precipitation_mm) FILTER (WHERE NOT isnan(precipitation_mm)) AS precipitation_mm,
             avg(wind_kmh) FILTER (WHERE NOT isnan(wind_kmh)) AS wind_kmh FROM c GROUP BY 1)
SELECT n.*, temperature_c, precipitation_mm, wind_kmh FROM ({STREAM_HOURLY_COUNTS_SQL}) n LEFT JOIN w USING (hour_ts)
WHERE hour_ts + INTERVAL 2 HOUR <= (SELECT max(t) FROM c)"""

STREAM_LATE_DATA_SQL = f"""
WITH e AS (SELECT (broker_time AT TIME ZONE 'UTC')::DATE AS batch_day, t FROM ({_GOOD})),
d AS (SELECT batch_day, max(t) AS day_max FROM e GROUP BY 1),
w AS (SELECT batch_day, max(day_max) OVER (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 1 HOUR AS watermark FROM d),
x AS (SELECT date_trunc('hour', t) AS hour_ts,
             coalesce(date_trunc('hour', t) + INTERVAL 1 HOUR <= watermark, false) AS dropped
      FROM e JOIN w USING (batch_day))
SELECT hour_ts, count(*) FILTER (WHERE NOT dropped) AS counted, count(*) FILTER (WHERE dropped) AS dropped,
       hour_ts + INTERVAL 1 HOUR <= (SELECT max(t) FROM e) - INTERVAL 1 HOUR AS emitted
FROM x GROUP BY 1"""

STREAM_LATE_EVENTS_SQL = f"""
WITH e AS (SELECT *, (broker_time AT TIME ZONE 'UTC')::DATE AS batch_day FROM ({_GOOD})),
w AS (SELECT batch_day, max(max(t)) OVER (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 1 HOUR AS watermark FROM e GROUP BY 1)
SELECT topic_partition, msg_offset, t AS pickup_datetime, date_trunc('hour', t) AS hour_ts, watermark
FROM e JOIN w USING (batch_day) WHERE date_trunc('hour', t) + INTERVAL 1 HOUR <= watermark"""

STREAM_RESTART_SQL = f"""
WITH e AS (SELECT t, (broker_time AT TIME ZONE 'UTC') < TIMESTAMP '2022-01-16 00:00:00' AS first_run
           FROM ({_GOOD})),
m AS (SELECT max(t) FILTER (WHERE first_run) - INTERVAL 1 HOUR AS wm1, max(t) - INTERVAL 1 HOUR AS wm2 FROM e),
k AS (SELECT date_trunc('hour', t) AS hour_ts, first_run FROM e, m
      WHERE first_run OR wm1 IS NULL OR date_trunc('hour', t) + INTERVAL 1 HOUR > wm1)
SELECT hour_ts, count(*) AS pickups,
       CASE WHEN hour_ts + INTERVAL 1 HOUR <= max(m.wm1) THEN 1 ELSE 2 END AS run
FROM k, m GROUP BY hour_ts HAVING hour_ts + INTERVAL 1 HOUR <= max(m.wm2)"""

STREAM_PART_FILE_UNION_SQL = f"""
SELECT pickups, hour_ts, hour, weekday, 0.0::DOUBLE AS prev_1h, 0.0::DOUBLE AS prev_3h_mean,
       {_P_STREAM} AS predicted_next_hour_pickups
FROM (SELECT *, hour(hour_ts)::INT AS hour, (dayofweek(hour_ts) + 1)::INT AS weekday
      FROM ({STREAM_RESTART_SQL}))"""

STREAM_REPORT_SQL = f"""
SELECT hour_ts, sum(pickups)::BIGINT AS actual, sum(predicted_next_hour_pickups) AS predicted
FROM ({STREAM_PART_FILE_UNION_SQL}) GROUP BY 1"""
