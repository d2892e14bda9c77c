"""The jobs run end to end on a data folder, plus table round trips.

Each query runs a job with its outputs in a fresh folder under the session's
checkpoint folder and returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_floor, instant_to_ntz, ntz_epoch_seconds
from demandcast.jobs import (aggregate, area_forecast, csv_feed, csv_forecast, day_ahead, forecast_range, ingest,
                             linear_predictor, publish, release, replay, report, score, stream, train, tune)
from demandcast.operators import demand, grid, merge, validation
from demandcast.plans.demand import (VALID_TRIPS_SQL, ZONE_HOUR_SQL, demand_zone_hours, ts_sql,
                                     valid_trips)
from demandcast.plans.models import stored_model
from demandcast.session import scratch_dir
from demandcast.sources.csv_files import write_headed_csv
from demandcast.sources.tables import load_grid, read_table, table_path
from demandcast.sources.topic import decode_messages, encode_events, text_messages

# Received-at time separating the base load from the late batch in the merge demo.
LATE_CUTOFF = dt.datetime(2022, 2, 1)
PARTITION_DAY = dt.date(2022, 1, 15)


def _aggregated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    out = scratch_dir(spark, "aggregate")
    zone_hour = aggregate.run(spark, table_path(data_dir, "trips"), table_path(data_dir, "grid_spec"), out)
    return zone_hour, out


def demand_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, profile and count: the zone-hour table the job writes."""
    return _aggregated(spark, data_dir)[0]


def forecast_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the aggregation job's output; one metrics row."""
    _, agg = _aggregated(spark, data_dir)
    return train.run(spark, f"{agg}/zone_hour", scratch_dir(spark, "train"),
                     grid_bounds_path=f"{agg}/grid_bounds")


def forecast_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth of the boosted trees chosen on later training hours, and its hold-out error."""
    _, agg = _aggregated(spark, data_dir)
    return tune.run(spark, f"{agg}/zone_hour", scratch_dir(spark, "tune"))


def forecast_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecasts with a range set on hours that the model never saw."""
    _, agg = _aggregated(spark, data_dir)
    return forecast_range.run(spark, f"{agg}/zone_hour", scratch_dir(spark, "range"))


def _restore_exports(lines: DataFrame, folder: str) -> None:
    """Add archived export lines to ``folder`` as headed CSV files, one per file_name."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_number").select("file_name", "line")
     .write.mode("append").partitionBy("file_name").text(folder))


def csv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecasts from a folder of headed CSV exports, restored from their archived lines."""
    exports = scratch_dir(spark, "exports")
    _restore_exports(read_table(spark, data_dir, "trip_csv_lines"), exports)
    return csv_forecast.run(spark, exports, table_path(data_dir, "grid_spec"), scratch_dir(spark, "csv-forecast"))


def csv_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-hour table kept current from a folder of CSV exports that arrive in two deliveries.

    Of the file names in text order, every other one comes first.
    """
    lines = read_table(spark, data_dir, "trip_csv_lines")
    # One row per file, so the window without a partition stays small.
    places = lines.select("file_name").distinct().withColumn("place", F.row_number().over(Window.orderBy("file_name")))
    exports, out = scratch_dir(spark, "exports"), scratch_dir(spark, "csv-feed")
    for odd in (1, 0):
        _restore_exports(lines.join(places.where(F.col("place") % 2 == odd), "file_name", "left_semi"), exports)
        table = csv_feed.run(spark, exports, table_path(data_dir, "grid_spec"), out)
    return table


def day_ahead_forecast_job(spark: SparkSession, data_dir: str, origin: dt.datetime = dt.datetime(2022, 1, 31)) -> DataFrame:
    """Pickups forecast per zone for each of the 24 hours from ``origin`` on."""
    return day_ahead.run(spark, table_path(data_dir, "trips"), table_path(data_dir, "grid_spec"),
                         scratch_dir(spark, "day-ahead"), origin)


def named_area_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecasts for every named area and hour."""
    return area_forecast.run(spark, *[table_path(data_dir, t) for t in ("trips", "grid_spec", "named_areas")],
                             scratch_dir(spark, "area-forecast"))


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every zone-hour row from the saved boosted-tree model."""
    _, agg = _aggregated(spark, data_dir)
    _, model_path = stored_model(spark, data_dir)
    return score.run(spark, f"{agg}/zone_hour", model_path, scratch_dir(spark, "predictions"),
                     overwrite=True)


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed event-time hours of the topic scored by the saved model."""
    _, model_path = stored_model(spark, data_dir)
    return stream.run(spark, scratch_dir(spark, "stream-job"), model_path,
                      source=table_path(data_dir, "pickup_messages"))


def demand_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals, batch and stream actual versus predicted, ranked importances."""
    _, agg = _aggregated(spark, data_dir)
    _, model_path = stored_model(spark, data_dir)
    predictions = scratch_dir(spark, "predictions")
    score.run(spark, f"{agg}/zone_hour", model_path, predictions, overwrite=True)
    stream_out = scratch_dir(spark, "stream-job")
    stream.run(spark, stream_out, model_path, source=table_path(data_dir, "pickup_messages"))
    return report.run(spark, f"{agg}/zone_hour", predictions, stream_out, model_path,
                      scratch_dir(spark, "report"))


def event_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip as the JSON pickup event the stream consumes."""
    return encode_events(valid_trips(spark, data_dir))


def event_publishing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean trips to a folder topic slice by slice; the messages read back,
    decoded, with their slice."""
    work = scratch_dir(spark, "publish")
    trips = valid_trips(spark, data_dir)
    publish.run(spark, trips, f"{work}/staging", topic_dir=f"{work}/topic")
    sent = text_messages(spark.read.text(f"{work}/topic"))
    decoded = decode_messages(sent)
    staged = spark.read.parquet(f"{work}/staging")
    # the slice of a message is recomputed from its decoded time, as a consumer would
    first_hour = staged.where(F.col("slice") == 0).select(F.min("pickup_datetime")).scalar()
    hours = (ntz_epoch_seconds(hour_floor("pickup_datetime"))
             - ntz_epoch_seconds(hour_floor(first_hour))) / 3600
    return decoded.select("pickup_datetime", "pickup_latitude", "pickup_longitude",
                          hours.cast("bigint").alias("slice"))


def trip_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips published as topic records, read back as a stream and scored hour by hour
    with a predictor loaded from its file."""
    return replay.run(spark, valid_trips(spark, data_dir), scratch_dir(spark, "replay"), linear_predictor.__file__)


def trip_release_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Trip counts by day and area that can be published, as no row stands for fewer than ``k`` trips."""
    return release.run(spark, *[table_path(data_dir, t) for t in ("trips", "grid_spec", "named_areas")],
                       scratch_dir(spark, "release"), k)


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips from the raw CSV export lines, bound by header name."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return ingest.run(spark, lines, scratch_dir(spark, "ingest"))


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad CSV export lines with file name, line number, text and reason."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    out = scratch_dir(spark, "ingest")
    ingest.run(spark, lines, out)
    return spark.read.parquet(f"{out}/quarantine")


def zone_hour_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-hour table written as headed CSV and read back by header name."""
    path = scratch_dir(spark, "zone-hour-csv")
    write_headed_csv(demand_zone_hours(spark, data_dir), path, overwrite=True)
    return aggregate.read_zone_hour(spark, path)


def zone_hour_partitioned_write(spark: SparkSession, data_dir: str,
                                day: dt.date = PARTITION_DAY) -> DataFrame:
    """Store the zone-hour table partitioned by day, rewrite one day alone, and
    read that day back (only its partition is scanned)."""
    path = scratch_dir(spark, "zone-hour-by-day")
    rows = demand_zone_hours(spark, data_dir).withColumn("day", F.to_date("hour_ts"))
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    # rewriting one day replaces that partition only
    (rows.where(F.col("day") == F.lit(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    stored = spark.read.parquet(path)
    return (stored.where(F.col("day") == F.lit(day))
            .select(F.col("day").cast("date").alias("day"), "zone_id", "hour_ts", "pickups"))


def zone_hour_late_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = LATE_CUTOFF,
                         grid_id: int = 1) -> DataFrame:
    """Base zone-hour table from trips received before ``cutoff`` (UTC), then the late
    batch merged in, then the same batch merged again (a no-op)."""
    g = load_grid(spark, data_dir, grid_id)
    trips = validation.validate_trips(read_table(spark, data_dir, "trips"), g)
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    received = instant_to_ntz(F.col("received_at"))

    def counts(rows):
        return demand.zone_hour_counts(grid.assign_fixed_grid(rows, g))

    table = scratch_dir(spark, "zone-hour-merge")
    merge.create(spark, table, counts(trips.where(received < cut)))
    batch_id = f"received>={cutoff.isoformat()}"
    merge.merge_batch(spark, table, counts(trips.where(received >= cut)), batch_id)
    return merge.merge_batch(spark, table, counts(trips.where(received >= cut)), batch_id)


# --- reference SQL -------------------------------------------------------------------
# Plain SQL (DuckDB dialect) stating what each query of the same name returns.

DEMAND_AGGREGATION_JOB_SQL = ZONE_HOUR_SQL

ZONE_HOUR_CSV_ROUND_TRIP_SQL = ZONE_HOUR_SQL

ZONE_HOUR_PARTITIONED_WRITE_SQL = f"""
SELECT hour_ts::DATE AS day, zone_id, hour_ts, pickups FROM ({ZONE_HOUR_SQL})
WHERE hour_ts::DATE = DATE '2022-01-15'"""

ZONE_HOUR_LATE_MERGE_SQL = f"""
WITH g AS (SELECT * FROM grid_spec WHERE grid_id = 1),
v AS ({VALID_TRIPS_SQL})
SELECT len([i FOR i IN range(1, g.lat_bins) IF pickup_latitude > g.lat_min + i * ((g.lat_max - g.lat_min) / g.lat_bins)])::VARCHAR
       || '_' ||
       len([i FOR i IN range(1, g.lon_bins) IF pickup_longitude > g.lon_min + i * ((g.lon_max - g.lon_min) / g.lon_bins)])::VARCHAR
       AS zone_id,
       date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS pickups,
       bool_or(received_at >= TIMESTAMPTZ '2022-02-01 00:00:00+00') AS changed
FROM v, g GROUP BY 1, 2"""

EVENT_PUBLISHING_JOB_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL})
SELECT pickup_datetime, pickup_latitude, pickup_longitude,
       ((epoch(date_trunc('hour', pickup_datetime)) - (SELECT epoch(min(date_trunc('hour', pickup_datetime))) FROM v))
        / 3600)::BIGINT AS slice
FROM v"""

TRIP_REPLAY_JOB_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
h AS (SELECT date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS pickups FROM v GROUP BY 1)
SELECT pickups, hour_ts, hour(hour_ts)::INT AS hour, (dayofweek(hour_ts) + 1)::INT AS weekday,
       0.0::DOUBLE AS prev_1h, 0.0::DOUBLE AS prev_3h_mean,
       0.6 * pickups + 0.01 * hour(hour_ts) + 0.02 * (dayofweek(hour_ts) + 1) AS predicted_next_hour_pickups
FROM h WHERE hour_ts + INTERVAL 1 HOUR <= (SELECT max(pickup_datetime) FROM v) - INTERVAL 1 HOUR"""

TRIP_RELEASE_JOB_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, * FROM ({VALID_TRIPS_SQL})),
ends AS (SELECT n, 'from' AS side, pickup_latitude AS lat, pickup_longitude AS lon FROM p
         UNION ALL SELECT n, 'to', dropoff_latitude, dropoff_longitude FROM p
         WHERE NOT isnan(dropoff_latitude) AND NOT isnan(dropoff_longitude)),
i AS (SELECT area_id, boundary, unnest(range(1, len(boundary) + 1)) AS i FROM named_areas),
e AS (SELECT area_id, boundary[i] AS a, boundary[i % len(boundary) + 1] AS b FROM i),
x AS (SELECT n, side, area_id FROM ends, e
      WHERE (a.lat > lat) <> (b.lat > lat) AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
      GROUP BY 1, 2, 3 HAVING count(*) % 2 = 1),
f AS (SELECT n, side, area_id, borough FROM (SELECT n, side, min(area_id) AS area_id FROM x GROUP BY 1, 2) JOIN named_areas USING (area_id)),
t AS (SELECT pickup_datetime::DATE AS day, s.area_id AS from_area, d.area_id AS to_area, s.borough AS from_borough, d.borough AS to_borough
      FROM p LEFT JOIN f s ON p.n = s.n AND s.side = 'from' LEFT JOIN f d ON p.n = d.n AND d.side = 'to'),
c AS (SELECT *, count(*) AS trips FROM t GROUP BY ALL)
SELECT day, 'area' AS level, from_area, to_area, from_borough, to_borough, trips FROM c WHERE trips >= 5
UNION ALL
SELECT day, 'borough', NULL, NULL, from_borough, to_borough, sum(trips) FROM c WHERE trips < 5
GROUP BY day, from_borough, to_borough HAVING sum(trips) >= 5"""

_FIELD = "NULLIF(trim(f[list_position(names, '{name}')]), '')"
_TYPED = {
    "pickup_datetime": ts_sql(_FIELD.format(name="pickup_datetime")),
    "dropoff_datetime": ts_sql(_FIELD.format(name="dropoff_datetime")),
    **{c: f"TRY_CAST({_FIELD.format(name=c)} AS DOUBLE)" for c in (
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
        "trip_distance_km", "fare_amount", "tip_amount", "total_amount")},
    "passenger_count": f"TRY_CAST({_FIELD.format(name='passenger_count')} AS INTEGER)",
    "vendor_id": f"TRY_CAST({_FIELD.format(name='vendor_id')} AS INTEGER)",
    "payment_type": _FIELD.format(name="payment_type"),
}

TRIP_CSV_INGEST_SQL = f"""
WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\\r$', '') AS txt FROM trip_csv_lines),
h AS (SELECT file_name, list_transform(string_split(txt, ','), lambda x: trim(x)) AS names FROM l WHERE line_number = 1),
d AS (SELECT l.file_name, l.line_number, h.names, string_split(l.txt, ',') AS f
      FROM l JOIN h USING (file_name)
      WHERE l.line_number > 1 AND trim(l.txt) <> '' AND NOT starts_with(l.txt, '#'))
SELECT file_name, line_number, {", ".join(f"{v} AS {k}" for k, v in _TYPED.items())}
FROM d WHERE len(f) = len(names)"""

CSV_FEED_JOB_SQL = f"""
WITH t AS ({TRIP_CSV_INGEST_SQL}),
p AS (SELECT file_name, row_number() OVER (ORDER BY file_name) % 2 AS first
      FROM (SELECT DISTINCT file_name FROM trip_csv_lines)),
d AS (SELECT t.* EXCLUDE (file_name, line_number), max(first) AS first FROM t JOIN p USING (file_name) GROUP BY ALL),
g AS (SELECT * FROM grid_spec WHERE grid_id = 1)
SELECT len([i FOR i IN range(1, g.lat_bins) IF pickup_latitude > g.lat_min + i * ((g.lat_max - g.lat_min) / g.lat_bins)])::VARCHAR
       || '_' ||
       len([i FOR i IN range(1, g.lon_bins) IF pickup_longitude > g.lon_min + i * ((g.lon_max - g.lon_min) / g.lon_bins)])::VARCHAR
       AS zone_id,
       date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS pickups, count(*) FILTER (WHERE first = 0) AS added_last
FROM d, g
WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2022-02-01'
  AND NOT isnan(pickup_latitude) AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN g.lat_min AND g.lat_max AND pickup_longitude BETWEEN g.lon_min AND g.lon_max
GROUP BY 1, 2"""

CSV_INGEST_QUARANTINE_SQL = """
WITH l AS (SELECT file_name, line_number, line, regexp_replace(line, '\\r$', '') AS txt FROM trip_csv_lines),
h AS (SELECT file_name, len(string_split(txt, ',')) AS n FROM l WHERE line_number = 1)
SELECT l.file_name, l.line_number, l.line,
       CASE WHEN h.n IS NULL THEN 'no_header' ELSE 'field_count' END AS reason
FROM l LEFT JOIN h USING (file_name)
WHERE l.line_number > 1 AND trim(l.txt) <> '' AND NOT starts_with(l.txt, '#')
  AND (h.n IS NULL OR len(string_split(l.txt, ',')) <> h.n)"""
