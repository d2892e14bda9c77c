"""Batch demand queries over the trip table.

The pipeline's spine is: raw trips -> validated trips -> 20x20 data-driven grid
-> zone-hour counts.  Everything after the counts works on a table bounded by
zones x hours, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import parse_local_time
from demandcast.operators import demand, grid, validation
from demandcast.session import checkpoint_root
from demandcast.sources.tables import load_grid, read_table

# Default grid size of the data-driven grid (bins per axis).
GRID_BINS = 20


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def valid_trips(spark: SparkSession, data_dir: str, grid_id: int = 1) -> DataFrame:
    """Distinct trips with a pickup time in January 2022 inside grid ``grid_id``'s box."""
    return validation.validate_trips(raw_trips(spark, data_dir), load_grid(spark, data_dir, grid_id))


def zoned_valid_trips(spark: SparkSession, data_dir: str, grid_id: int = 1, validate=validation.validate_trips) -> DataFrame:
    """Validated trips, as ``validate`` returns them, with their cell of the grid spanned by their own extent.

    Minimum and maximum do not change when exact repeats are removed, so the
    extent is taken from the filtered rows before the de-duplication shuffle.
    """
    box = load_grid(spark, data_dir, grid_id)
    raw = raw_trips(spark, data_dir)
    bounds = grid.extent(validation.valid_rows(raw, box))
    return grid.assign_data_grid(validate(raw, box), bounds, bins=GRID_BINS)


def demand_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour counts of validated trips on the grid spanned by their own extent.

    The table is bounded by zones x hours however many trips there are, and the
    queries built on it read it several times (extents, joins, windows), so it
    is materialised once in the checkpoint folder and its lineage cut there.
    """
    checkpoint_root(spark)
    pickups = zoned_valid_trips(spark, data_dir, validate=validation.valid_pickups)
    return demand.zone_hour_counts(pickups).checkpoint(eager=True)


def _timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_trips(spark, data_dir).withColumn(
        "pickup_datetime", parse_local_time("pickup_datetime"))


# --- queries -----------------------------------------------------------------------

def grid_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed extent of pickup coordinates over every trip row (NaN as null)."""
    return grid.data_bounds(raw_trips(spark, data_dir))


def zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip row's cell of the data-driven 20x20 grid."""
    zoned = grid.assign_data_grid(raw_trips(spark, data_dir), bins=GRID_BINS)
    return zoned.select("trip_id", "lat_bin", "lon_bin", "zone_id")


def zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per data-driven zone and clock hour over raw trips.

    The extent includes rows without a usable time; rows with a null time or
    zone are dropped afterwards, and no period filter applies.
    """
    zoned = grid.assign_data_grid(_timed_trips(spark, data_dir), bins=GRID_BINS)
    return demand.zone_hour_counts(zoned)


def zone_hour_counts_fixed_grid(spark: SparkSession, data_dir: str, grid_id: int = 1) -> DataFrame:
    """Pickups per zone and hour on a fixed grid of ``grid_spec``."""
    g = load_grid(spark, data_dir, grid_id)
    zoned = grid.assign_fixed_grid(_timed_trips(spark, data_dir), g)
    return (demand.zone_hour_counts(zoned)
            .select(F.lit(g.grid_id).cast("bigint").alias("grid_id"), "zone_id", "hour_ts", "pickups"))


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per hour of day over every row with a parseable time."""
    return demand.hour_profile(_timed_trips(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per weekday name, seven rows Monday to Sunday."""
    return demand.weekday_profile(_timed_trips(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of each distinct parseable pickup time."""
    return demand.calendar_fields(_timed_trips(spark, data_dir))


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide pickups per clock hour of the zone-hour table."""
    return demand.hourly_totals(demand_zone_hours(spark, data_dir))


def dense_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour table with zero rows for every empty hour of each zone."""
    return demand.dense_zone_hour(demand_zone_hours(spark, data_dir))


def zone_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and day: pickups, active hours and peak hour."""
    return demand.zone_daily_totals(demand_zone_hours(spark, data_dir))


def zone_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickups per zone and hour of day over the days covered."""
    return demand.zone_hour_of_day_profile(demand_zone_hours(spark, data_dir))


def busiest_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest zone-hours of each day."""
    return demand.busiest_zone_hours(demand_zone_hours(spark, data_dir))


def hourly_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide hourly pickups with the change from the previous clock hour."""
    return demand.hourly_demand_change(demand.hourly_totals(demand_zone_hours(spark, data_dir)))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickups per weekday and hour over the month."""
    return demand.weekday_hour_profile(valid_trips(spark, data_dir))


# --- reference SQL -------------------------------------------------------------------
# Each constant below states in plain SQL (DuckDB dialect, over views named after the
# tables) what the query of the same name returns.  The tests compare the Spark plans
# with these statements on the bundled data sets.

def ts_sql(col: str) -> str:
    """SQL for a strictly parsed yyyy-MM-dd HH:mm:ss text time, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def finite_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col} END"


def _bin_sql(x: str, lo: str, hi: str, n: str) -> str:
    """Number of interior edges lo + i*((hi-lo)/n), i = 1..n-1, strictly below x."""
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE "
            f"len([i FOR i IN range(1, {n}) IF {x} > {lo} + i * (({hi} - {lo}) / {n})]) END")


def _widen_sql(lo: str, hi: str, end: str) -> str:
    v = lo if end == "lo" else hi
    sign = "-" if end == "lo" else "+"
    return (f"CASE WHEN {lo} = {hi} THEN {v} {sign} CASE WHEN {v} = 0 THEN 0.001 "
            f"ELSE abs({v}) * 0.001 END ELSE {v} END")


PARSED_TRIPS_SQL = f"""
SELECT *, {ts_sql('pickup_datetime')} AS pickup_ts
FROM trips"""

VALID_TRIPS_SQL = f"""
SELECT trip_id, {ts_sql('pickup_datetime')} AS pickup_datetime,
       {ts_sql('dropoff_datetime')} AS dropoff_datetime,
       pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
       trip_distance_km, fare_amount, tip_amount, total_amount, passenger_count,
       vendor_id, payment_type, received_at
FROM (SELECT DISTINCT * FROM trips) t, (SELECT * FROM grid_spec WHERE grid_id = 1) g
WHERE {ts_sql('pickup_datetime')} >= TIMESTAMP '2022-01-01 00:00:00'
  AND {ts_sql('pickup_datetime')} < TIMESTAMP '2022-02-01 00:00:00'
  AND NOT isnan(pickup_latitude) AND NOT isnan(pickup_longitude)
  AND pickup_latitude BETWEEN g.lat_min AND g.lat_max
  AND pickup_longitude BETWEEN g.lon_min AND g.lon_max"""

ZONE_HOUR_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
b AS (SELECT min(pickup_latitude) y0, max(pickup_latitude) y1,
             min(pickup_longitude) x0, max(pickup_longitude) x1 FROM v),
e AS (SELECT {_widen_sql('y0', 'y1', 'lo')} AS y0, {_widen_sql('y0', 'y1', 'hi')} AS y1,
             {_widen_sql('x0', 'x1', 'lo')} AS x0, {_widen_sql('x0', 'x1', 'hi')} AS x1 FROM b)
SELECT {_bin_sql('pickup_latitude', 'y0', 'y1', '20')}::VARCHAR || '_' ||
       {_bin_sql('pickup_longitude', 'x0', 'x1', '20')}::VARCHAR AS zone_id,
       date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS pickups
FROM v, e GROUP BY 1, 2"""

GRID_BOUNDS_SQL = f"""
SELECT min({finite_sql('pickup_latitude')}) AS lat_min, max({finite_sql('pickup_latitude')}) AS lat_max,
       min({finite_sql('pickup_longitude')}) AS lon_min, max({finite_sql('pickup_longitude')}) AS lon_max
FROM trips"""

_RAW_GRID_SQL = f"""
WITH t AS (SELECT trip_id, pickup_ts, {finite_sql('pickup_latitude')} AS lat,
                  {finite_sql('pickup_longitude')} AS lon FROM ({PARSED_TRIPS_SQL})),
b AS (SELECT min(lat) y0, max(lat) y1, min(lon) x0, max(lon) x1 FROM t),
e AS (SELECT {_widen_sql('y0', 'y1', 'lo')} AS y0, {_widen_sql('y0', 'y1', 'hi')} AS y1,
             {_widen_sql('x0', 'x1', 'lo')} AS x0, {_widen_sql('x0', 'x1', 'hi')} AS x1 FROM b),
z AS (SELECT trip_id, pickup_ts, {_bin_sql('lat', 'y0', 'y1', '20')}::INT AS lat_bin,
             {_bin_sql('lon', 'x0', 'x1', '20')}::INT AS lon_bin FROM t, e)
"""

ZONE_ASSIGNMENT_SQL = _RAW_GRID_SQL + """
SELECT trip_id, lat_bin, lon_bin, lat_bin::VARCHAR || '_' || lon_bin::VARCHAR AS zone_id FROM z"""

ZONE_HOUR_COUNTS_SQL = _RAW_GRID_SQL + """
SELECT lat_bin::VARCHAR || '_' || lon_bin::VARCHAR AS zone_id,
       date_trunc('hour', pickup_ts) AS hour_ts, count(*) AS pickups
FROM z WHERE pickup_ts IS NOT NULL AND lat_bin IS NOT NULL AND lon_bin IS NOT NULL
GROUP BY 1, 2"""

ZONE_HOUR_COUNTS_FIXED_GRID_SQL = f"""
WITH t AS (SELECT pickup_ts, {finite_sql('pickup_latitude')} AS lat,
                  {finite_sql('pickup_longitude')} AS lon FROM ({PARSED_TRIPS_SQL})),
g AS (SELECT * FROM grid_spec WHERE grid_id = 1)
SELECT g.grid_id,
       {_bin_sql('lat', 'g.lat_min', 'g.lat_max', 'g.lat_bins')}::VARCHAR || '_' ||
       {_bin_sql('lon', 'g.lon_min', 'g.lon_max', 'g.lon_bins')}::VARCHAR AS zone_id,
       date_trunc('hour', pickup_ts) AS hour_ts, count(*) AS pickups
FROM t, g WHERE pickup_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2, 3"""

HOUR_PROFILE_SQL = f"""
SELECT hour(pickup_ts)::INT AS hour, count(*) AS pickups
FROM ({PARSED_TRIPS_SQL}) WHERE pickup_ts IS NOT NULL GROUP BY 1"""

WEEKDAY_PROFILE_SQL = f"""
WITH d(day_number, weekday) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'),
     (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')),
c AS (SELECT isodow(pickup_ts) - 1 AS day_number, count(*) AS pickups
      FROM ({PARSED_TRIPS_SQL}) WHERE pickup_ts IS NOT NULL GROUP BY 1)
SELECT d.day_number::INT AS day_number, d.weekday, c.pickups
FROM d LEFT JOIN c ON c.day_number = d.day_number"""

CALENDAR_FIELDS_SQL = f"""
SELECT DISTINCT pickup_ts AS pickup_datetime, date_trunc('hour', pickup_ts) AS hour_ts,
       hour(pickup_ts)::INT AS hour, dayname(pickup_ts) AS day_name,
       (isodow(pickup_ts) - 1)::INT AS weekday, (dayofweek(pickup_ts) + 1)::INT AS stream_weekday
FROM ({PARSED_TRIPS_SQL}) WHERE pickup_ts IS NOT NULL"""

DEMAND_AGGREGATION_JOB_SQL = ZONE_HOUR_SQL

HOURLY_TOTALS_SQL = f"""
SELECT hour_ts, sum(pickups)::BIGINT AS pickups FROM ({ZONE_HOUR_SQL}) GROUP BY 1"""

DENSE_ZONE_HOUR_SQL = f"""
WITH zh AS ({ZONE_HOUR_SQL}),
h AS (SELECT unnest(generate_series((SELECT min(hour_ts) FROM zh), (SELECT max(hour_ts) FROM zh),
                                    INTERVAL 1 HOUR)) AS hour_ts),
z AS (SELECT DISTINCT zone_id FROM zh)
SELECT z.zone_id, h.hour_ts, coalesce(zh.pickups, 0)::BIGINT AS pickups
FROM z CROSS JOIN h LEFT JOIN zh ON zh.zone_id = z.zone_id AND zh.hour_ts = h.hour_ts"""

ZONE_DAILY_TOTALS_SQL = f"""
WITH zh AS ({ZONE_HOUR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id, hour_ts::DATE
                                   ORDER BY pickups DESC, hour_ts) AS rn FROM zh)
SELECT zone_id, hour_ts::DATE AS day, sum(pickups)::BIGINT AS pickups, count(*)::INT AS active_hours,
       max(CASE WHEN rn = 1 THEN hour(hour_ts) END)::INT AS peak_hour,
       max(CASE WHEN rn = 1 THEN pickups END)::BIGINT AS peak_pickups
FROM r GROUP BY 1, 2"""

ZONE_HOUR_OF_DAY_PROFILE_SQL = f"""
WITH zh AS ({ZONE_HOUR_SQL}),
d AS (SELECT (max(hour_ts)::DATE - min(hour_ts)::DATE) + 1 AS days FROM zh)
SELECT zone_id, hour(hour_ts)::INT AS hour, sum(pickups)::BIGINT AS pickups,
       count(*)::INT AS active_days, sum(pickups) / max(d.days) AS mean_pickups
FROM zh, d GROUP BY 1, 2"""

BUSIEST_ZONE_HOURS_SQL = f"""
WITH zh AS ({ZONE_HOUR_SQL}),
r AS (SELECT hour_ts::DATE AS day, row_number() OVER (PARTITION BY hour_ts::DATE
             ORDER BY pickups DESC, zone_id, hour_ts) AS rank, zone_id, hour_ts, pickups FROM zh)
SELECT day, rank::INT AS rank, zone_id, hour_ts, pickups FROM r WHERE rank <= 10"""

HOURLY_DEMAND_CHANGE_SQL = f"""
WITH t AS ({HOURLY_TOTALS_SQL}),
h AS (SELECT unnest(generate_series((SELECT min(hour_ts) FROM t), (SELECT max(hour_ts) FROM t),
                                    INTERVAL 1 HOUR)) AS hour_ts),
d AS (SELECT h.hour_ts, coalesce(t.pickups, 0)::BIGINT AS pickups FROM h LEFT JOIN t USING (hour_ts)),
p AS (SELECT hour_ts, pickups, lag(pickups) OVER (ORDER BY hour_ts) AS prev_pickups FROM d)
SELECT hour_ts, pickups, prev_pickups, pickups - prev_pickups AS change,
       CASE WHEN prev_pickups <> 0 THEN (pickups - prev_pickups) / prev_pickups END AS pct_change
FROM p"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH v AS ({VALID_TRIPS_SQL}),
cal AS (SELECT isodow(d) - 1 AS weekday, count(*) AS days
        FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2022-01-31', INTERVAL 1 DAY)) AS d)
        GROUP BY 1),
c AS (SELECT isodow(pickup_datetime) - 1 AS weekday, hour(pickup_datetime) AS hour, count(*) AS pickups
      FROM v GROUP BY 1, 2)
SELECT c.weekday::INT AS weekday, c.hour::INT AS hour, c.pickups, cal.days::INT AS days,
       c.pickups / cal.days AS mean_pickups
FROM c JOIN cal USING (weekday)"""
