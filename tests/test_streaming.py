"""Watermark, late data and restart on a small folder topic built in the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from demandcast.sources.tables import Grid
from demandcast.sources.topic import MESSAGE_SCHEMA, append_messages, decode, read_message_stream
from demandcast.streaming import hourly
from demandcast.streaming.events import good_events
from demandcast.streaming.runner import run_stream


def _messages(spark, bodies, first_offset):
    rows = [(None, b.encode("utf-8"), "pickups", 0, first_offset + i,
             dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _event(hhmm):
    return json.dumps({"pickup_datetime": f"2022-01-01T{hhmm}:00",
                       "pickup_latitude": 40.7, "pickup_longitude": -74.0})


def _emitted(spark, out):
    return {r.hour_ts.strftime("%H:%M"): r.pickups for r in spark.read.parquet(out).collect()}


def test_late_data_and_restart(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    runs = [
        # a message that is not JSON and one without a time, made up for the test
        [_event("00:10"), _event("00:50"), _event("01:05"), "not json at all",
         json.dumps({"pickup_latitude": 40.7, "pickup_longitude": -74.0})],
        [_event("00:20"), _event("02:30")],
        [_event("00:40"), _event("01:10"), _event("04:00")],
    ]
    expected = [{}, {"00:00": 3}, {"00:00": 3, "01:00": 2, "02:00": 1}]
    offset = 0
    for bodies, want in zip(runs, expected):
        append_messages(_messages(spark, bodies, offset), topic)
        offset += len(bodies)
        counts = hourly.hourly_counts(good_events(read_message_stream(spark, topic)))
        run_stream(counts, out, f"{out}/_chk")
        got = _emitted(spark, out) if want else {}
        assert got == want


def test_dedup_counts_retries_once(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    body = _event("00:10")
    append_messages(_messages(spark, [body, _event("00:20"), body, _event("03:00")], 0), topic)
    ev = good_events(read_message_stream(spark, topic), keep=("msg_value",))
    run_stream(hourly.dedup_hourly_counts(ev), out, f"{out}/_chk")
    assert _emitted(spark, out) == {"00:00": 2}


def test_a_time_limit_never_passes_for_a_drained_stream(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    append_messages(_messages(spark, [_event("00:10"), _event("03:00")], 0), topic)
    counts = hourly.hourly_counts(good_events(read_message_stream(spark, topic)))
    with pytest.raises(TimeoutError):
        run_stream(counts, out, f"{out}/_chk", timeout_s=0.01)
    run_stream(counts, out, f"{out}/_chk")
    assert _emitted(spark, out) == {"00:00": 1}


def test_zone_watermark_follows_events_without_a_point(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    newest = json.dumps({"pickup_datetime": "2022-01-01T05:00:00"})
    append_messages(_messages(spark, [_event("00:10"), newest], 0), topic)
    grid = Grid(1, "test", 40.5, 41.0, -74.5, -73.5, 2, 2)
    zones = hourly.zone_features(good_events(read_message_stream(spark, topic)), grid)
    run_stream(zones, out, f"{out}/_chk")
    assert _emitted(spark, out) == {"00:00": 1}


def test_bodies_are_judged_part_by_part(spark):
    time = '"pickup_datetime": "2022-01-01T00:10:00"'
    cases = {  # made up for the test: body, reason, latitude
        f'{{{time}, "pickup_latitude": 40.5}}': (None, 40.5),
        f'{{{time}, "pickup_latitude": "40.5"}}': (None, None),
        f'{{{time}, "pickup_latitude": true}}': (None, None),
        f'\n{{{time}}}': (None, None),
        f'\t{{{time}}} ': (None, None),
        f'{{{time}}} xyz': ("not_json", None),
        f'{{{time}}}{{{time}}}': ("not_json", None),
        f'{{{time}}},{{{time}}}': ("not_json", None),
        f'{{{time}}}]': ("not_json", None),
        "{'pickup_datetime': '2022-01-01T00:10:00'}": ("not_json", None),
        '{"pickup_latitude": 40.5}': ("no_time", 40.5),
    }
    decoded = decode(_messages(spark, list(cases), 0), keep=("msg_offset",))
    assert [(r.reason, r.pickup_latitude) for r in decoded.orderBy("msg_offset").collect()] == list(cases.values())
    plan = decoded.where("good")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") == 1


def test_a_late_event_joins_two_bursts(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    grid = Grid(1, "test", 40.5, 41.0, -74.5, -73.5, 2, 2)
    offset = 0
    for times in [["08:00", "08:10", "08:21", "08:40", "08:55"], ["08:48", "09:31"], ["12:00"]]:
        append_messages(_messages(spark, [_event(t) for t in times], offset), topic)
        offset += len(times)
        bursts = hourly.pickup_bursts(good_events(read_message_stream(spark, topic)), grid, dt.timedelta(minutes=10))
        run_stream(bursts, out, f"{out}/_chk")
        if times[-1] == "09:31":  # the watermark is 08:31, right at the end of the burst at 08:21
            assert spark.read.parquet(out).count() == 2
    clock = lambda t: t.strftime("%H:%M")
    rows = spark.read.parquet(out).orderBy("burst_start").collect()
    assert [(clock(r.burst_start), clock(r.burst_end), r.pickups) for r in rows] == [
        ("08:00", "08:10", 2), ("08:21", "08:21", 1), ("08:40", "08:55", 3), ("09:31", "09:31", 1)]
