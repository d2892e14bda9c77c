"""Late events are listed, all others counted, over runs that resume from one checkpoint."""

from __future__ import annotations

import datetime as dt

from demandcast.plans import stream
from demandcast.sources.topic import MESSAGE_SCHEMA, append_messages, read_message_stream
from demandcast.streaming import late
from demandcast.streaming.events import good_events
from demandcast.streaming.runner import run_stream
from support import assert_same_rows, duck
from test_streaming import _event, _messages


def test_every_event_is_counted_or_listed(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    runs = [["00:10", "00:50", "02:00"],  # watermark 01:00 afterwards: the first hour is over
            ["00:59", "01:00", "00:10", "02:30"], ["01:10", "04:10"], ["01:20", "02:59", "03:00", "09:00"]]
    offset = 0
    for times in runs:
        append_messages(_messages(spark, ["not json", *map(_event, times)], offset), topic)
        offset += len(times) + 1
        events = good_events(read_message_stream(spark, topic), keep=("topic_partition", "msg_offset"))
        run_stream(late.counts_and_late_events(events), out, f"{out}/_chk", conf=late.STATE_CONF)
    written = spark.read.parquet(out)
    hour = lambda t: t.strftime("%H:%M")
    assert {hour(r.hour_ts): r.pickups for r in late.hour_counts(written).collect()} == {
        "00:00": 2, "01:00": 2, "02:00": 2, "03:00": 1, "04:00": 1}
    listed = [(r.msg_offset, hour(r.pickup_datetime), hour(r.hour_ts), hour(r.watermark))
              for r in late.late_events(written).orderBy("msg_offset").collect()]
    assert listed == [(5, "00:59", "00:00", "01:00"), (7, "00:10", "00:00", "01:00"), (13, "01:20", "01:00", "03:10"),
                      (14, "02:59", "02:00", "03:10")]


def test_a_week_of_daily_runs(spark, tmp_path):
    days = [["00:10", "00:50", "02:00"], ["00:59", "01:00", "00:10", "02:30"], ["01:10", "04:10"], ["01:20", "02:59", "09:00"]]
    rows = _messages(spark, [_event(t) for times in days for t in times], 0).collect()
    first = dt.datetime(2022, 1, 1, 12, tzinfo=dt.timezone.utc)
    sent = [first + dt.timedelta(days=k) for k, times in enumerate(days) for _ in times]
    messages = spark.createDataFrame([(*r[:5], t, r[6]) for r, t in zip(rows, sent)], MESSAGE_SCHEMA)
    messages.coalesce(1).write.parquet(str(tmp_path / "pickup_messages.parquet"))
    written = stream.counts_and_late_by_day(spark, str(tmp_path))
    con = duck(str(tmp_path))
    con.execute(f"CREATE OR REPLACE VIEW pickup_messages AS SELECT * FROM read_parquet('{tmp_path}/pickup_messages.parquet/*.parquet')")
    assert assert_same_rows(late.late_events(written), con, stream.STREAM_LATE_EVENTS_SQL) == 4
    closed = f"SELECT hour_ts, counted FROM ({stream.STREAM_LATE_DATA_SQL}) WHERE emitted"
    assert assert_same_rows(late.hour_counts(written), con, closed) == 4


def test_state_tasks_do_not_follow_the_session(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    append_messages(_messages(spark, [_event("00:10")], 0), topic)
    events = good_events(read_message_stream(spark, topic), keep=("topic_partition", "msg_offset"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        run_stream(late.counts_and_late_events(events), out, f"{out}/_chk", conf=late.STATE_CONF)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in (tmp_path / "out/_chk/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == late.STATE_TASKS
