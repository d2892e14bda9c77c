"""Hourly counts that also say which events came too late to be counted.

A windowed count drops late events without a trace. Here each hour has its own state: events
that come while the hour is open add to its count, which a timer emits when the watermark
passes the hour's end, and later ones are passed on with the watermark that they missed. Both
leave through one stream into one sink, so every event is in exactly one of the two, also
after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from demandcast.functions.calendar import hour_floor, instant_to_ntz

#: How long an hour waits for its events.
WATERMARK = "1 hour"
#: Tasks that share the states. Each opens a store and a Python process in every batch, and there are only a few states an
#: hour however many events come, so their number doesn't follow the session's shuffle partitions.
STATE_TASKS = 12
#: Settings of a query with such state.
STATE_CONF = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.shuffle.partitions": str(STATE_TASKS)}
#: States that share an hour's events, so that a busy hour is counted by several tasks.
SHARDS = 4

_HOUR_MS = 3_600_000
_SCHEMA = ("hour_ts timestamp_ntz, pickups long, topic_partition int, msg_offset long, pickup_datetime timestamp_ntz, "
           "watermark timestamp_ntz")


class HourState(StatefulProcessor):
    """Counts the events of an open hour and passes on those of a closed one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        start, end = pd.Timestamp(key[0]), _end(key)
        mark = timerValues.getCurrentWatermarkInMs()
        if end <= mark:
            for late in rows:
                yield late.assign(hour_ts=start, pickups=None, watermark=pd.Timestamp(mark, unit="ms"))[_columns()]
            return
        new = sum(map(len, rows))
        if self.count.exists():
            new += self.count.get()[0]
        else:
            self.handle.registerTimer(end)
        self.count.update((new,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        n = self.count.get()[0]
        self.count.clear()
        yield pd.DataFrame([(pd.Timestamp(key[0]), n, None, None, None, None)], columns=_columns())

    def close(self) -> None:
        pass


def _columns() -> list[str]:
    return [column.split()[0] for column in _SCHEMA.split(", ")]


def _end(key) -> int:
    """The end of a key's hour in milliseconds since 1970."""
    return int(pd.Timestamp(key[0]).value // 1_000_000) + _HOUR_MS


def counts_and_late_events(events: DataFrame, watermark: str = WATERMARK, shards: int = SHARDS) -> DataFrame:
    """Parts of the count of each closed hour (hour_ts, pickups), and each late event.

    ``events`` is a stream with event_time, topic_partition and msg_offset. A late event has no
    pickups; it has its topic_partition, msg_offset and pickup_datetime, and the watermark that
    its hour ended before. An hour has up to ``shards`` parts, whose pickups add up.
    """
    time = instant_to_ntz(F.col("event_time"))
    # Without the watermarked column itself, Spark leaves late rows to the state's own rule.
    timed = events.withWatermark("event_time", watermark).select(
        hour_floor(time).alias("hour_ts"), F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(shards)).alias("shard"),
        time.alias("pickup_datetime"), "topic_partition", "msg_offset")
    return timed.groupBy("hour_ts", "shard").transformWithStateInPandas(
        HourState(), _SCHEMA, outputMode="append", timeMode="eventTime")


def hour_counts(written: DataFrame) -> DataFrame:
    """(hour_ts, pickups) of the closed hours in what ``counts_and_late_events`` wrote."""
    return written.where("pickups is not null").groupBy("hour_ts").agg(F.sum("pickups").alias("pickups"))


def late_events(written: DataFrame) -> DataFrame:
    """The late events in what ``counts_and_late_events`` wrote."""
    return written.where("pickups is null").select("topic_partition", "msg_offset", "pickup_datetime", "hour_ts", "watermark")
