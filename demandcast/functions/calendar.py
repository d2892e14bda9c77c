"""Time parsing and calendar fields.

Pickup times arrive as zone-less text.  A value counts as a time only when it
is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real calendar instant; anything
else (empty, ``NaT``, day 32, hour 24, US-style dates, padded text) is null.
Conversions between zone-less wall-clock times and instants use epoch
arithmetic so they do not depend on the session time zone: wall-clock times
are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact text shape of a batch pickup time.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Event times on the topic: ISO 'T' separator, optionally with a '.000' fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.000)?$"
# Full English day names, Monday first (batch weekday numbering 0..6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz`` or null.

    ``try_cast`` turns impossible calendar values (2022-02-29, hour 24) into null.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_event_time(text: Column | str) -> Column:
    """Parse an event time ``yyyy-MM-ddTHH:mm:ss[.000]`` into ``timestamp_ntz`` or null."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN),
                  F.regexp_replace(F.substring(t, 1, 19), "T", " ").try_cast("timestamp_ntz"))


def hour_floor(ts: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to the hour by epoch arithmetic (zone-independent)."""
    secs = ntz_epoch_seconds(ts)
    return ntz_from_epoch_seconds(F.floor(secs / 3600) * 3600)


def batch_weekday(ts: Column | str) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_col(ts))


def stream_weekday(ts: Column | str) -> Column:
    """Sunday 1 .. Saturday 7, the numbering of the streaming scorer."""
    return F.dayofweek(_col(ts))


def day_name(ts: Column | str) -> Column:
    """Full English day name, e.g. 'Saturday'."""
    return F.date_format(_col(ts), "EEEE")


def ntz_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less time read as UTC."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def ntz_epoch_micros(ts: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def ntz_from_epoch_seconds(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", _col(seconds), _epoch())


def ntz_to_instant(ts: Column | str) -> Column:
    """Zone-less time read as UTC -> ``timestamp`` instant."""
    return F.timestamp_micros(ntz_epoch_micros(ts))


def instant_to_ntz(ts: Column | str) -> Column:
    """``timestamp`` instant -> its UTC wall clock as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())
