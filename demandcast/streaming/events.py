"""Good pickup events from topic messages, for streams and batch alike.

A message is good when its body is one UTF-8 JSON object whose
``pickup_datetime`` is text ``yyyy-MM-ddTHH:mm:ss`` (optionally ``.000``).
That zone-less time is read as UTC and becomes ``event_time``, a ``timestamp``
instant, which is what an event-time watermark needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import instant_to_ntz, ntz_to_instant
from demandcast.sources.topic import decode

HOUR = "1 hour"


def decoded(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``good``, ``event_time`` (instant) and both coordinates."""
    return decode(messages, keep=keep).select(
        *keep, "good", ntz_to_instant(F.col("pickup_datetime")).alias("event_time"),
        "pickup_latitude", "pickup_longitude")


def good_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the good events; bad messages never count."""
    return decoded(messages, keep).where(F.col("good")).drop("good")


def window_start_ntz(window_col: str = "window") -> F.Column:
    """A window's start as a zone-less UTC wall-clock time."""
    return instant_to_ntz(F.col(f"{window_col}.start"))
