"""Publishing job: send trips to the pickup topic as unkeyed JSON events.

Each clean trip becomes one message whose value is the event JSON
(``pickup_datetime`` as ``yyyy-MM-ddTHH:mm:ss`` and both coordinates).  Messages
go out slice by slice in event-time order: a slice is a span of whole hours
counted from the earliest pickup hour, and every message of a slice is sent
before any message of a later one, so a watermarked consumer sees time move
forward instead of dropping most events as late.  Within a slice the write is
parallel.

Without brokers the topic is a folder of text files: each slice is appended
as new files with one JSON event per line, which the streaming job reads with
the file source (``--source-format text``).  The input
is staged once, partitioned by slice, so each slice's send reads only its own
files.  The staging folder also records which slices have been sent, so a run
that stopped can be resumed; only the slice it was sending may arrive twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_floor, ntz_epoch_seconds
from demandcast.jobs.common import parser, session
from demandcast.sources.topic import event_json, publish_to_kafka


def with_slices(trips: DataFrame, slice_hours: int = 1) -> DataFrame:
    """Add ``slice``: whole ``slice_hours`` spans from the earliest pickup hour."""
    hour_no = (ntz_epoch_seconds(hour_floor("pickup_datetime")) / 3600).cast("bigint")
    first = trips.select(F.min(hour_no)).scalar()
    return trips.withColumn("slice", F.floor((hour_no - first) / slice_hours).cast("bigint"))


def values_of(events: DataFrame) -> DataFrame:
    """The message value (event JSON text) of each event row; messages are unkeyed."""
    return events.select(event_json().alias("value"))


def run(spark: SparkSession, trips: DataFrame, staging: str, *, topic: str = "pickups",
        topic_dir: str | None = None, brokers: str | None = None, slice_hours: int = 1, resume: bool = False) -> list[int]:
    """Publish ``trips`` slice by slice; returns the slice numbers in sending order.

    With ``resume`` the run that wrote ``staging`` goes on where it stopped: its staged trips
    are sent, not ``trips``, from the first slice on that it hadn't finished.
    """
    log = f"{staging}/_sent"
    if resume:
        done = {r.id for r in spark.read.schema("id long").parquet(log).collect()}
    else:
        done = set()
        staged = with_slices(trips.select("pickup_datetime", "pickup_latitude", "pickup_longitude"), slice_hours)
        # Each slice is gathered first (a large one in several parts); otherwise every task would write a file to every slice.
        staged.hint("rebalance", F.col("slice")).write.mode("errorifexists").partitionBy("slice").parquet(staging)
        spark.range(0).write.parquet(log)  # staging is complete
    events = spark.read.parquet(staging)
    # one row per slice: bounded by the covered time span, not by the number of trips
    slices = sorted(r[0] for r in events.select("slice").distinct().collect() if r[0] not in done)
    for s in slices:
        part = events.where(F.col("slice") == s)
        if brokers:
            publish_to_kafka(values_of(part).select(F.encode("value", "UTF-8").alias("value")),
                             brokers, topic)
        else:
            values_of(part).write.mode("append").text(topic_dir)
        spark.range(s, s + 1, 1, 1).write.mode("append").parquet(log)
    return slices


def main(argv=None) -> None:
    p = parser("Publish clean trips as JSON pickup events, slice by slice in event-time order.")
    p.add_argument("--trips", required=True, help="Parquet table of clean trips")
    p.add_argument("--topic", default="pickups")
    p.add_argument("--brokers", default=None, help="Kafka bootstrap servers; a folder topic if omitted")
    p.add_argument("--topic-dir", default=None, help="folder topic used when no brokers are given")
    p.add_argument("--staging", required=True, help="new folder for the slice-partitioned staging copy")
    p.add_argument("--slice-hours", type=int, default=1)
    p.add_argument("--resume", action="store_true", help="go on with the stopped run that wrote the staging folder")
    a = p.parse_args(argv)
    if not a.brokers and not a.topic_dir:
        p.error("give --brokers or --topic-dir")
    spark = session(a, "event-publishing")
    sent = run(spark, spark.read.parquet(a.trips), a.staging, topic=a.topic, topic_dir=a.topic_dir,
               brokers=a.brokers, slice_hours=a.slice_hours, resume=a.resume)
    print(f"sent {len(sent)} slices")


if __name__ == "__main__":
    main()
