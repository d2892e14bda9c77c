"""Streaming scoring job: count pickup events per event-time hour and score each closed hour.

Reads the pickup topic (Kafka from the earliest offsets, or a folder topic),
keeps good events, counts them per tumbling hour under a one-hour watermark,
adds the scorer's features, predicts with a saved forecaster and appends
headerless CSV part files to ``out`` with the checkpoint under ``out/_chk``.  It
stops when the input is drained (``--drain``) or after the time limit; a later
run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.jobs.common import parser, session
from demandcast.operators import models
from demandcast.sources.csv_files import read_part_files
from demandcast.sources.topic import read_message_stream
from demandcast.streaming import hourly
from demandcast.streaming.events import good_events
from demandcast.streaming.runner import run_stream

STREAM_SCHEMA = ("pickups bigint, hour_ts timestamp_ntz, hour int, weekday int, prev_1h double, "
                 "prev_3h_mean double, predicted_next_hour_pickups double")


def scored_hours(messages: DataFrame, model) -> DataFrame:
    """The streaming plan: good events -> hourly counts -> features -> forecast."""
    counts = hourly.hourly_counts(good_events(messages))
    return hourly.score_model(hourly.stream_features(counts), model)


def run(spark: SparkSession, out: str, model_path: str, *, source: str | None = None,
        source_format: str = "parquet", brokers: str | None = None, topic: str | None = None,
        timeout_s: float | None = None, drain: bool = True) -> DataFrame:
    """Run the stream once and return every row written to ``out`` so far."""
    model, _ = models.load(model_path)
    messages = read_message_stream(spark, source, brokers=brokers, topic=topic, fmt=source_format)
    run_stream(scored_hours(messages, model), out, f"{out}/_chk", fmt="csv",
               drain=drain, timeout_s=timeout_s)
    return read_part_files(spark, out, STREAM_SCHEMA)


def main(argv=None) -> None:
    p = parser("Score closed event-time hours of the pickup topic.")
    p.add_argument("--brokers", default=None)
    p.add_argument("--topic", default=None)
    p.add_argument("--source", default=None, help="folder topic or message table when no brokers are given")
    p.add_argument("--source-format", choices=["parquet", "text"], default="parquet",
                   help="text for a folder topic written by the publishing job")
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--timeout", type=float, default=None,
                   help="seconds before the query is stopped; 60 without --drain, no limit with it")
    p.add_argument("--drain", action="store_true", help="stop once the available input is processed")
    a = p.parse_args(argv)
    limit = 60.0 if a.timeout is None and not a.drain else a.timeout
    spark = session(a, "stream-scoring")
    rows = run(spark, a.out, a.model, source=a.source, source_format=a.source_format,
               brokers=a.brokers, topic=a.topic, timeout_s=limit, drain=a.drain)
    print(f"{rows.count()} scored hours in {a.out}")


if __name__ == "__main__":
    main()
