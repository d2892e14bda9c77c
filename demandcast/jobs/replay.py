"""Replay job: publish trips as topic records and score the stream with a user's predictor.

Without a broker the topic is a folder of stored records in the columns of a Kafka
read. Records are laid out in ascending pickup time, each partition a span of time.
The predictor is a Python file that defines ``predict(matrix)``; it gets one row per
closed hour with the five features and runs in Arrow batches on the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.jobs import publish
from demandcast.jobs.common import parser, run_cli, session
from demandcast.jobs.stream import STREAM_SCHEMA
from demandcast.operators.scoring import score_with_predictor
from demandcast.sources.csv_files import read_part_files
from demandcast.sources.topic import read_message_stream, read_record_stream, store_records
from demandcast.streaming import hourly
from demandcast.streaming.events import good_events
from demandcast.streaming.runner import run_stream


class FilePredictor:
    """The ``predict`` function of a Python file, as an object that executors can load."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.source, self.path = f.read(), path
        self._predict = None

    def __getstate__(self):
        return {**self.__dict__, "_predict": None}  # executors load the file themselves

    def load(self):
        """The file's ``predict`` function."""
        if self._predict is None:
            names: dict = {}
            exec(compile(self.source, self.path, "exec"), names)
            self._predict = names["predict"]
        return self._predict

    def predict(self, matrix):
        return self.load()(matrix)


def score_topic(spark: SparkSession, messages: DataFrame, predictor: FilePredictor, out: str) -> DataFrame:
    """Score each closed hour of ``messages``; a later run resumes from the checkpoint under ``out``."""
    features = hourly.stream_features(hourly.hourly_counts(good_events(messages)))
    scored = score_with_predictor(features, predictor, output="predicted_next_hour_pickups")
    run_stream(scored.select(*hourly.STREAM_COLUMNS), out, f"{out}/_chk", fmt="csv")
    return read_part_files(spark, out, STREAM_SCHEMA)


def run(spark: SparkSession, trips: DataFrame, out: str, predictor_path: str, topic: str = "pickups",
        brokers: str | None = None) -> DataFrame:
    """Publish ``trips``, read them back as a stream and return the scored hours as written to ``out/scores``."""
    if brokers:
        publish.run(spark, trips, f"{out}/staging", topic=topic, brokers=brokers)
        messages = read_message_stream(spark, brokers=brokers, topic=topic)
    else:
        store_records(trips, f"{out}/topic", topic)
        messages = read_record_stream(spark, f"{out}/topic")
    return score_topic(spark, messages, FilePredictor(predictor_path), f"{out}/scores")


def main(argv=None) -> None:
    p = parser("Replay clean trips through a topic and score each hour with a Python predictor.")
    p.add_argument("--trips", required=True, help="Parquet table of clean trips")
    p.add_argument("--predictor", required=True, help="Python file that defines predict(matrix)")
    p.add_argument("--out", required=True)
    p.add_argument("--topic", default="pickups")
    p.add_argument("--brokers", default=None, help="Kafka bootstrap servers; stored records if omitted")
    a = p.parse_args(argv)
    spark = session(a, "trip-replay")
    run_cli(lambda: print(f"{run(spark, spark.read.parquet(a.trips), a.out, a.predictor, a.topic, a.brokers).count()} "
                          f"scored hours in {a.out}/scores"))


if __name__ == "__main__":
    main()
