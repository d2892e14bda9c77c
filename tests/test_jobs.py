"""The command-line jobs chained end to end on the smallest data set."""

from __future__ import annotations

import datetime as dt
import os

from demandcast.jobs import aggregate, publish, report, score, stream, train
from demandcast.plans import demand
from support import sf_dir


def test_job_chain(spark, tmp_path):
    data = sf_dir("0.001")
    out = str(tmp_path)
    aggregate.main(["--trips", f"{data}/trips.parquet", "--grid-spec", f"{data}/grid_spec.parquet",
                    "--out", f"{out}/agg"])
    zone_hour = aggregate.read_zone_hour(spark, f"{out}/agg/zone_hour")
    assert zone_hour.exceptAll(demand.demand_zone_hours(spark, data)).count() == 0
    assert spark.read.option("header", True).csv(f"{out}/agg/weekday_profile").count() == 7

    train.main(["--zone-hour", f"{out}/agg/zone_hour", "--grid-bounds", f"{out}/agg/grid_bounds",
                "--out", f"{out}/model", "--trees", "5"])
    metrics = spark.read.option("header", True).csv(f"{out}/model/metrics").first()
    assert metrics.model == "gbt" and int(metrics.n_train) > 0
    assert spark.read.option("header", True).csv(f"{out}/model/feature_importance").count() == 5

    score.main(["--zone-hour", f"{out}/agg/zone_hour", "--model", f"{out}/model/model",
                "--out", f"{out}/predictions"])
    predictions = spark.read.option("header", True).csv(f"{out}/predictions")
    assert predictions.count() == zone_hour.count()

    stream.main(["--source", f"{data}/pickup_messages.parquet", "--model", f"{out}/model/model",
                 "--out", f"{out}/stream", "--drain"])
    assert os.path.isdir(f"{out}/stream/_chk")
    first = stream.run(spark, f"{out}/stream", f"{out}/model/model",
                       source=f"{data}/pickup_messages.parquet").count()
    # a second run resumes from the checkpoint: nothing new to emit, nothing repeated
    again = stream.run(spark, f"{out}/stream", f"{out}/model/model",
                       source=f"{data}/pickup_messages.parquet")
    assert first > 0 and again.count() == first
    assert again.select("hour_ts").distinct().count() == first

    report.main(["--zone-hour", f"{out}/agg/zone_hour", "--predictions", f"{out}/predictions",
                 "--stream-out", f"{out}/stream", "--model", f"{out}/model/model", "--out", f"{out}/report"])
    for name in ("hourly_totals", "batch_actual_vs_predicted", "stream_actual_vs_predicted",
                 "feature_importance"):
        assert os.path.isdir(f"{out}/report/{name}")


def test_publish_sends_slices_in_order(spark, tmp_path):
    data = sf_dir("0.001")
    trips = demand.valid_trips(spark, data)
    sent = publish.run(spark, trips, str(tmp_path / "staging"), topic_dir=str(tmp_path / "topic"))
    assert sent == sorted(sent) and sent[0] == 0
    assert spark.read.text(str(tmp_path / "topic")).count() == trips.count()


def test_publishing_gathers_each_slice_before_staging(spark, tmp_path):
    hours = [(dt.datetime(2022, 1, 1, k % 5), 40.6, -74.0) for k in range(200)]
    trips = spark.createDataFrame(hours, "pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double")
    publish.run(spark, trips.repartition(8), str(tmp_path / "staging"), topic_dir=str(tmp_path / "topic"))
    assert len(list((tmp_path / "staging").glob("slice=*/*.parquet"))) == 5
    assert spark.read.text(str(tmp_path / "topic")).count() == 200


def test_stopped_publishing_is_resumed(spark, tmp_path, monkeypatch):
    import pytest

    trips = demand.valid_trips(spark, sf_dir("0.001")).where("pickup_datetime < timestamp_ntz'2022-01-03'").persist()
    staging, topic = str(tmp_path / "staging"), str(tmp_path / "topic")
    sent, values_of = [], publish.values_of

    def stops_at_third(part):
        sent.append(part)
        if len(sent) == 3:
            raise RuntimeError("stopped")
        return values_of(part)

    with monkeypatch.context() as stopped:
        stopped.setattr(publish, "values_of", stops_at_third)
        with pytest.raises(RuntimeError, match="stopped"):
            publish.run(spark, trips, staging, topic_dir=topic)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish.run(spark, trips, staging, topic_dir=topic)
    slices = publish.with_slices(trips).select("slice").distinct().count()
    assert len(publish.run(spark, trips, staging, topic_dir=topic, resume=True)) == slices - 2
    want = publish.values_of(trips)
    got = spark.read.text(topic)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert publish.run(spark, trips, staging, topic_dir=topic, resume=True) == []


def test_stream_reads_the_published_text_topic(spark, tmp_path):
    from pyspark.sql import functions as F

    from demandcast.functions.calendar import hour_floor
    from demandcast.sources.topic import read_message_stream
    from demandcast.streaming import hourly
    from demandcast.streaming.events import good_events
    from demandcast.streaming.runner import run_stream

    data = sf_dir("0.001")
    trips = demand.valid_trips(spark, data)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    publish.run(spark, trips, str(tmp_path / "staging"), topic_dir=topic)
    counts = hourly.hourly_counts(good_events(read_message_stream(spark, topic, fmt="text")))
    run_stream(counts, out, f"{out}/_chk")
    got = {r.hour_ts: r.pickups for r in spark.read.parquet(out).collect()}
    last = trips.select(F.max("pickup_datetime")).first()[0]
    want = {r.hour_ts: r.n for r in trips.groupBy(hour_floor("pickup_datetime").alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    closed = {h: n for h, n in want.items() if h.timestamp() + 3600 <= last.timestamp() - 3600}
    assert got == closed


def test_jobs_replace_outputs_only_when_asked(spark, tmp_path):
    import pytest

    data = sf_dir("0.001")
    args = (f"{data}/trips.parquet", f"{data}/grid_spec.parquet", str(tmp_path / "agg"))
    first = aggregate.run(spark, *args).count()
    with pytest.raises(Exception):
        aggregate.run(spark, *args)
    assert aggregate.run(spark, *args, overwrite=True).count() == first
