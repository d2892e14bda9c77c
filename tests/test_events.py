"""Pickup events: JSON encoding round trips, decoding keeps bad messages as nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandcast.plans import jobs, stream
from demandcast.sources.topic import decode
from support import sf_dir


def test_encoding_round_trips(spark):
    data = sf_dir("0.01")
    encoded = jobs.event_encoding(spark, data)
    back = decode(encoded, F.encode("event_json", "UTF-8"), keep=("trip_id",)).select(
        "trip_id", "good", "pickup_datetime", "pickup_latitude", "pickup_longitude")
    trips = jobs.valid_trips(spark, data).select("trip_id", "pickup_datetime", "pickup_latitude",
                                                 "pickup_longitude")
    assert back.where(~F.col("good")).count() == 0
    assert back.count() == trips.count()
    assert back.drop("good").exceptAll(trips).count() == 0


def test_every_key_is_present_in_event_json(spark):
    keys = (jobs.event_encoding(spark, sf_dir("0.001"))
            .select(F.json_object_keys("event_json").alias("k")).distinct().collect())
    assert {tuple(sorted(r.k)) for r in keys} == {("pickup_datetime", "pickup_latitude", "pickup_longitude")}


def test_decoding_marks_bad_messages(spark):
    out = stream.event_decoding(spark, sf_dir("0.01"))
    bad = out.where(~F.col("good"))
    assert bad.count() > 0
    assert bad.where(F.col("pickup_datetime").isNotNull()).count() == 0


def test_odd_bodies(spark):
    """The bodies are made up for the test."""
    start = '{"pickup_datetime":"2022-01-01T10:00:00","pickup_latitude":40.5,"pickup_longitude":-74'
    good = [start + "}", start + ',"a":1,"a":2}', start + ',"o":{"x":1,"x":[]},"pickup_latitude":40.5}', " " + start + "}\n"]
    bad = [start + "},7355608", start + "} {}", start + "}]", start + '},{"end":"0"}]', start, start + '},{"end":""}', "[1]", "null", ""]
    bodies = good + bad + ['{"pickup_datetime":1}', start.replace("40.5", '"40.5"') + "}"]
    df = spark.createDataFrame([(k, b.encode()) for k, b in enumerate(bodies)] + [(90, None), (91, b"\xff{}")], "k int, b binary")
    decoded = decode(df, "b", keep=("k",))
    out = {r.k: (r.good, r.pickup_latitude, r.reason) for r in decoded.collect()}
    assert {k for k, (is_good, *_) in out.items() if is_good} == {*range(len(good)), len(bodies) - 1}
    assert all(out[k] == (True, 40.5, None) for k in range(len(good)))
    assert all(out[k][2] == "not_json" for k in [*range(len(good), len(good) + len(bad)), 90, 91])
    assert out[len(bodies) - 2] == (False, None, "no_time") and out[len(bodies) - 1] == (True, None, None)
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") == 1
