"""Zones drawn by demand, zone types and publishable counts, on small tables made for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import adaptive, demand_types, release
from demandcast.sources.tables import Grid

BOX = Grid(1, "box", 0.0, 8.0, 0.0, 8.0, 4, 4)
POINT = "pickup_latitude double, pickup_longitude double"


def _zones(spark, points, **options):
    return {r.zone_id: r for r in adaptive.adaptive_zones(spark.createDataFrame(points, POINT), BOX, **options).collect()}


def test_zones_are_quartered_where_trips_crowd(spark):
    # the middle lines are 4: a point on them belongs to the lower half
    zones = _zones(spark, [(4.0, 4.0), (1.0, 1.0), (1.0, 7.0), (7.0, 1.0), (7.0, 7.0)], share=0.4)
    assert {z: r.trips for z, r in zones.items()} == {"0": 2, "1": 1, "2": 1, "3": 1}
    assert tuple(zones["1"])[2:6] == (0.0, 4.0, 4.0, 8.0)


def test_one_crowded_point_ends_at_the_last_depth(spark):
    zones = _zones(spark, [(1.0, 1.0)] * 50)
    assert [(len(z), r.depth, r.trips) for z, r in zones.items()] == [(10, 10, 50)]


def test_nothing_is_split_or_returned_without_need(spark):
    assert list(_zones(spark, [(1.0, 1.0), (5.0, 5.0)], share=1.0)) == [""]
    assert _zones(spark, []) == {}


def _check_types(rows, shapes, k):
    """Distances hold for the returned types, and no zone lies nearer to another type's centre."""
    members = {}
    for r in rows:
        members.setdefault(r.type, []).append(shapes[r.zone_id])
    assert sorted(members) == list(range(1, k + 1))
    centres = {t: [sum(c) / len(m) for c in zip(*m)] for t, m in members.items()}
    for r in rows:
        assert r.distance == pytest.approx(math.dist(shapes[r.zone_id], centres[r.type]), abs=1e-9)
        assert r.distance <= min(math.dist(shapes[r.zone_id], c) for c in centres.values()) + 1e-6
    sizes = [len(members[t]) for t in sorted(members)]
    assert sizes == sorted(sizes, reverse=True)


def test_fewer_shapes_than_types(spark):
    rows = [("a", 8, 5), ("b", 8, 50), ("c", 20, 1)]
    got = demand_types.zone_types(spark.createDataFrame(rows, "zone_id string, hour int, pickups long")).collect()
    assert {(r.zone_id, r.pickups, r.type, r.distance) for r in got} == {("a", 5, 1, 0.0), ("b", 50, 1, 0.0), ("c", 1, 2, 0.0)}
    none = demand_types.zone_types(spark.createDataFrame([], "zone_id string, hour int, pickups long"))
    assert none.count() == 0


def test_small_groups_are_merged_or_withheld(spark):
    trips = ([("d1", 1, 2, "A", "B")] * 5 + [("d1", 1, 3, "A", "B")] * 3 + [("d1", 4, 3, "A", "B")] * 2
             + [("d1", None, None, None, None)] * 4 + [("d2", 1, 2, "A", "B")] * 4)
    ends = spark.createDataFrame(trips, "day string, from_area long, to_area long, from_borough string, to_borough string")
    got = {tuple(r) for r in release.grouped_trips(ends).collect()}
    assert got == {("d1", "area", 1, 2, "A", "B", 5), ("d1", "borough", None, None, "A", "B", 5),
                   ("d1", "withheld", None, None, None, None, 4), ("d2", "withheld", None, None, "A", "B", 4)}
    assert release.grouped_trips(ends).agg(F.sum("trips")).first()[0] == len(trips)
    with pytest.raises(ValueError):
        release.grouped_trips(ends, 0)
