"""Types of zones by the shape of their day, found by k-means clustering.

A zone is one row, so the table is bounded by the number of grid cells. Clustering
starts from the centres that MLlib finds and then moves zones until each one lies
nearest to the mean of its own type, which MLlib's last step doesn't promise.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.models import ROWS_PER_PARTITION
from demandcast.session import checkpoint_root

HOURS = range(24)


def day_shapes(profile: DataFrame) -> DataFrame:
    """zone_id, pickups and shape, the share of each hour of day, from a zone's pickups by hour."""
    total = F.sum("pickups")
    hours = F.array(*[F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("pickups"))), F.lit(0)) / total for h in HOURS])
    return profile.groupBy("zone_id").agg(total.alias("pickups"), hours.alias("shape"))


def _distance(shape: Column, centre: list[float]) -> Column:
    squares = F.zip_with(shape, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance, type) of the centre nearest to a shape; of equally near ones the first."""
    return F.array_min(F.array(*[F.struct(_distance(F.col("shape"), c).alias("distance"), F.lit(k).alias("type"))
                                 for k, c in enumerate(centres)]))


def zone_types(profile: DataFrame, k: int = 5, seed: int = 42, rounds: int = 100) -> DataFrame:
    """Each zone's type, 1 for the type with most zones: zone_id, pickups, type and distance to the type's mean shape.

    ``profile`` has zone_id, hour (of day) and pickups. There are fewer than ``k`` types only if there are
    fewer different shapes. Equal input gives equal types.
    """
    checkpoint_root(profile.sparkSession)
    shapes = day_shapes(profile)
    parts = max(1, math.ceil(shapes.count() / ROWS_PER_PARTITION))
    # Starting centres and sums follow the order of rows, so that is fixed here.
    shapes = shapes.repartition(parts, "zone_id").sortWithinPartitions("zone_id").checkpoint()
    different = [list(r[0]) for r in shapes.select("shape").distinct().orderBy("shape").limit(k).collect()]
    if len(different) < k:
        centres = different
    else:
        points = shapes.select(array_to_vector("shape").alias("features"))
        centres = [c.tolist() for c in KMeans(k=k, seed=seed, maxIter=rounds, tol=1e-9).fit(points).clusterCenters()]
    if not centres:
        return shapes.select("zone_id", "pickups", F.lit(1).alias("type"), F.lit(0.0).alias("distance"))

    means = F.array(*[F.avg(F.col("shape")[h]) for h in HOURS])
    for _ in range(rounds):
        found = shapes.withColumn("near", _nearest(centres))
        types = found.groupBy("near.type").agg(means.alias("mean"), F.count(F.lit(1)).alias("zones"),
                                               F.min("zone_id").alias("first")).collect()  # at most k rows
        moved = [list(t["mean"]) for t in sorted(types, key=lambda t: (-t["zones"], t["first"]))]
        if len(moved) < len(different):  # a type has lost all its zones: the zone that fits worst starts one
            worst = found.orderBy(F.desc("near.distance"), "zone_id").select("shape").first()
            moved.append(list(worst[0]))
        elif np.allclose(sorted(moved), sorted(centres), rtol=0, atol=1e-12):
            break
        centres = moved
    else:
        raise RuntimeError(f"zones still change types after {rounds} rounds")
    return shapes.withColumn("near", _nearest(moved)).select(
        "zone_id", "pickups", (F.col("near.type") + 1).alias("type"), "near.distance")
