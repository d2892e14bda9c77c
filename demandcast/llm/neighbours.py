"""Approximate nearest neighbours by inverted lists and an adaptive scan of dimensions.

Vectors are grouped around centroids. A query probes the lists of its nearest
centroids. Within a list it doesn't compute whole distances: vectors are rotated at
random, so that the distance over the first dimensions already estimates the whole,
and a hypothesis test after each block of dimensions drops the candidates that are
too far with near certainty. Those that are left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import hashed_sample, read_table, saved

#: Vectors that centroids are fitted on, picked by a hash of their ids.
SAMPLE = 20_000
#: Vectors per list in the mean, and lists at most.
LIST_VECTORS, LISTS = 2_000, 4096
#: Share of the true neighbours that the probed lists must hold, and queries of the sample that measure it.
COVER, TRIALS = 0.98, 400
#: Rows of a list, and queries to it, that meet in one task.
SHARD_VECTORS, SHARD_QUERIES = 20_000, 5_000
#: Dimensions added between two tests, and the error bound of a test in units of 1/sqrt(dimensions seen).
DIMENSION_BLOCK, MARGIN = 16, 2.1


class InnerProductSpace:
    """Maps vectors so that the largest inner product becomes the smallest distance.

    A vector gets one more component that brings all to the norm of the longest; a
    query gets 0 there. A fixed random rotation follows, which keeps distances.
    """

    def __init__(self, dimensions: int, longest: float):
        self.longest = longest
        self.rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions + 1, dimensions + 1)))[0]

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, 1.0 - ((x / self.longest) ** 2).sum(1)))
        return (np.column_stack([x / self.longest, rest]) @ self.rotation).astype(np.float32)

    def queries(self, x: np.ndarray) -> np.ndarray:
        # The length of a query doesn't change the order of its neighbours.
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return (np.column_stack([x, np.zeros(len(x))]) @ self.rotation).astype(np.float32)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means, from a start that is the same for the same sample."""
    centroids = sample[np.random.default_rng(2).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        own = nearest_lists(sample, centroids, 1)[:, 0]
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest_lists(x: np.ndarray, centroids: np.ndarray, probes: int) -> np.ndarray:
    """Numbers of the ``probes`` nearest centroids of each row."""
    out = []
    for lo in range(0, len(x), 4096):
        far = (centroids ** 2).sum(1) - 2 * x[lo:lo + 4096] @ centroids.T
        out.append(np.argpartition(far, min(probes, far.shape[1]) - 1, axis=1)[:, :probes])
    return np.concatenate(out) if out else np.zeros((0, probes), dtype=np.int64)


def enough_probes(sample: np.ndarray, space: InnerProductSpace, centroids: np.ndarray, wanted: int) -> int:
    """How many lists a query must probe so that they hold ``COVER`` of its true neighbours in the sample."""
    asked, mapped = space.queries(sample[:TRIALS]), space.vectors(sample)
    order = nearest_lists(asked, centroids, len(centroids))
    far = (centroids ** 2).sum(1)[order] - 2 * np.take_along_axis(asked @ centroids.T, order, axis=1)
    order = np.take_along_axis(order, np.argsort(far, axis=1), axis=1)
    own = nearest_lists(mapped, centroids, 1)[:, 0]
    scores = asked @ mapped.T
    near = np.argpartition(-scores, min(wanted, len(sample) - 1), axis=1)[:, :wanted]
    places = np.argsort(order, axis=1)[np.arange(len(asked))[:, None], own[near]]
    return int(np.quantile(places, COVER, method="higher")) + 1


def sample_bounds(queries: np.ndarray, sample: np.ndarray, wanted: int) -> np.ndarray:
    """Squared distance of each query's ``wanted`` nearest row of the sample: the nearest of all are no farther."""
    if len(sample) < wanted:
        return np.full(len(queries), np.inf)
    norms = (sample ** 2).sum(1)
    found = [np.partition(norms - 2 * part @ sample.T, wanted - 1, axis=1)[:, wanted - 1] + (part ** 2).sum(1)
             for part in np.split(queries, range(256, len(queries), 256))]
    return np.concatenate(found) + 1e-5


def scan_list(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
    """For each query, the rows of ``vectors`` that may be among its ``wanted`` nearest and within its bound."""
    n, dimensions = vectors.shape
    ends = [*range(DIMENSION_BLOCK, dimensions, DIMENSION_BLOCK), dimensions]
    blocks = [np.ascontiguousarray(vectors[:, lo:hi]) for lo, hi in zip([0, *ends], ends)]
    head = (blocks[0] ** 2).sum(1)
    for lo in range(0, len(queries), 256):
        some = queries[lo:lo + 256]
        first = some[:, :ends[0]]
        for query, bound, part in zip(some, bounds[lo:lo + 256], np.maximum(0, head + (first ** 2).sum(1)[:, None] - 2 * first @ blocks[0].T)):
            if n <= wanted:
                yield np.arange(n)
                continue
            if not np.isfinite(bound):  # the candidates that look best so far are what others must beat
                best = np.argpartition(part, wanted - 1)[:wanted]
                bound = ((vectors[best] - query) ** 2).sum(1).max() + 1e-5
            alive = None
            for block, seen, end in zip(blocks[1:], ends, ends[1:]):
                stay = np.flatnonzero(part <= bound * (1 + MARGIN / np.sqrt(seen)) ** 2 * seen / dimensions)
                alive, part = stay if alive is None else alive[stay], part[stay]
                part = part + ((block[alive] - query[seen:end]) ** 2).sum(1)
            yield np.flatnonzero(part <= bound) if alive is None else alive[part <= bound]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int = 20) -> DataFrame:
    """The ``wanted`` rows of ``vectors`` (vec_id, embedding) with the largest inner product for each query.

    ``queries`` has the same columns; a row is never its own neighbour. Returns
    query_id, rank (from 1, nearest first, ties by vec_id), vec_id and score, the exact
    inner product. Null, all-zero, empty or non-finite vectors take no part, nor do
    those of another length than the most common one. The search is approximate: a
    query reads as many lists as a sample needed to find nearly all neighbours.
    """
    spark = vectors.sparkSession
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & sound)
    found = saved(clean(vectors), "vectors")
    sizes = found.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d")
    common = sizes.first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    dimensions, count = common.d, common.n
    found = found.where(F.size("embedding") == dimensions)
    asked = clean(queries).where(F.size("embedding") == dimensions)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    space = InnerProductSpace(dimensions, found.agg(F.max(norm)).first()[0])
    chosen = sorted(hashed_sample(found, "vec_id", count, SAMPLE).select(
        F.xxhash64("vec_id").alias("place"), "vec_id", "embedding").collect())
    names, sample = np.array([r.vec_id for r in chosen]), np.array([r.embedding for r in chosen])
    lists = int(min(LISTS, max(1, count // LIST_VECTORS), len(sample)))
    centroids = fit_centroids(space.vectors(sample), lists)
    probes, mapped = enough_probes(sample, space, centroids, wanted), space.vectors(sample)

    def assign(batches: Iterator[pa.RecordBatch], many: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("embedding").flatten().to_numpy().reshape(-1, dimensions)
            if many:
                own = nearest_lists(space.queries(x), centroids, probes)
                bounds = sample_bounds(space.queries(x), mapped, wanted + 1)
            else:
                own, bounds = nearest_lists(space.vectors(x), centroids, 1), np.zeros(len(x))
            row = pa.array(np.repeat(np.arange(len(x)), own.shape[1]))
            yield pa.record_batch([pa.array(own.ravel().astype(np.int32)), batch.column("vec_id").take(row),
                                   batch.column("embedding").take(row), pa.array(bounds.astype(float)).take(row)],
                                  ["list", "vec_id", "embedding", "bound"])

    schema_in = "list int, vec_id long, embedding array<double>, bound double"
    stored = saved(found.mapInArrow(lambda b: assign(b, False), schema_in), "lists")
    probed = asked.mapInArrow(lambda b: assign(b, True), schema_in)
    # A crowded list is cut into shards, and so are its queries; each shard meets each.
    shards = saved(stored.groupBy("list").count().select("list", F.ceil(F.col("count") / SHARD_VECTORS).alias("v"))
                   .join(probed.groupBy("list").count().select(
                       "list", F.ceil(F.col("count") / SHARD_QUERIES).alias("q")), "list"), "shards")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    candidates = stored.join(shards, "list").select("list", part("v").alias("v_"), every("q").alias("q_"), "vec_id",
                                                    "embedding")
    seekers = probed.join(shards, "list").select("list", every("v").alias("v_"), part("q").alias("q_"), "vec_id",
                                                 "embedding", "bound")

    def search(own: pd.DataFrame, seeking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(seeking):
            own = own.sort_values("vec_id")
            ids, exact = own["vec_id"].to_numpy(), np.stack(own["embedding"].to_numpy())
            asked, sought = seeking["vec_id"].to_numpy(), np.stack(seeking["embedding"].to_numpy())
            nears = scan_list(space.queries(sought), seeking["bound"].to_numpy(), space.vectors(exact), wanted + 1)
            for query, vector, near in zip(asked, sought, nears):
                near = near[ids[near] != query]
                scores = (exact[near] * vector).sum(1)
                top = np.lexsort((ids[near], -scores))[:wanted]
                out.append((np.full(len(top), query), ids[near][top], scores[top]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest rows of the sample, so that no query ends with fewer neighbours than asked for."""
        for batch in batches:
            for query, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                scores = np.where(names == query, -np.inf, sample @ np.array(vector))
                top = np.argpartition(-scores, min(wanted, len(scores)) - 1)[:wanted]
                top = top[np.isfinite(scores[top])]
                yield pa.record_batch([pa.array(np.full(len(top), query)), pa.array(names[top]),
                                       pa.array((sample[top] * np.array(vector)).sum(1))],
                                      ["query_id", "vec_id", "score"])

    keys = ["list", "v_", "q_"]
    hits = (candidates.groupBy(*keys).cogroup(seekers.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .union(asked.mapInArrow(search_sample, "query_id long, vec_id long, score double"))
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
