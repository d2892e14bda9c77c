"""Helpers shared by the corpus operators: scratch tables, Arrow buffers, word hashes, components.

Texts reach Python in Arrow batches and are handled as one byte buffer with
document offsets, so most steps are a few numpy passes over a slice of a few
megabytes and need no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import scratch_dir

#: Bytes of text that one numpy pass handles; a longer document is a pass of its own.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
#: A random odd number for each byte value, and the base of the polynomial hashes.
BYTE_CODES = _RANDOM.integers(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch folder and read it back.

    Cuts the lineage: later stages survive the loss of an executor by reading files.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hashed_sample(df: DataFrame, column: str, rows: int, wanted: int) -> DataFrame:
    """About ``wanted`` of the ``rows`` rows of ``df``, all if it has no more, picked by a hash of ``column``.

    Each task keeps its share, so what is collected from the sample doesn't grow with the table.
    """
    if rows <= wanted:
        return df
    return df.where(F.pmod(F.xxhash64(column), F.lit(1 << 40)) < int(wanted / rows * (1 << 40)))


def row_key(*columns: str) -> F.Column:
    """A 64-bit key of a row's content, which also tells apart rows with null or repeated ids."""
    return F.xxhash64(*columns)


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a string or binary array as one byte array, and each value's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values that hold at most ``limit`` bytes together, or one value."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi
        lo = hi


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes, and for each document the number of its first word."""
    solid = ~_WHITE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, by default with A-Z in lower case."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    powers = np.full(int(lengths.max()), BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mixed(np.add.reduceat(BYTE_CODES[_LOWER[letters] if lower else letters] * powers[place], first))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each document's distinct hashes of ``size`` words in a row, sorted; of all words if it has fewer."""
    factors = [np.uint64(pow(BASE, 3 * j + 5, 1 << 64)) for j in range(size)]
    rolled = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for j, factor in enumerate(factors):
        rolled += hashes[j:j + len(rolled)] * factor
    rolled = mixed(rolled)
    out = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= size:
            out.append(np.unique(rolled[lo:hi - size + 1]))
        elif hi > lo:
            short = sum((int(h) * int(f) for h, f in zip(hashes[lo:hi], factors)), hi - lo)
            out.append(mixed(np.array([short & MASK], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 0) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is split; each table holds ``least`` bytes or more."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and size >= least and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        if size + batch.nbytes >= least:
            values = keys.to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(values != last.as_py())[-1]) + 1 if (values != last.as_py()).any() else 0
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (a, b) with one node of its component: (node, label).

    Each round hooks every node to the neighbour of least priority and contracts
    the edges. Priorities are hashes that change with the round, so chains shrink
    by a constant factor as stars do. No step gathers a component in one place.
    """
    maps: list[DataFrame] = []
    live = saved(edges.where("a != b").select("a", "b").distinct(), "edges")
    while live.take(1):
        priority = lambda c: F.xxhash64(F.col(c), F.lit(len(maps)))
        both = live.union(live.select(F.col("b"), F.col("a")))
        best = both.groupBy("a").agg(F.min(F.struct(priority("b").alias("p"), F.col("b"))).alias("m"))
        hooked = saved(best.select(
            F.col("a").alias("node"),
            F.when(F.col("m.p") < priority("a"), F.col("m.b")).otherwise(F.col("a")).alias("label")), "hooks")
        maps.append(hooked)
        live = saved(
            live.join(hooked.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
            .join(hooked.select(F.col("node").alias("b"), F.col("label").alias("y")), "b")
            .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if not maps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = maps.pop()
    while maps:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = maps.pop().join(later, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels
