"""SimHash fingerprints of documents, and all pairs of them within a Hamming radius.

Every pair of neighbouring words votes with its count on each bit of the fingerprint,
for or against by the bits of its own hash. Similar texts differ in few bits. Two
fingerprints of four words of 64 bits that differ in at most 31 bits have a word with
at most 7 differences, and so some blocks of that word in common. Tables by such blocks
bring every such pair together, and one look at the word tells nearly all others apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import (BASE, byte_buffer, group_bounds, mixed, read_table, saved, slices, whole_groups,
                                   word_hashes, words)

#: Bits of a fingerprint, and the Hamming radius within which fingerprints count as near. Texts that share
#: 80% of their five-word shingles differ in about 30 bits at most.
BITS, RADIUS = 256, 31
#: Fingerprints that are compared with ``TILE_ROWS`` others at once.
BLOCK_ROWS, TILE_ROWS = 64, 2048
#: Rows with one key in the mean beyond which keys take in one more block, and blocks in a key at most.
KEY_ROWS, MOST_SHARED = 4096, 5
#: Documents in a range of ids, which one task reads in order, and ranges at most.
RANGE_DOCUMENTS, RANGES = 5_000, 4096


def simhashes(texts: list[bytes]) -> np.ndarray:
    """A fingerprint of ``BITS`` bits for each text, as bytes; texts without words have none set."""
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    for lo, hi in slices(offsets):
        part = data[offsets[lo]:offsets[hi]]
        starts, ends, bounds = words(part, offsets[lo:hi + 1] - offsets[lo])
        hashes = word_hashes(part, starts, ends)
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), lo):
            own = hashes[a:b]
            if not len(own):
                continue
            terms = mixed(own[:-1] * np.uint64(BASE) + own[1:]) if len(own) > 1 else own
            terms, weights = np.unique(terms, return_counts=True)
            votes = np.zeros(BITS, dtype=np.float32)
            for at in range(0, len(terms), 4096):
                some = terms[at:at + 4096, None]
                wide = mixed(some + np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
                bits = np.unpackbits(wide.view(np.uint8), axis=1)
                # A term that fills a text, as junk does, counts less than its number.
                weight = np.sqrt(weights[at:at + 4096]).astype(np.float32)
                votes += 2 * (weight @ bits.astype(np.float32)) - weight.sum()
            out[k] = np.packbits(votes > 0)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the texts behind two arrays of fingerprints, 0 for unlike ones, 1 for equal ones."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) / BITS
    return np.clip(np.cos(np.pi * apart), 0.0, 1.0)


def in_order(docs: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ranges of ids, each followed by the first row of the next.

    Adds range_ and guest (true for that row, which comes last), partitioned and
    sorted. Only the bounds and first rows of the ranges reach the driver. The last
    range is followed by the first row of all. Rows without an id come last, and rows
    of one id in the order of a hash of their text.
    """
    parts = min(RANGES, max(1, docs.count() // range_documents))
    cuts = docs.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)
                       ).first()[0] or []
    splits = [-math.inf, *sorted({float(c) for c in cuts or [0]}), math.inf]
    numbered = docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("id_"),
                           F.xxhash64("text").alias("order_"))
    ranged = (Bucketizer(splits=splits, inputCol="id_", outputCol="range_", handleInvalid="keep")
              .transform(numbered).withColumn("range_", F.col("range_").cast("int")))
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "order_")
    firsts = ranged.groupBy("range_").agg(F.min(place).alias("f")).orderBy("range_").collect()
    if not firsts:
        return ranged.withColumn("guest", F.lit(False)).drop("id_")
    hosts = docs.sparkSession.createDataFrame(
        [(row.f.doc_id, row.f.order_, firsts[k - 1].range_) for k, row in enumerate(firsts)],
        "id long, order long, host int")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("order_") == F.col("order"))
    homes = F.array(F.struct("range_", F.lit(False).alias("guest")))
    visit = F.array(F.struct(F.col("host").alias("range_"), F.lit(True).alias("guest")))
    both = F.when(F.col("host").isNull(), homes).otherwise(F.concat(homes, visit))
    dealt = (ranged.join(F.broadcast(hosts), same, "left").withColumn("to_", F.explode(both))
             .select("doc_id", "text", "order_", "to_.range_", "to_.guest"))
    return (dealt.repartition("range_")
            .sortWithinPartitions("range_", "guest", F.col("doc_id").asc_nulls_last(), "order_"))


def edited_fingerprints(docs: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text) and of each text with its end replaced.

    The last quarter of the characters gives way to as many from the start of the next
    document by id (the last is followed by the first). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null
    text counts as empty; texts without words have the fingerprint 0.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(ids: pa.Array, texts: list[str], next_: list[int]) -> pa.RecordBatch:
        """Rows for the texts at the front of the list, each with the number of its next text."""
        n = len(next_)
        edited = [(t[:len(t) - len(t) // 4] + texts[k][:len(t) // 4]).encode() for t, k in zip(texts, next_)]
        own, changed = simhashes([t.encode() for t in texts]), simhashes(edited)
        return pa.record_batch(
            [ids, pa.array([len(t) for t in texts[:n]], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
             pa.array([f.tobytes().hex() for f in own[:n]], pa.string()),
             pa.array([f.tobytes().hex() for f in changed], pa.string()),
             pa.array(likeness(own[:n], changed)), pa.array(likeness(own[:n], own[next_]))], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose next one is still to come
        for batch in batches:
            _, offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(offsets, 1 << 22):
                table = pa.Table.from_batches([batch.slice(lo, hi - lo)])
                table = pa.concat_tables([held, table]) if held else table
                guests, ranges = table.column("guest").to_pylist(), table.column("range_").to_pylist()
                rows = [k for k in range(len(guests) - 1) if not guests[k] and ranges[k] == ranges[k + 1]]
                if rows:
                    use = sorted({*rows, *(k + 1 for k in rows)} - set(rows))
                    order = {k: at for at, k in enumerate([*rows, *use])}
                    texts = table.column("text").take(pa.array([*rows, *use])).to_pylist()
                    yield compare(table.column("doc_id").take(pa.array(rows)).combine_chunks(),
                                  [t or "" for t in texts], [order[k + 1] for k in rows])
                held = table.slice(len(guests) - 1)

    return in_order(docs, range_documents).mapInArrow(
        read, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


class BlockTables:
    """Keys that bring together all fingerprints within ``radius`` bits.

    Two such fingerprints have a word of 64 bits with at most a quarter of the differences. Cut into
    as many blocks and ``shared`` more, that word has at least ``shared`` blocks in common. There is a table for each
    choice of them. More shared blocks make more tables, but longer keys that fewer rows have in common.
    """

    def __init__(self, radius: int, rows: int):
        self.limit = radius // (BITS // 64)
        self.shared = next((t for t in range(1, MOST_SHARED) if rows <= KEY_ROWS * 2 ** (t * 64 // (self.limit + t))), MOST_SHARED)
        cuts = [64 * k // (self.limit + self.shared) for k in range(self.limit + self.shared + 1)]
        self.blocks = [(low, (1 << high - low) - 1) for low, high in zip(cuts, cuts[1:])]
        self.masks = [np.uint64(mask << low) for low, mask in self.blocks]
        self.tables = [(word, chosen) for word in range(BITS // 64)
                       for chosen in combinations(range(len(self.blocks)), self.shared)]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """A key for each row of 64-bit words and each table."""
        parts = [(codes >> np.uint64(low)) & np.uint64(mask) for low, mask in self.blocks]
        keys = np.empty((len(codes), len(self.tables)), dtype=np.int64)
        for number, (word, chosen) in enumerate(self.tables):
            key = np.zeros(len(codes), dtype=np.uint64)
            for block in chosen:
                key = key << np.uint64(self.blocks[block][1].bit_length()) | parts[block][:, word]
            keys[:, number] = mixed(key + np.uint64(number) * np.uint64(BASE)).view(np.int64)
        return keys

    def counts_here(self, number: int, apart: np.ndarray, radius: int) -> np.ndarray:
        """Which of the differences ``apart`` are within the radius and belong to this table, the first that they share."""
        word, chosen = self.tables[number]
        bits = np.bitwise_count(apart)
        here = (bits.sum(axis=1) <= radius) & ((bits <= self.limit).argmax(axis=1) == word)
        own = apart[:, word]
        for block, mask in enumerate(self.masks[:max(chosen) + 1]):
            here &= ((own & mask) == 0) == (block in chosen)
        return here


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK_ROWS,
                      rows: int | None = None) -> DataFrame:
    """How many other fingerprints each distinct one (fingerprint, in hex) has within ``radius`` bits.

    Exact. A pair counts in one table only, so none counts twice and no pair is ever written out.
    Those without a near one are left out. Keys grow longer with the number of
    fingerprints (``rows``, counted if not given), so that few rows have one in common.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError(f"radius must be from 0 to {BITS // 8 - 1}, not {radius}")
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    tables = BlockTables(radius, distinct.count() if rows is None else rows)
    numbers = np.arange(len(tables.tables), dtype=np.int16)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, (1 << 20) // len(numbers))
            for at in range(0, batch.num_rows, step):
                part = batch.column("code").slice(at, step)
                codes = byte_buffer(part)[0].view(np.uint64).reshape(-1, BITS // 64)
                yield pa.record_batch([part.take(pa.array(np.repeat(np.arange(len(codes)), len(numbers)))),
                                       pa.array(np.tile(numbers, len(codes))), pa.array(tables.keys(codes).ravel())],
                                      ["code", "number", "key"])

    def pairs(codes: np.ndarray, number: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the near ones among ``codes``, which have their key in table ``number`` in common."""
        word = np.ascontiguousarray(codes[:, tables.tables[number][0]])
        for top in range(0, len(word), block_rows):
            for left in range(top, len(word), TILE_ROWS):
                few = np.bitwise_count(word[top:top + block_rows, None] ^ word[left:left + TILE_ROWS]) <= tables.limit
                a, b = np.divmod(np.flatnonzero(few), few.shape[1])
                a, b = a + top, b + left
                a, b = a[a < b], b[a < b]
                if len(a):
                    here = tables.counts_here(number, codes[a] ^ codes[b], radius)
                    yield a[here], b[here]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 1 << 20):
            codes = byte_buffer(table.column("code"))[0].view(np.uint64).reshape(-1, BITS // 64)
            keys, own = table.column("key").to_numpy(), table.column("number").to_numpy()
            # Keys are hashes: two tables may have one in common, but their rows don't mix.
            bounds = group_bounds(keys * len(numbers) + own)
            near = np.zeros(len(codes), dtype=np.int64)
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if hi - lo > 1:
                    for a, b in pairs(codes[lo:hi], int(own[lo])):
                        near[lo:hi] += np.bincount(a, minlength=hi - lo) + np.bincount(b, minlength=hi - lo)
            found = np.flatnonzero(near)
            yield pa.record_batch([table.column("code").take(pa.array(found)).combine_chunks(),
                                   pa.array(near[found])], ["code", "near"])

    dealt = distinct.select(F.unhex("fingerprint").alias("code")).mapInArrow(deal, "code binary, number short, key long")
    return (dealt.repartition("key").sortWithinPartitions("key", "number").mapInArrow(count, "code binary, near long")
            .groupBy("code").agg(F.sum("near").alias("near"))
            .select(F.lower(F.hex("code")).alias("fingerprint"), "near"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edited text and the next one, and near fingerprints."""
    found = saved(edited_fingerprints(read_table(spark, data_dir, "documents").select("doc_id", "text")),
                  "fingerprints")
    return (found.join(near_fingerprints(found), "fingerprint", "left")
            .select(*found.columns, F.coalesce("near", F.lit(0)).cast("long").alias("n_near")))
