"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with equal shingle sets are one set from the start. Every distinct set
gets a MinHash signature. Independent random trees then branch the sets: a node
picks signature positions at random and sends each set to the child of its value
there, so similar sets tend to stay together. Nodes that have become small are
compared exhaustively on signatures, which yields loose clusters. Sets of one
cluster finally meet in full, and only links confirmed on whole sets count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import (byte_buffer, connected_components, group_bounds, mixed, read_table, row_key, saved,
                                   shingles, slices, whole_groups, word_hashes, words)

#: Signature length, and how many positions a node branches on in the mean.
POSITIONS, BRANCHES = 64, 1.25
#: Independent trees. A pair at the threshold shares a first node of one tree with probability 0.63.
TREES = 12
#: Sets in a node that is compared exhaustively; larger nodes branch again, DEPTH times at most.
LEAF_SETS, DEPTH = 2000, 4
#: Signatures must agree this much less than the threshold asks (four standard errors).
SLACK = 0.2
#: Shingles in a block of a cluster; clusters beyond it are compared block by block.
BLOCK_SHINGLES = 4_000_000
#: Members of each part of a large cluster that are tried first to join the parts.
ENVOYS = 8

_FACTORS = np.random.default_rng(64).integers(1, 1 << 63, POSITIONS, dtype=np.uint64) | np.uint64(1)


def _signature(found: np.ndarray) -> np.ndarray:
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for lo in range(0, len(found), 8192):
        np.minimum(least, (found[lo:lo + 8192, None] * _FACTORS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _set_id(found: np.ndarray) -> bytes:
    """128 bits that name a shingle set."""
    return np.array([found.sum(), mixed(found ^ np.uint64(0x5DEECE66D)).sum()], dtype=np.uint64).tobytes()


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, offsets = byte_buffer(column)
    for lo, hi in slices(offsets):
        part, inner = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        starts, ends, bounds = words(part, inner)
        yield from shingles(word_hashes(part, starts, ends), bounds, size)


def shingle_summaries(docs: DataFrame, size: int) -> DataFrame:
    """Of each document: key_ (of the row), doc_id, n_shingles, set_id and signature (both null without words)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s), _signature(s).tobytes()) if len(s) else (0, None, None)
                    for s in _shingle_sets(batch.column("text"), size)]
            counts, ids, signatures = zip(*sets) if sets else ((), (), ())
            yield pa.record_batch([batch.column("key_"), batch.column("doc_id"), pa.array(counts, pa.int64()),
                                   pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())],
                                  ["key_", "doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(row_key("doc_id", "text").alias("key_"), "doc_id", "text").mapInArrow(
        summarise, f"key_ long, doc_id {id_type}, n_shingles long, set_id binary, signature binary")


def _branch(sets: DataFrame, first: bool) -> DataFrame:
    """Send each set (node, set_id, signature) to the children of its node: (node, set_id)."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(POSITIONS, dtype=np.uint64)
        chance = np.uint64(int(BRANCHES / POSITIONS * 2**64))
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            data, _ = byte_buffer(batch.column("signature"))
            values = data.view(np.uint32).reshape(n, POSITIONS).astype(np.uint64)
            rows, children = [], []
            for tree in range(TREES if first else 1):
                if first:
                    node = np.full(n, mixed(np.array([tree + 1], dtype=np.uint64))[0])
                else:
                    node = batch.column("node").to_numpy().view(np.uint64)
                lots = mixed(node[:, None] + places * np.uint64(0xA24BAED4963EE407))
                row, place = np.nonzero(lots < chance)
                rows.append(row)
                children.append(mixed(lots[row, place] + values[row, place] * np.uint64(0x9FB21C651E98DF25)))
            row = np.concatenate(rows)
            yield pa.record_batch([pa.array(np.concatenate(children).view(np.int64)),
                                   batch.column("set_id").take(pa.array(row))], ["node", "set_id"])

    return sets.mapInArrow(descend, "node long, set_id binary")


def _compare_leaves(leaves: DataFrame, least: float) -> DataFrame:
    """Edges (a, b) that span the sets of each node whose signatures agree in ``least`` of all positions."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node", 1 << 22):
            data, _ = byte_buffer(table.column("signature"))
            values = data.view(np.uint32).reshape(-1, POSITIONS)
            bounds = group_bounds(table.column("node").to_numpy())
            left, right = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rest = np.arange(lo, hi)
                while len(rest) > 1:  # spread from one set to all that it reaches
                    queue, rest = [rest[0]], rest[1:]
                    while queue and len(rest):
                        at = queue.pop()
                        near = (values[rest] == values[at]).mean(1) >= least
                        found = rest[near]
                        left += [at] * len(found)
                        right += found.tolist()
                        queue += found.tolist()
                        rest = rest[~near]
            ids = table.column("set_id").combine_chunks()
            yield pa.record_batch([ids.take(pa.array(left, pa.int64())), ids.take(pa.array(right, pa.int64()))],
                                  ["a", "b"])

    return leaves.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a binary, b binary")


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Loose edges (a, b) between similar ``sets`` (set_id, signature), from all trees."""
    paths, found = saved(_branch(sets, first=True), "paths"), None
    for depth in range(DEPTH):
        sizes = paths.groupBy("node").count().where("count > 1")
        nodes = saved(paths.join(sizes, "node").join(sets, "set_id"), "nodes")
        leaves = _compare_leaves(nodes.where(F.col("count") <= LEAF_SETS).select("node", "set_id", "signature"),
                                 threshold - SLACK)
        found = leaves if found is None else found.union(leaves)
        large = nodes.where(F.col("count") > LEAF_SETS)
        if not large.take(1):
            return found
        if depth < DEPTH - 1:
            paths = saved(_branch(large.select("node", "set_id", "signature"), first=False), "paths")
    # Sets that agree on DEPTH random positions and are still many stay together; whole sets decide later.
    heads = large.groupBy("node").agg(F.min("set_id").alias("a"))
    return found.union(large.join(heads, "node").select("a", F.col("set_id").alias("b")))


class _Block:
    """The shingle sets of a block, numbered so that one pass gives a set's overlap with all others."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        _, self.codes = np.unique(data.view(np.uint64), return_inverse=True)
        self.offsets = offsets // 8
        self.sizes = np.diff(self.offsets)
        self.marked = np.zeros(len(self.codes) + 1, dtype=np.int64)

    def linked(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which ``others`` share at least ``percent`` of the union with set ``one``."""
        own = self.codes[self.offsets[one]:self.offsets[one + 1]]
        self.marked[own] = 1
        sizes = self.sizes[others]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) + np.repeat(self.offsets[others] - first, sizes)
        shared = np.add.reduceat(self.marked[self.codes[place]], first)
        self.marked[own] = 0
        return 100 * shared >= percent * (sizes + len(own) - shared)


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed edges (a, b) that span the linked sets of each block (block, set_id, found, asks).

    Where a block has rows with ``asks``, only links of those to all others are sought.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", 1 << 20):
            bounds = group_bounds(table.column("block").to_numpy())
            ids, asks = table.column("set_id").combine_chunks(), table.column("asks").to_numpy()
            found, left, right = table.column("found").combine_chunks(), [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                block = _Block(*byte_buffer(found.slice(lo, hi - lo)))
                rest, guests = np.arange(hi - lo), np.flatnonzero(asks[lo:hi])
                for guest in guests:
                    others = rest[rest != guest]
                    near = others[block.linked(guest, others, percent)] if len(others) else others
                    left += [lo + guest] * len(near)
                    right += (lo + near).tolist()
                while not len(guests) and len(rest) > 1:
                    queue, rest = [rest[0]], rest[1:]
                    while queue and len(rest):
                        at = queue.pop()
                        near = block.linked(at, rest, percent)
                        left += [lo + at] * int(near.sum())
                        right += (lo + rest[near]).tolist()
                        queue += rest[near].tolist()
                        rest = rest[~near]
            yield pa.record_batch([ids.take(pa.array(left, pa.int64())), ids.take(pa.array(right, pa.int64()))],
                                  ["a", "b"])

    return (members.select("block", "set_id", "found", "asks").repartition("block").sortWithinPartitions("block")
            .mapInArrow(confirm, "a binary, b binary"))


def confirmed_links(members: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Edges (a, b) that connect exactly the linked sets of each cluster.

    ``members`` has cluster, set_id, found (the set's shingles) and n_shingles. A
    cluster beyond ``block_shingles`` is dealt into blocks. Links within blocks
    come first. A few members of every part then visit all blocks and join the
    parts that belong together. What is still apart from the cluster's largest part
    visits all blocks last: a link between two parts has an end outside the largest.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    block = F.xxhash64("cluster", "own").alias("block")
    links = saved(_links(dealt.select(block, "set_id", "found", F.lit(False).alias("asks")), percent), "links")
    large = dealt.where("blocks > 1")
    if not sizes.where("blocks > 1").take(1):
        return links
    home = large.select(block, "set_id", "found", F.lit(False).alias("asks"))
    for last in (False, True):
        parts = (large.select("cluster", "set_id")
                 .join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
                 .withColumn("part", F.coalesce("label", "set_id")))
        if last:
            counts = parts.groupBy("cluster", "part").count()
            largest = counts.groupBy("cluster").agg(F.max(F.struct("count", "part")).alias("m"))
            chosen = parts.join(largest, "cluster").where("part != m.part")
        else:
            # The least set of each of a few hash classes: partial sums, whatever a part's size.
            chosen = parts.groupBy("part", F.pmod(F.xxhash64("set_id"), F.lit(ENVOYS))).agg(
                F.min("set_id").alias("set_id"))
        guests = (large.join(chosen.select("set_id"), "set_id", "left_semi")
                  .withColumn("to", F.explode(F.expr("sequence(0, blocks - 1)"))).where("to != own")
                  .select(F.xxhash64("cluster", F.col("to").cast("long")).alias("block"), "set_id", "found",
                          F.lit(True).alias("asks")))
        links = saved(links.union(_links(home.union(guests), percent)), "links")
    return links


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``size``-word shingles overlap by ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach,
    its own included) and kept (doc_id = component_id), one row per row of ``docs``.
    A-Z count as lower case. A text shorter than a shingle is one shingle; an empty
    or null text has none and is linked with nothing. Rows with a null doc_id link
    like others but never name a group unless all its ids are null. Two more columns,
    key_ and group_, name the row and its group by their content.
    """
    summary = saved(shingle_summaries(docs, size), "shingles")
    sets = saved(summary.where("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"), F.min("key_").alias("key_"), F.min("doc_id").alias("least"),
        F.first("n_shingles").alias("n_shingles")), "sets")
    clusters = connected_components(candidate_links(sets.select("set_id", "signature"), percent / 100))
    wanted = (clusters.select(F.col("node").alias("set_id"), F.col("label").alias("cluster"))
              .join(sets.select("set_id", "key_", "n_shingles"), "set_id"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in _shingle_sets(batch.column("text"), size)]
            yield pa.record_batch([batch.column("cluster"), batch.column("set_id"), pa.array(found, pa.binary()),
                                   batch.column("n_shingles")], ["cluster", "set_id", "found", "n_shingles"])

    texts = docs.select(row_key("doc_id", "text").alias("key_"), "text")
    members = saved(texts.join(wanted.hint("shuffle_hash"), "key_").dropDuplicates(["set_id"])
                    .select("cluster", "set_id", "text", "n_shingles")
                    .mapInArrow(whole, "cluster binary, set_id binary, found binary, n_shingles long"), "members")
    parts = saved(connected_components(confirmed_links(members, percent, block_shingles)), "parts")
    least = parts.join(sets.select(F.col("set_id").alias("node"), "least"), "node")
    named = least.join(least.groupBy("label").agg(F.min("least").alias("component")), "label").select(
        F.col("node").alias("set_id"), "label", "component")
    names = sets.select("set_id", "least").join(named, "set_id", "left").select(
        "set_id", F.coalesce("label", "set_id").alias("group_"), F.coalesce("component", "least").alias("component_id"))
    grouped = summary.select("key_", "doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.col("doc_id").eqNullSafe(component).alias("kept"), "key_", "group_")


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row left of each group of near-duplicates.

    The row with the smallest doc_id stays. Texts without words are no duplicates of
    each other, but of equal rows one stays.
    """
    groups = near_duplicate_groups(docs, size, percent)
    first = F.min(F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col("key_").alias("chosen_"))).alias("m")
    chosen = groups.groupBy(F.coalesce("group_", F.col("key_").cast("string").cast("binary")).alias("g")).agg(first)
    rows = docs.select(F.struct("*").alias("row_"), row_key("doc_id", "text").alias("key_"))
    return (rows.join(chosen.select(F.col("m.chosen_").alias("key_")), "key_", "left_semi")
            .dropDuplicates(["key_"]).select("row_.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), size=4).drop("key_", "group_")
