"""Find and cut byte strings of a given length that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to its anchor: the 'least' shorter
gram in it by a hash, so equal windows have equal anchors wherever they stand.
Windows in a row with one anchor form a run. Anchors that occur once drop out, and
so does all text around them. Where an anchor always stands in the same text, its
runs repeat as a whole. Only runs whose surroundings differ need a closer look:
the suffixes that start at their anchors are sorted into an enhanced suffix array
(one subtree of the corpus's common-prefix interval tree for each anchor), and a
stack scan turns its common prefixes into maximal repeats with all occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import (BASE, BYTE_CODES, SLICE_BYTES, byte_buffer, group_bounds, mixed, read_table,
                                   row_key, saved, slices, whole_groups)

#: Different runs of one anchor that a task compares; beyond it, anchors are made longer.
ANCHOR_RUNS = 20_000

RUN_SCHEMA = "key_ long, anchor long, run long, start long, width int, lead int, times long, stretch long"


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position, from hashes of powers of two."""
    step, span, out, done = BYTE_CODES[data], 1, None, 0
    while True:
        if size & span:
            if out is None:
                out = step
            else:
                n = min(len(out), len(step) - done)
                out = out[:n] * np.uint64(pow(BASE, span, 1 << 64)) + step[done:done + n]
            done += span
        if 2 * span > size:
            return out
        step = step[:-span] * np.uint64(pow(BASE, span, 1 << 64)) + step[span:]
        span *= 2


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each position."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _run_names(windows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the text from the start of window ``first`` to the end of window ``last``."""
    return mixed(windows[first] * np.uint64(3) + windows[last] * np.uint64(BASE) + (last - first).astype(np.uint64))


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All runs in documents held in one buffer: document, anchor, run, start, width, lead, times, stretch.

    start is the run's first window in its document, width its number of windows, and
    lead the distance from its start to the anchor. Equal runs in a row, as a repeated
    line or word gives, are one: times counts them, and the last starts stretch later.
    """
    gram = max(1, length // 3)
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(8))
    windows, names = _rolling(data, length), mixed(_rolling(data, gram))
    place = np.arange(len(names), dtype=np.uint64)
    anchor = (_least((names >> np.uint64(32) << np.uint64(32)) | place, length - gram + 1)
              & np.uint64(0xFFFFFFFF)).astype(np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[document + 1]
    opens = np.r_[True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])] & inside
    first = np.flatnonzero(opens)
    closes = inside & np.r_[opens[1:] | ~inside[1:], True]
    last = np.flatnonzero(closes)
    if not len(first):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(8))
    key, run = names[anchor[first]], _run_names(windows, first, last)
    document = document[first]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (run[1:] != run[:-1]) | (document[1:] != document[:-1])])
    times = np.diff(np.r_[new, len(first)])
    return (document[new], key[new].view(np.int64), run[new].view(np.int64), first[new] - offsets[document[new]],
            (last - first + 1)[new], (anchor[first] - first)[new], times, first[new + times - 1] - first[new])


def corpus_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all ``docs`` (key_, text); a long text is read in overlapping parts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key_").to_numpy()
            data, offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(offsets):
                begin, end = int(offsets[lo]), int(offsets[hi])
                for at in range(begin, max(begin + 1, end - length + 1), 4 * SLICE_BYTES):
                    stop = min(end, at + 4 * SLICE_BYTES + length - 1)
                    found = find_runs(data[at:stop], np.clip(offsets[lo:hi + 1], at, stop) - at, length)
                    yield _run_batch(keys[lo + found[0]], *found[1:3], found[3] + at - begin, *found[4:])

    return docs.select("key_", "text").mapInArrow(scan, RUN_SCHEMA)


def _run_batch(key, anchor, run, start, width, lead, times, stretch) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key, pa.int64()), pa.array(anchor, pa.int64()), pa.array(run, pa.int64()),
                            pa.array(start, pa.int64()), pa.array(width).cast(pa.int32()),
                            pa.array(lead).cast(pa.int32()), pa.array(times, pa.int64()),
                            pa.array(stretch, pa.int64())],
                           ["key_", "anchor", "run", "start", "width", "lead", "times", "stretch"])


def longer_anchors(docs: DataFrame, runs: DataFrame, length: int, step: int) -> DataFrame:
    """Split ``runs`` into runs of at most ``step`` windows whose anchor is all that these windows share."""
    asked = runs.groupBy("key_").agg(F.collect_list(F.struct("start", "width", "lead")).alias("runs_"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*(batch.column(c) for c in ("key_", "text", "runs_"))):
                text, out = text.as_buffer().to_pybytes(), []
                for r in found.as_py():
                    last = r["start"] + r["width"] - 1
                    at = r["start"] + r["lead"]
                    for band in range((at - last) // step, (at - r["start"]) // step + 1):
                        core = at - band * step
                        lo, hi = max(r["start"], core - step + 1), min(last, core)
                        names = [hashlib.blake2b(t, digest_size=8).digest() for t in
                                 (text[core:core - step + 1 + length], text[lo:hi + length])]
                        out.append((*(int.from_bytes(n, "little", signed=True) for n in names), lo, hi - lo + 1,
                                    core - lo, 1, 0))
                yield _run_batch([key.as_py()] * len(out), *zip(*out))

    return (docs.select("key_", "text").join(asked, "key_").dropDuplicates(["key_"])
            .select("key_", "text", "runs_").mapInArrow(split, RUN_SCHEMA))


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Nodes of the common-prefix interval tree: (shared length, first rank, last rank), inner nodes first.

    ``common`` holds the common prefix of each suffix in sorted order and the next.
    """
    stack: list[tuple[int, int]] = []
    for rank, shared in enumerate([*common, -1]):
        first = rank
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            yield size, first, rank
        if not stack or stack[-1][0] < shared:
            stack.append((shared, first))


def maximal_repeats(texts: list[bytes], leads: list[int], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats of ``length`` bytes or more around an anchor that all ``texts`` hold at their lead.

    Yields (bytes before the anchor, bytes from the anchor on, numbers of all texts
    that hold it). A repeat is maximal to the right where its suffixes form a node of
    the interval tree, and to the left where the texts before them begin to differ.
    """
    after = [t[lead:] for t, lead in zip(texts, leads)]
    before = [t[:lead][::-1] for t, lead in zip(texts, leads)]
    order = sorted(range(len(texts)), key=after.__getitem__)
    rank_of = {k: rank for rank, k in enumerate(order)}
    place = {k: rank for rank, k in enumerate(sorted(range(len(texts)), key=before.__getitem__))}
    common = [common_prefix(after[a], after[b]) for a, b in zip(order, order[1:])]
    for right, first, last in prefix_intervals(common):
        members = sorted(order[first:last + 1], key=place.__getitem__)
        extension = [common_prefix(before[a], before[b]) for a, b in zip(members, members[1:])]
        if right + max(extension) < length:
            continue
        for left, lo, hi in prefix_intervals(extension):
            if left + right >= length:
                group = members[lo:hi + 1]
                ends = after[min(group, key=rank_of.__getitem__)], after[max(group, key=rank_of.__getitem__)]
                if common_prefix(*ends) == right:  # else these share more: they are a group of an inner node
                    yield left, right, group


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _compare_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """What repeats in each distinct run of anchors whose surroundings differ: anchor, run, spans within the run."""
    asked = runs.groupBy("key_").agg(
        F.collect_list(F.struct("anchor", "run", "times", "start", "width", "lead")).alias("runs_"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column("text"), batch.column("runs_")):
                text, rows = text.as_buffer().to_pybytes(), found.as_py()
                yield pa.record_batch(
                    [pa.array([r[c] for r in rows]) for c in ("anchor", "run", "times")]
                    + [pa.array([r["lead"] for r in rows], pa.int32()),
                       pa.array([text[r["start"]:r["start"] + r["width"] - 1 + length] for r in rows], pa.binary())],
                    ["anchor", "run", "times", "lead", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", 1 << 22):
            anchors, runs_ = table.column("anchor"), table.column("run")
            times, leads = table.column("times").to_pylist(), table.column("lead").to_pylist()
            texts, bounds = table.column("text").to_pylist(), group_bounds(anchors.to_numpy())
            rows, found = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                spans = [[(0, len(t))] if n > 1 else [] for t, n in zip(texts[lo:hi], times[lo:hi])]
                for left, right, members in maximal_repeats(texts[lo:hi], leads[lo:hi], length):
                    for k in members:
                        if times[lo + k] == 1:
                            spans[k].append((leads[lo + k] - left, leads[lo + k] + right))
                for k, own in enumerate(spans, lo):
                    if own:
                        rows.append(k)
                        found.append([{"begin": a, "end": b} for a, b in _merged(own)])
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch([anchors.take(rows).combine_chunks(), runs_.take(rows).combine_chunks(),
                                   pa.array(found, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                                  ["anchor", "run", "spans"])

    texts = (docs.select("key_", "text").join(asked, "key_").dropDuplicates(["key_"]).select("text", "runs_")
             .mapInArrow(cut, "anchor long, run long, times long, lead int, text binary"))
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "anchor long, run long, spans array<struct<begin: long, end: long>>")


def repeated_spans(docs: DataFrame, length: int, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """Bytes of ``docs`` (key_, text) covered by a ``length``-byte string that also starts anywhere else.

    Returns key_ and spans, an unsorted list of (begin, end) that may overlap, for
    documents that have any. Texts are bytes in UTF-8; no string spans two documents.
    """
    runs, step, found = saved(corpus_runs(docs, length), "runs"), length, []
    while True:
        anchors = runs.groupBy("anchor").agg(F.sum("times").alias("n"), F.min("run").alias("lo"),
                                             F.max("run").alias("hi")).where("n > 1")
        live = saved(runs.join(anchors, "anchor").withColumn("same", F.col("lo") == F.col("hi"))
                     .drop("n", "lo", "hi"), "repeats")
        whole = F.struct(F.col("start").alias("begin"),
                         (F.col("start") + F.col("stretch") + F.col("width") - 1 + length).alias("end"))
        found.append(live.where("same or times > 1").select("key_", whole.alias("span")))
        distinct = saved(live.where("not same").groupBy("anchor", "run").agg(
            F.sum("times").alias("times"), F.min(F.struct("key_", "start", "width", "lead")).alias("at"))
            .select("anchor", "run", "times", "at.*"), "distinct-runs")
        crowded = distinct.groupBy("anchor").count().where(F.col("count") > anchor_runs).select("anchor")
        more = bool(crowded.take(1))
        few = distinct.join(crowded, "anchor", "left_anti") if more else distinct
        spans = _compare_runs(docs, few, length)
        inner = F.transform("spans", lambda s: F.struct((s["begin"] + F.col("start")).alias("begin"),
                                                        (s["end"] + F.col("start")).alias("end")))
        found.append(live.where("not same").join(spans, ["anchor", "run"])
                     .select("key_", F.explode(inner).alias("span")))
        if not more:
            break
        step = max(1, step // 8)
        runs = saved(longer_anchors(docs, live.join(crowded, "anchor", "left_semi"), length, step), "runs")
    all_spans = found[0]
    for part in found[1:]:
        all_spans = all_spans.union(part)
    return all_spans.groupBy("key_").agg(F.collect_list("span").alias("spans"))


def _cuts(data: bytes, begins: Iterable[int], ends: Iterable[int]) -> list[int]:
    """Where the kept stretches of a text begin and end, in turn."""
    return [0, *(at for span in _merged(list(zip(begins, ends))) for at in span), len(data)]


def _kept(data: bytes, cuts: list[int]) -> bytes:
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def measure_repeats(docs: DataFrame, length: int = 400, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """What is left of ``docs`` (doc_id, text) without the bytes that repeated strings of ``length`` bytes cover.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept_sha256 (of
    the bytes left). A null text counts as empty. Equal rows repeat each other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(row_key("doc_id", "text").alias("key_"), "doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                cuts = _cuts(data, begins.as_py() or [], ends.as_py() or [])
                kept = _kept(data, cuts)
                rows.append((len(data), len(data) - len(kept), len(cuts) // 2 - 1, hashlib.sha256(kept).hexdigest()))
            n, removed, count, digest = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(count, pa.int64()), pa.array(digest, pa.string())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (keyed.join(repeated_spans(keyed, length, anchor_runs), "key_", "left")
            .select("doc_id", "text", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))
            .mapInArrow(measure, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def cut_repeats(docs: DataFrame, length: int, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with all repeated strings of ``length`` bytes cut from the texts.

    A character stays if any of its bytes does. A column n_chars follows the text. A text
    may end up empty; null stays null.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, begin, end in zip(texts, begins, ends):
            if begin is not None and text is not None:
                data = text.encode()
                cuts = [_character_start(data, at, odd) for odd, at in enumerate(_cuts(data, begin, end))]
                text = _kept(data, cuts).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    key = row_key("doc_id", "text").alias("key_")
    spans = repeated_spans(docs.select(key, "text"), length, anchor_runs)
    text = cut(F.col("row_.text"), F.col("spans.begin"), F.col("spans.end"))
    rows = (docs.select(F.struct("*").alias("row_"), key).join(spans, "key_", "left")
            .select(F.col("row_").withField("text", text).alias("row_")))
    if "n_chars" in docs.columns:
        count = F.length("row_.text").cast(docs.schema["n_chars"].dataType)
        rows = rows.select(F.col("row_").withField("n_chars", count).alias("row_"))
    return rows.select("row_.*")


def _character_start(data: bytes, at: int, up: int) -> int:
    """The nearest start of a character from ``at``, down or up."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1 if up % 2 else -1
    return at


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    return measure_repeats(read_table(spark, data_dir, "documents"))
