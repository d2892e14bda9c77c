"""Spelling variants: words one letter apart, and the frequent form each rare one stands for.

A sorted list of words is scanned for all words within one edit of each other. Words with a
common beginning share the rows of the edit matrix for it, of which only the three cells next
to the diagonal matter, and a range of words whose common beginning already needs two edits
is skipped. To spread the work, words are dealt into lists that have a half in common: two
words one edit apart agree before the edit and after it. Lists that are still long are dealt
again by longer parts, so none holds more than a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.common import saved, whole_groups

#: A word is a run of these characters: Latin letters, with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a list beyond which it is dealt again.
LIST_WORDS = 4096


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (doc_id, text), with A-Z in lower case: doc_id and word, a row for each occurrence."""
    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, letters: int = 7, occurrences: int = 2) -> DataFrame:
    """The distinct values of ``word`` that have enough letters and occurrences: word and n."""
    return (words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= occurrences))


def _neighbours(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray,
                low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words in the same list that are one edit apart and differ first at ``low`` to ``high`` - 1.

    ``codes`` holds the letters of all words, each followed by a 0. ``first`` marks where a list
    begins; the words of a list are sorted and agree in their first ``low`` letters.
    """
    n = len(starts)
    letter = lambda word, at: codes[starts[word] + np.minimum(at, lengths[word])]
    every, edge = np.arange(n), first.copy()
    heads = np.flatnonzero(edge)
    own = np.cumsum(edge) - 1
    # Each state is a word, a range of its list with a common beginning, and the cells of the edit matrix
    # for that beginning and one letter less, as many, and one more of the word.
    word, top, end = every, heads[own], np.r_[heads[1:], n][own]
    less, same, more = np.full(n, 1 if low else 2, np.int8), np.zeros(n, np.int8), np.ones(n, np.int8)
    depth = low
    while len(word):
        if depth == high:
            go = same > 0
            word, top, end, less, same, more = (x[go] for x in (word, top, end, less, same, more))
        over = lengths[top] == depth  # the first word of a range may be no longer than the common beginning
        if over.any():
            gap = lengths[word] - depth
            edits = np.select([gap == 0, gap == 1, gap == -1], [same, more, less], 2)
            hit = over & (edits == 1)
            yield word[hit], top[hit]
            top = top + over
        here = letter(every, depth)
        edge[1:] |= here[1:] != here[:-1]
        heads = np.flatnonzero(edge)
        at, stop = np.searchsorted(heads, top), np.searchsorted(heads, end)
        parts = stop - at
        state = np.repeat(np.arange(len(word)), parts)
        part = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts) + at[state]
        top, end, word = heads[part], np.r_[heads[1:], n][part], word[state]
        new, less, same, more = here[top], less[state], same[state], more[state]
        less = np.minimum(less + (letter(word, depth - 1) != new), same + 1)
        same = np.minimum(np.minimum(same + (letter(word, depth) != new), more + 1), less + 1)
        more = np.minimum(more + (letter(word, depth + 1) != new), same + 1)
        go = np.minimum(np.minimum(less, same), more) <= 1
        word, top, end, less, same, more = (x[go] for x in (word, top, end, less, same, more))
        depth += 1


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each list: word, near and near_n."""
    for table in whole_groups(batches, "list", 1 << 20):
        names, counts = table.column("word").combine_chunks(), table.column("n").to_numpy()
        size, low, high = (table.column(c).to_numpy() for c in ("size", "low", "high"))
        lists = table.column("list").to_numpy()
        first = np.r_[True, lists[1:] != lists[:-1]]
        text = names.to_pylist()
        lengths = np.fromiter(map(len, text), np.int64, len(text))
        starts = np.cumsum(lengths + 1) - lengths - 1
        codes = np.frombuffer(("\0".join(text) + "\0").encode("utf-32-le"), np.uint32)
        kinds = np.flatnonzero(np.r_[True, (size[1:] != size[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
        for lo, hi in zip(kinds.tolist(), [*kinds[1:].tolist(), len(text)]):
            for a, b in _neighbours(codes, starts[lo:hi], lengths[lo:hi], first[lo:hi], int(low[lo]), int(high[lo])):
                a, b = a + lo, b + lo
                # Two words of the greatest length in a list meet in the lists of the next size.
                own = np.minimum(lengths[a], lengths[b]) <= 2 * size[lo] + 1
                a, b = a[own], b[own]
                yield pa.record_batch([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(counts[b])],
                                      ["word", "near", "near_n"])


def _dealt(rows: DataFrame) -> DataFrame:
    """Name the list of each row (word, n, size, low, high).

    Words of 2 * size to 2 * size + 2 letters that are one edit apart and first differ at ``low`` to ``high`` - 1
    agree in ``low`` letters at the beginning and in 2 * size - ``high`` at the end.
    """
    tail = F.greatest(2 * F.col("size") - F.col("high"), F.lit(0))
    return rows.where(F.length("word") >= F.col("low")).withColumn("list", F.concat_ws(
        ":", "size", "low", "high", F.substring(F.col("word"), F.lit(1), F.col("low")),
        F.substring(F.col("word"), F.length("word") - tail + 1, tail)))


def near_words(counts: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """All ordered pairs of ``counts`` (word, n) that differ by one inserted, deleted or replaced letter.

    Returns word, near and near_n, each pair once in each direction. Words must be distinct;
    null and one-letter words have no near ones.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    sizes = F.when(F.length("word") % 2 == 0, F.array(half, half - 1)).otherwise(F.array(half))
    ranges = F.array(F.struct(F.col("size").alias("low"), (2 * F.col("size") + 2).alias("high")),
                     F.struct(F.lit(0).alias("low"), F.col("size").alias("high")))
    live = saved(_dealt(counts.where(F.length("word") > 1).select("word", "n", F.explode(sizes).alias("size"))
                        .select("word", "n", "size", F.inline(ranges)).where("size > 0 and low < high")), "word-lists")
    ready = []
    while True:
        long = saved(live.where("high - low > 1").groupBy("list").count().where(F.col("count") > list_words)
                     .select("list"), "long-lists")
        if not long.take(1):
            break
        ready.append(live.join(long, "list", "left_anti"))
        middle = F.floor((F.col("low") + F.least("high", 2 * F.col("size"))) / 2).cast("int")
        middle = F.greatest(middle, F.col("low") + 1)
        parts = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        live = saved(_dealt(live.join(long, "list", "left_semi").select("word", "n", "size", F.inline(parts))),
                     "word-lists")
    lists = reduce(DataFrame.unionByName, [*ready, live])
    return (lists.select("list", "word", "n", "size", "low", "high").repartition("list")
            .sortWithinPartitions("list", "word").mapInArrow(_scan, "word string, near string, near_n long"))


def spelling_variants(counts: DataFrame, ratio: int = 10, list_words: int = LIST_WORDS) -> DataFrame:
    """The frequent form of every word of ``counts`` (word, n): word, form, root, n, n_near and form_n.

    A word's form is the most frequent word one edit away (ties: the first in code-point order) if it
    occurs at least ``ratio`` times as often, else null. The root is where forms of forms end:
    the word itself if it has none. n_near is the number of words one edit away. Words must be
    distinct; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in a circle")
    counts = saved(counts.select("word", "n"), "word-counts")
    best = near_words(counts, list_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = saved(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    # Each step doubles the forms that a root leaves behind. Counts grow tenfold from form to form, so few steps do.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while roots.where("moved").take(1):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
