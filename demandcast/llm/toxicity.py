"""Score texts for toxicity with a learned lexicon that also catches misspellings.

The lexicon holds words, and stems of words, that labelled toxic documents have and
clean ones lack. It is kept as a trie, and a Levenshtein automaton runs over it: one
walk along a word finds whether it is in the lexicon or one edit away. A word an edit
away counts as a misspelling unless clean documents use it as a word of its own. Terms
in quotation marks or next to a reporting word count less than plain ones. A logistic
model turns the hits of a document into its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import byte_buffer, read_table, saved, slices

#: Labelled documents that the lexicon and the model are fitted on at most, in order of a hash of their ids.
SAMPLE = 20_000
#: Terms in the lexicon at most.
TERMS = 5_000
#: Least evidence for a term (log likelihood ratio) and least share of toxic documents among those with it.
EVIDENCE, PURITY = 12.0, 0.8
#: Shortest and longest stem; a stem stands for all words that begin with it.
STEMS = range(4, 9)
#: Terms shorter than this must be spelled right.
FUZZY_LETTERS = 5
#: Words looked at on each side of a hit, and the weight of a hit that is quoted or reported.
WINDOW, QUOTED = 4, 0.25
#: Share of an exact hit that a misspelled one counts.
MISSPELLED = 0.5

WORD = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says called quoted wrote word term quote dit appelé mot terme sagte nannte wort begriff dijo "
                      "llamó palabra término".split())


class LexiconAutomaton:
    """All words within one edit of a lexicon, as a deterministic automaton built while it runs.

    Terms that end in ``*`` are stems. With ``swaps``, two neighbouring letters in the
    wrong order are one edit. Words in ``ordinary`` are no misspellings. A state is the set
    of trie nodes that the letters so far may have reached, each with the edits spent and
    the letter that must follow to complete a swap.
    """

    #: Transitions remembered before the memory starts afresh.
    LIMIT = 1 << 20

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset(), swaps: bool = False):
        self.ordinary, self.swaps = ordinary, swaps
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]
        self.depth = [0]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append("")
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.ends[node] = "*" if term.endswith("*") or self.ends[node] == "*" else "."
        self.start = self._closed({(0, 0, "")})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset:
        """Also skip one letter of the lexicon, and keep the cheapest way to each node."""
        for node, edits, _ in list(state):
            if not edits:
                state.update((child, 1, "") for child in self.children[node].values())
        return frozenset(way for way in state if not way[1] or (way[0], 0, "") not in state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits, due in state:
            if due:
                if letter == due:
                    reached.add((node, edits, ""))
                continue
            if self.ends[node] == "*" and (not edits or self.depth[node] >= FUZZY_LETTERS):
                reached.add((node, edits, ""))  # whatever follows a stem
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits, ""))
            if not edits:
                reached.add((node, 1, ""))
                for other, child in self.children[node].items():
                    reached.add((child, 1, ""))
                    if self.swaps and letter in self.children[child]:
                        reached.add((self.children[child][letter], 1, other))
        return self._closed(reached)

    def match(self, word: str) -> int:
        """0: no term is near; 1: one edit away from a term; 2: in the lexicon."""
        state = self.start
        for letter in word:
            key = (state, letter)
            after = self.steps.get(key)
            if after is None:
                if len(self.steps) >= self.LIMIT:
                    self.steps.clear()
                after = self.steps[key] = self._step(state, letter)
            state = after
            if not state:
                return 0
        ends = [edits for node, edits, due in state
                if self.ends[node] and not due and (not edits or self.depth[node] >= FUZZY_LETTERS)]
        return 0 if not ends or min(ends) and word in self.ordinary else 2 - min(ends)


def word_hits(automaton: LexiconAutomaton, text: str, known: dict[str, int]) -> Iterator[tuple[str, int, float]]:
    """The words of a text that are in the lexicon (2) or an edit away (1), each with its context score."""
    words = WORD.findall(text.lower())
    for word in set(words).difference(known):
        known[word] = automaton.match(word)
    for place, kind in enumerate(map(known.__getitem__, words)):
        if kind:
            before, after = words[max(0, place - WINDOW):place], words[place + 1:place + 1 + WINDOW]
            quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
            reported = not REPORTING.isdisjoint(before[-2:])
            yield words[place], kind, QUOTED if quoted or reported else 1.0


def document_hits(automaton: LexiconAutomaton, text: str, known: dict[str, int]) -> tuple[float, float]:
    """Sums of context scores over the words of a text that are in the lexicon, and over those an edit away."""
    sums = [0.0, 0.0]
    for _, kind, score in word_hits(automaton, text, known):
        sums[2 - kind] += score
    return sums[0], sums[1]


def _hits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` but text, with hits and near_hits."""
    kept = [c for c in docs.columns if c != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = model.automaton(), {}
        for batch in batches:
            _, offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(offsets):
                part = batch.slice(lo, hi - lo)
                if len(known) > automaton.LIMIT:
                    known.clear()
                found = [document_hits(automaton, text or "", known) for text in part.column("text").to_pylist()]
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array([h[0] for h in found], pa.float64()),
                                       pa.array([h[1] for h in found], pa.float64())], [*kept, "hits", "near_hits"])

    return docs.mapInArrow(read, docs.drop("text").schema.add("hits", "double").add("near_hits", "double"))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the logistic weights of a constant and of the hits, and ordinary words that are near the lexicon."""

    terms: list[str]
    weights: tuple[float, float]
    ordinary: frozenset[str] = frozenset()

    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms, self.ordinary, swaps=True)


def fit_lexicon(labelled: DataFrame) -> list[str]:
    """Words and stems that tell toxic from clean documents in ``labelled`` (text, toxic).

    A stem makes longer stems needless, but not whole words: misspellings are looked for by these.
    """
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, documents = totals[0] or 0, totals[1]
    if not 0 < toxic < documents:
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    stem = lambda n: F.array_distinct(F.transform(
        F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))))
    # A document counts once for a term, however many of its words begin with it.
    counts = (labelled.select("toxic", words.alias("words"))
              .select("toxic", F.explode(F.concat("words", *map(stem, STEMS))).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("pos"), F.count("*").alias("n")))
    rate = toxic / documents
    share = F.col("pos") / F.col("n")
    evidence = F.col("pos") * F.log(share / rate) + F.when(
        share < 1, (F.col("n") - F.col("pos")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    best = (counts.where((F.col("pos") > 0) & (share >= PURITY)).withColumn("evidence", evidence)
            .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "term").limit(TERMS).collect())
    chosen: set[str] = set()
    for term in sorted((row.term for row in best), key=lambda t: (len(t.rstrip("*")), t)):
        if not term.endswith("*") or not any(term[:n] + "*" in chosen for n in range(1, len(term.rstrip("*")) + 1)):
            chosen.add(term)
    return sorted(chosen)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE`` rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                     .dropDuplicates(), "labelled")
    terms = fit_lexicon(labelled)
    rows = _labelled_hits(labelled, terms).collect()
    if not rows:
        return ToxicityModel(terms, (-4.0, 0.0))
    clean, toxic = (Counter(word for row in rows if row.toxic == kind for word in set(row.words)) for kind in (0, 1))
    usual = lambda word, row=None: (
        (n := clean[word] - (row is not None and not row.toxic)) > 0
        and (t := toxic[word] - (row is not None and row.toxic)) < PURITY * (n + t))
    # Each document is judged by the words of the others, as new ones are.
    sums = [row.hits + MISSPELLED * sum(s for word, s in zip(row.words, row.scores) if not usual(word, row))
            for row in rows]
    weights = _logistic(np.column_stack([np.ones(len(rows)), np.log1p(sums)]), np.array([row.toxic for row in rows]))
    return ToxicityModel(terms, tuple(weights.tolist()), frozenset(filter(usual, clean)))


def _labelled_hits(labelled: DataFrame, terms: list[str]) -> DataFrame:
    """toxic, the sum of exact hits, and the words an edit away from the lexicon with their context scores."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = ToxicityModel(terms, (0.0, 0.0)).automaton(), {}
        for batch in batches:
            found = [list(word_hits(automaton, text or "", known)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([
                batch.column("toxic"), pa.array([sum(s for _, k, s in f if k == 2) for f in found], pa.float64()),
                pa.array([[w for w, k, _ in f if k == 1] for f in found], pa.list_(pa.string())),
                pa.array([[s for _, k, s in f if k == 1] for f in found], pa.list_(pa.float64()))],
                ["toxic", "hits", "words", "scores"])

    return labelled.mapInArrow(read, "toxic int, hits double, words array<string>, scores array<double>")


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to 0."""
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 1e-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to the columns of ``docs`` but text.

    A null or empty text has the score of a text without hits.
    """
    constant, slope = model.weights
    power = F.lit(constant) + slope * F.log1p(F.col("hits") + MISSPELLED * F.col("near_hits"))
    return (_hits(docs, model).withColumn("score", 1 / (1 + F.exp(-power)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def clean_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that the model doesn't predict to be toxic."""
    constant, slope = model.weights

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = model.automaton(), {}
        for batch in batches:
            if len(known) > automaton.LIMIT:
                known.clear()
            hits = [document_hits(automaton, text or "", known) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([constant + slope * np.log1p(a + MISSPELLED * b) < 0 for a, b in hits],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents. A fifth of them, by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", "predicted", "hits", "near_hits")
