"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every byte a
probability for each language. A document's probabilities are the mean over all its
letters' bytes. Words are read one by one, so each distinct word is read once and
counted as often as it occurs. The network is trained in numpy by backpropagation
through time on words of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import byte_buffer, hashed_sample, read_table, slices

#: Labelled documents to train on, picked by a hash of their ids, and characters in a row taken from anywhere in each.
SAMPLE, SAMPLE_CHARS = 4_000, 3_000
#: Units in each direction, and bytes read at once; a longer word is read in parts.
UNITS, SPAN = 16, 16
#: Training steps, words in a step, and the step size.
STEPS, BATCH, RATE = 400, 256, 0.02
#: Words whose probabilities are remembered before the memory starts afresh.
KNOWN_WORDS = 1 << 19

LETTERS = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of each word in rows of ``SPAN``, padded with 0: rows, their lengths, and each row's word."""
    parts, owners = [], []
    for k, word in enumerate(words):
        data = word.encode()
        for at in range(0, len(data), SPAN):
            parts.append(data[at:at + SPAN])
            owners.append(k)
    rows = np.frombuffer(b"".join(p.ljust(SPAN, b"\0") for p in parts), dtype=np.uint8).reshape(-1, SPAN)
    return rows, np.array([len(p) for p in parts]), np.array(owners, dtype=np.int64)


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, under a softmax at every byte."""

    def __init__(self, labels: int, units: int = UNITS, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        # Of each direction: input weights by byte and recurrent weights, for the update, reset and new state.
        self.params = {f"{name}{d}": value for d in (0, 1) for name, value in
                       (("in", draw(256, 3 * units)), ("gates", draw(units, 2 * units)), ("state", draw(units, units)))}
        self.params |= {"out": draw(2 * units, labels), "bias": np.zeros(labels, dtype=np.float32)}
        self.units = units

    def _run(self, rows: np.ndarray, lengths: np.ndarray, d: int, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states after each byte in direction ``d``; padding leaves the state as it was."""
        n, span = rows.shape
        u, p = self.units, self.params
        h, states, trace = np.zeros((n, u), dtype=np.float32), np.zeros((span, n, u), dtype=np.float32), []
        for t in range(span) if d == 0 else range(span - 1, -1, -1):
            given = p[f"in{d}"][rows[:, t]]
            gates = _sigmoid(given[:, :2 * u] + h @ p[f"gates{d}"])
            z, r = gates[:, :u], gates[:, u:]
            new = np.tanh(given[:, 2 * u:] + (r * h) @ p[f"state{d}"])
            live = (t < lengths)[:, None]
            if keep:
                trace.append((t, h, z, r, new, live))
            h = np.where(live, h + z * (new - h), h)
            states[t] = h
        return states, trace

    def probabilities(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label at each byte: (span, rows, labels)."""
        both = np.concatenate([self._run(rows, lengths, d, False)[0] for d in (0, 1)], axis=2)
        return self._softmax(both)

    def _softmax(self, both: np.ndarray) -> np.ndarray:
        scores = both @ self.params["out"] + self.params["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross entropy over all bytes, and its gradients by backpropagation through time."""
        u, p = self.units, self.params
        runs = [self._run(rows, lengths, d, True) for d in (0, 1)]
        both = np.concatenate([states for states, _ in runs], axis=2)
        found = self._softmax(both)
        live = np.arange(rows.shape[1])[:, None] < lengths
        total = live.sum()
        own = found[:, np.arange(len(rows)), labels]
        loss = float(-(np.log(own + 1e-9) * live).sum() / total)
        error = found.copy()
        error[:, np.arange(len(rows)), labels] -= 1
        error *= live[:, :, None] / np.float32(total)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["out"] = np.einsum("tnh,tnl->hl", both, error)
        grads["bias"] = error.sum((0, 1))
        above = error @ p["out"].T
        for d, (_, trace) in enumerate(runs):
            back = np.zeros((len(rows), u), dtype=np.float32)
            for t, h, z, r, new, alive in reversed(trace):
                back = back + above[t][:, d * u:(d + 1) * u]
                here = np.where(alive, back, 0)
                d_new = here * z * (1 - new * new)
                d_z = here * (new - h) * z * (1 - z)
                d_rh = d_new @ p[f"state{d}"].T
                d_gates = np.concatenate([d_z, d_rh * h * r * (1 - r)], axis=1)
                grads[f"state{d}"] += (r * h).T @ d_new
                grads[f"gates{d}"] += h.T @ d_gates
                np.add.at(grads[f"in{d}"], rows[:, t], np.concatenate([d_gates, d_new], axis=1))
                back = np.where(alive, back * (1 - z) + d_rh * r + d_gates @ p[f"gates{d}"].T, back)
        return loss, grads

    def train(self, words: list[str], labels: np.ndarray, steps: int = STEPS) -> None:
        """Fit to words and their labels with Adam; the same data give the same network."""
        rows, lengths, owners = word_bytes(words)
        labels, random = labels[owners], np.random.default_rng(6)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(rows), BATCH)
            _, grads = self.gradients(rows[pick], lengths[pick], labels[pick])
            rate = RATE * min(1.0, 2 * (1 - (step - 1) / steps))
            for k, g in grads.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                self.params[k] -= (rate * (first / (1 - 0.9 ** step))
                                   / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def fit_languages(labelled: DataFrame) -> tuple[list[str], ByteNetwork | None]:
    """Train on about ``SAMPLE`` documents of ``labelled`` (doc_id, text, lang): the languages and the network."""
    named = labelled.where("lang is not null")
    first = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    stretch = F.substring(F.col("text"), (first + 1).cast("int"), F.lit(SAMPLE_CHARS))
    chosen = sorted(hashed_sample(named, "doc_id", named.count(), SAMPLE).where("text is not null")
                    .select("lang", stretch.alias("text"), F.xxhash64("doc_id").alias("place")).collect(),
                    key=lambda row: (row.place, row.text))
    languages = sorted({row.lang for row in chosen})
    words, labels = [], []
    for row in chosen:
        own = LETTERS.findall(row.text.lower())
        words += own
        labels += [languages.index(row.lang)] * len(own)
    if not words:
        return languages, None
    labels = np.array(labels)
    # Every language counts alike, however many documents it has.
    share = 1 / np.bincount(labels, minlength=len(languages))[labels]
    pick = np.random.default_rng(7).choice(len(words), size=min(len(words), 200_000), p=share / share.sum())
    network = ByteNetwork(len(languages))
    network.train([words[k] for k in pick], labels[pick])
    return languages, network


def identify_languages(docs: DataFrame, languages: list[str], network: ByteNetwork | None) -> DataFrame:
    """Add lang_pred and score (its probability, 0 to 1) to the columns of ``docs`` but text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if there was nothing to learn from.
    """
    kept = [c for c in docs.columns if c != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.zeros((0, len(languages)), dtype=np.float32)
        for batch in batches:
            _, offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(offsets):
                part = batch.slice(lo, hi - lo)
                found = [LETTERS.findall((text or "").lower()) if network else []
                         for text in part.column("text").to_pylist()]
                if len(known) > KNOWN_WORDS:
                    known, table = {}, table[:0]
                new = list(set().union(*found).difference(known))
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    table = np.concatenate([table, _word_sums(network, new, len(languages))])
                names, scores = [], []
                for words in found:
                    if words:
                        sums = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(
                            0, dtype=np.float64)
                        best = int(sums.argmax())
                        names.append(languages[best])
                        scores.append(min(1.0, float(sums[best] / sums.sum())))
                    else:
                        names.append("und")
                        scores.append(0.0)
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array(names, pa.string()),
                                       pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(read, docs.drop("text").schema.add("lang_pred", "string").add("score", "double"))


def _word_sums(network: ByteNetwork, words: list[str], labels: int) -> np.ndarray:
    """Sums over the bytes of each word of the probabilities of each label."""
    rows, lengths, owners = word_bytes(words)
    sums = np.zeros((len(words), labels), dtype=np.float32)
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(order), 2048):
        pick = order[at:at + 2048]
        span = int(lengths[pick].max())
        found = network.probabilities(rows[pick, :span], lengths[pick])
        found *= (np.arange(span)[:, None] < lengths[pick])[:, :, None]
        np.add.at(sums, owners[pick], found.sum(0))
    return sums


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents. A third of them, by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages, network = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, network)
