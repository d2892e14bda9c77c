"""Repeats, near-duplicates and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import fingerprints, near_duplicates, repeats

LENGTH = 60


def made_up_texts() -> list[str | None]:
    """Random words in shared and edited passages, with empty, null, periodic and repeated texts."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 6))) for _ in range(40)]
    base = [" ".join(draw.choice(vocabulary) for _ in range(60)) for _ in range(30)]
    texts: list[str | None] = ["", None, " \n", "one two"]
    for _ in range(60):
        a, b = draw.choice(base), draw.choice(base)
        k, j = draw.randint(0, len(a)), draw.randint(0, len(b))
        edited = a.split(" ")
        edited[draw.randrange(60)] = "new"
        texts.append(draw.choice([a[:k] + b[j:], a + a[:50], "ab " * draw.randint(1, 60), b[j:] + " " + a,
                                  " ".join(edited), a, a.upper()]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, k % 3, "x") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, key_ int, spans string").repartition(5).cache()


def covered(texts: list[str | None], length: int) -> list[bytearray]:
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list] = {}
    for i, b in enumerate(data):
        for p in range(len(b) - length + 1):
            places.setdefault(b[p:p + length], []).append((i, p))
    marks = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, p in found if len(found) > 1 else ():
            marks[i][p:p + length] = b"\1" * length
    return marks


@pytest.mark.parametrize("anchor_runs", [repeats.ANCHOR_RUNS, 3])
def test_repeats_equal_brute_force(docs, anchor_runs):
    texts = made_up_texts()
    got = {r.doc_id: r for r in repeats.measure_repeats(docs, LENGTH, anchor_runs).collect()}
    assert len(got) == len(texts)
    for k, (text, marks) in enumerate(zip(texts, covered(texts, LENGTH))):
        data = (text or "").encode()
        kept = bytes(b for b, m in zip(data, marks) if not m)
        spans = sum(1 for i, m in enumerate(marks) if m and not (i and marks[i - 1]))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(data), sum(marks), spans)
        assert got[k].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_long_text_is_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 50)
    texts = made_up_texts()
    data, n = [(t or "").encode() for t in texts], 0
    for text in data:  # every window belongs to exactly one run, wherever a part ends
        runs = repeats.find_runs(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]), LENGTH)
        n += int(((runs[4] - 1 + runs[7]) + 1).sum())
    assert n == sum(max(0, len(t) - LENGTH + 1) for t in data)


def test_cut_keeps_other_columns_and_characters(docs):
    cut = repeats.cut_repeats(docs, LENGTH)
    assert cut.schema.names == docs.schema.names
    before = {r.doc_id: r for r in docs.collect()}
    for row in cut.collect():
        assert (row.key_, row.spans) == (before[row.doc_id].key_, "x")
        assert (row.text is None) == (before[row.doc_id].text is None)


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xxabcdefyy", b"zzabcdefyy", b"xxabcdeqqq", b"qqabcdzzzz"]
    groups = {(left, right, tuple(sorted(members))) for left, right, members in
              repeats.maximal_repeats(texts, [4] * 4, 4)}
    assert groups == {(2, 6, (0, 1)), (2, 3, (0, 1, 2)), (4, 3, (0, 2)), (2, 2, (0, 1, 2, 3))}


def brute_components(texts: list[str | None], size: int) -> tuple[list[int], list[int]]:
    sets = []
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 100])
def test_near_duplicates_equal_brute_force(docs, block_shingles):
    counts, labels = brute_components(made_up_texts(), 4)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 4, 80, block_shingles).collect()}
    assert [got[k].n_shingles for k in range(len(labels))] == counts
    assert [got[k].component_id for k in range(len(labels))] == labels
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_row_of_each_group_stays(docs):
    _, labels = brute_components(made_up_texts(), 5)
    kept = near_duplicates.one_of_each_group(docs.union(docs))
    assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(labels))


def test_fingerprints_follow_the_next_document(docs):
    texts = [t or "" for t in made_up_texts()]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs, range_documents=7).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        n, after = len(text) // 4, texts[(k + 1) % len(texts)]
        edited = text[:len(text) - n] + after[:n]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_next <= 1
        assert (rows[k].near_edited == 1) >= (edited == text)


@pytest.mark.parametrize("block_rows", [500, 2])
def test_near_fingerprints_equal_brute_force(spark, block_rows):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 256, (5, 32), dtype=np.uint8)
    codes = {b.tobytes() for b in base}
    for _ in range(80):
        one = np.unpackbits(base[draw.integers(5)])
        one[draw.choice(256, draw.integers(0, 6), replace=False)] ^= 1
        codes.add(np.packbits(one).tobytes())
    codes = sorted(codes)
    table = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(-1, 32)
    near = (np.bitwise_count(table[:, None] ^ table).sum(2) <= fingerprints.RADIUS).sum(1) - 1
    df = spark.createDataFrame([(c.hex(),) for c in codes + codes[:9]] + [(None,)], "fingerprint string")
    got = {r.fingerprint: r.near for r in fingerprints.near_fingerprints(df, block_rows=block_rows).collect()}
    assert [got.get(c.hex(), 0) for c in codes] == near.tolist()


def test_edited_texts_are_near(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
    texts = []
    for _ in range(40):  # made up: random words, and a copy with two of 200 words changed
        words = draw.choices(vocabulary, k=200)
        texts.append(" ".join(words))
        for at in draw.sample(range(200), 2):
            words[at] = "changed"
        texts.append(" ".join(words))
    codes = [f.tobytes().hex() for f in fingerprints.simhashes([t.encode() for t in texts])]
    near = fingerprints.near_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint string"))
    assert {r.fingerprint: r.near for r in near.collect()} == dict.fromkeys(codes, 1)


@pytest.mark.parametrize("block_rows, rows", [(64, None), (3, None), (64, 10_000_000), (64, 10**9)])
def test_near_fingerprints_equal_brute_force_up_to_the_radius(spark, block_rows, rows):
    draw = np.random.default_rng(2)
    base = np.unpackbits(draw.integers(0, 256, (4, 32), dtype=np.uint8), axis=1)
    table = base[draw.integers(0, 4, 300)]
    for one in table:
        one[draw.choice(256, draw.integers(0, 30), replace=False)] ^= 1
    table = np.unique(np.packbits(table, axis=1), axis=0)
    near = (np.bitwise_count(table[:, None] ^ table).sum(2) <= fingerprints.RADIUS).sum(1) - 1
    df = spark.createDataFrame([(c.tobytes().hex(),) for c in table], "fingerprint string")
    got = {r.fingerprint: r.near for r in fingerprints.near_fingerprints(df, block_rows=block_rows, rows=rows).collect()}
    assert [got.get(c.tobytes().hex(), 0) for c in table] == near.tolist()


def test_empty_tables(docs):
    none = docs.where("false")
    assert repeats.measure_repeats(none, LENGTH).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.one_of_each_group(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == 0
    assert fingerprints.near_fingerprints(none.select(F.col("text").alias("fingerprint"))).count() == 0
