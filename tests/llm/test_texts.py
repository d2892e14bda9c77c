"""Equal texts, fill-in-the-middle forms and spelling variants against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm import exact_duplicates, fill_in_middle, spelling

#: Made up for the test: shared beginnings, texts that end at the edge of a digit, other scripts, markers.
TEXTS = ["", None, "a", "ab", "abc", "abcd", "abcdefgh", "abcdefghi", "abcdefgh", "naïve 你好 \U0001f600", "naïve 你好 \U0001f601",
         "x" * 5000, "x" * 5000, "x" * 4999 + "y", "x" * 5001, "", "say <P> and <M>", "a<", "<<S", ">", "é", "é", "ab ", "AB"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", 1.0) for k, t in enumerate(TEXTS)] + [(90, "abc", "x", 1.0)] * 3 + [(None, "ab", "x", 1.0), (None, "lone", "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, digit string, level double").repartition(5).cache()


@pytest.mark.parametrize("widths", [None, [4, 4, 8, 10000], [1, 2, 10000]])
def test_equal_texts_equal_brute_force(docs, widths):
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault(row.text or "", []).append(row.doc_id)
    want, kept = Counter(), Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept[keep, text] = 1
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_duplicates.equal_texts(docs, widths).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    stay = [r for r in got if r.kept]
    assert len(stay) == len(groups) and all(r.doc_id == r.keep_id for r in stay)
    assert exact_duplicates.equal_texts(docs.where("false"), widths).count() == 0


def test_texts_longer_than_all_digits_are_refused(docs):
    with pytest.raises(ValueError, match="longer"):
        exact_duplicates.equal_texts(docs, [4, 8]).count()


def test_character_index_converts_both_ways():
    text = "aé你\U0001f600z" * 7 + "plain"
    index = fill_in_middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    places = np.array([len(text[:k].encode()) for k in cuts])
    assert (index.to_bytes(cuts) == places).all() and (index.to_characters(places) == cuts).all()


def test_fill_in_middle_equals_plain_python(docs):
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    new = fill_in_middle.fill_in_middle(docs)
    rows = new.withColumn("back", fill_in_middle.original_text(new.output, new.form)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.back in ("ab", "lone")
            continue
        text = texts[r.doc_id]
        h = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(h[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = "plain", None, None, text
        elif h[3] % 100 < 20:
            want = "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        else:
            want = "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        assert (r.form, r.prefix_chars, r.middle_chars, r.output, r.n, r.back) == (*want, len(text), text)


def test_all_forms_are_restored(spark):
    """Texts of marker characters, made up for the test, so that cuts fall next to parts of markers."""
    draw = random.Random(2)
    texts = ["".join(draw.choice("<PSM>é") for _ in range(draw.randint(1, 12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = fill_in_middle.fill_in_middle(df)
    back = new.select("doc_id", "form", fill_in_middle.original_text(new.output, new.form).alias("back")).collect()
    assert [r.back for r in sorted(back)] == texts
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(df.where("false")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = len(os.path.commonprefix([a, b]))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


@pytest.mark.parametrize("list_words", [spelling.LIST_WORDS, 5])
def test_spelling_variants_equal_brute_force(spark, list_words):
    draw = random.Random(7)
    words = {"a", "b", "ab", "aa", "aaa", "aaaa", "aaaaa", "aaaaaa", "x" * 3000, "x" * 3001}
    for _ in range(60):
        word = "".join(draw.choice("abcé") for _ in range(draw.randint(2, 12)))
        for _ in range(draw.randint(1, 6)):
            words.add(word)
            k = draw.randrange(len(word))
            word = draw.choice([word[:k] + word[k + 1:], word[:k] + draw.choice("abÿ") + word[k:], word[:k] + "d" + word[k + 1:]]) or "a"
    words = {w: draw.choice([1, 2, 9, 10, 20, 100, 2000]) for w in sorted(words) if len(w) > 1}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    want = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = spelling.spelling_variants(df, 10, list_words).collect()
    assert len(got) == len(words) and {tuple(r) for r in got} == want
    assert any(form[f] for f in form.values() if f)
    assert spelling.spelling_variants(df.where("false")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    df = spark.createDataFrame([(1, "Straße, STRASSE; Éclairs éclairs Éclairs", "x"), (2, None, "x"), (3, "", "x"),
                                (None, "strasse" + " 12 " * 9 + "kurz kurz", "x")], "doc_id long, text string, word string")
    counts = spelling.count_words(spelling.words_of(df))
    assert {tuple(r) for r in counts.collect()} == {("strasse", 2), ("Éclairs", 2)}
