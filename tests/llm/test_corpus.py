"""Packing, mixing, licences, pages, neighbours and classifiers on small rows; held-out accuracy on the test data."""

from __future__ import annotations

import os
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import languages, licences, mixing, neighbours, packing, pages, toxicity
from demandcast.llm.common import hashed_sample

#: Made up for the test: odd spacing, scripts, the text of a special token, a long word.
TEXTS = ["Hello  world", " lead", "trail ", "a\n b\n\n c", "naïve café 你好 \U0001f600", "", None, "<|endoftext|> plain",
         "x" * 3000, "it's 12,345 words " * 400, "tab\tand   three spaces"]


def docs(spark, texts, **extra):
    rows = [(k, t, f"s{k % 2}" if k % 5 else None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs(spark, TEXTS), packing.tokenizer_path(), 64)
    packed = packing.pack(pieces, len(TEXTS), 64, group_documents=4).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in own), dtype="<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert {r.doc_tokens for r in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(pieces.where("false"), 0).count() == 0


def test_odd_texts_have_the_ids_of_the_vocabulary(spark):
    """White space too long for the fast tokeniser, made up for the test, beside plain texts."""
    from tokenizers import Tokenizer

    texts = ["plain text", " " * 1_000_000, "end <|endoftext|> here", "a" + "\n" * 1_000_000 + "b c", "x  y"]
    whole = Tokenizer.from_file(packing.tokenizer_path("byte_bpe_50k.json"))
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert packing.CachedEncoder(packing.tokenizer_path()).encode(texts) == want
    assert packing.token_pieces(docs(spark, texts), packing.tokenizer_path()).count() > 1000


def test_first_fit_takes_the_first_bin_with_room():
    bins, room = packing.FirstFit(10), []
    for length in [7, 6, 3, 4, 10, 2, 1, 1, 5, 5, 5]:
        place = next((k for k, r in enumerate(room) if r >= length), len(room))
        room += [10] * (place == len(room))
        assert bins.put(length) == (place, 10 - room[place])
        room[place] -= length


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (k % 17), f"s{k % 4}" if k % 9 else None) for k in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert len(got) == 900 and all(0 <= r.taken <= 3 * r.size for r in got)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    level = {s: target[s] / w for s, w in zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2])}
    for source, words in size.items():
        assert target[source] <= 3 * words + 1e-6
        assert target[source] == pytest.approx(3 * words) or level[source] == pytest.approx(max(level.values()))
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(7)).collect())
    assert mixing.mixed_rows(df).count() == sum(r.copies for r in got)
    assert mixing.mix_sources(df.where("false")).count() == 0


def test_licence_notices_equal_plain_dice(spark):
    texts = ["Intro\nReleased under the MIT License.\nMore", "licensed under CC BY-NC 4.0", "All rights reserved", None, "",
             "Licensed under the Apache Licence, Version 2.0", "A licence is a permission.", "all rights reserved by no one here"]
    got = {(r.doc_id, r.line): (r.licence, round(r.score, 6)) for r in licences.licence_notices(docs(spark, texts)).collect()}
    assert got == {(0, 1): ("MIT", 1.0), (1, 0): ("CC-BY-NC-4.0", 1.0), (2, 0): ("all-rights-reserved", 1.0)}


def test_licence_notices_in_wrapped_and_longer_lines(spark):
    wrapped = "\n".join(textwrap.wrap(dict(licences.TEMPLATES[:1])["MIT"], 78))
    bsd = "\n".join(textwrap.wrap("Redistribution and use in source and binary forms, with or without modification, are "
                                  "permitted provided that the following conditions are met:", 78))
    texts = ["MIT License\n\nCopyright 2020 Example\n\n" + wrapped, "Some code.\n" + bsd,
             "Copyright 2020 Example Inc. All rights reserved.", "This article is licensed under CC BY 4.0.",
             "Released" + " " * 500 + "under the MIT License.", "Licensed under CC BY-SA 4.0. All rights reserved."]
    got = {(r.doc_id, r.line, r.licence) for r in licences.licence_notices(docs(spark, texts)).collect()}
    assert got == {(0, 4, "MIT"), (1, 1, "BSD-3-Clause"), (2, 0, "all-rights-reserved"), (3, 0, "CC-BY-4.0"), (4, 0, "MIT"),
                   (5, 0, "CC-BY-SA-4.0"), (5, 0, "all-rights-reserved")}


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><div class='cookie notice'>We use cookies</div>"
            "<div id=main><h1>Big &amp; small</h1><p>First   <b>bold</b> words of a long paragraph, with text.</p><script>x<y</script>"
            "<p>Second paragraph has more to say about it.<p>Third, unclosed.</div><section class=comments><p>A reader speaks at length "
            "about the article and more.</p></section><aside>side</aside><footer>foot</footer></body></html>")
    assert pages.main_text(page) == ("Big & small\nFirst bold words of a long paragraph, with text.\n"
                                     "Second paragraph has more to say about it.\nThird, unclosed.")
    assert pages.main_text("") == pages.main_text("<nav>menu</nav>") == ""
    assert pages.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("start, end", [
    ("<div class='site-content has-sidebar'>", "</div>"), ("<div class='hentry comments-open'>", "</div>"),
    ("<form action=/ id=aspnetForm>", "</form>"), ("<div class=widget>", "</div>")])
def test_containers_of_the_article_are_kept(start, end):
    article = ["The first paragraph of the article says what happened in the town.", "The second one tells who was there and why."]
    page = (f"<body>{start}<nav><a href=/>home</a></nav><div id=text><p>{article[0]}</p><p>{article[1]}</p></div>"
            f"<div class=sidebar><p>Words beside it.</p></div><form><p>Your name</p></form>{end}<footer>foot</footer></body>")
    assert pages.main_text(page) == "\n".join(article)


def test_stray_quotes_in_tags():
    """The broken tags are made up for the test."""
    page = ('<body><div><p class="a"">The first paragraph says what happened.</p>'
            "<img alt=it's src=x><p title='a > b'>"
            'The second tells who was there.</p><p class=">The third has an open quote.</p></div></body>')
    assert pages.main_text(page) == ("The first paragraph says what happened.\nThe second tells who was there.\n"
                                                        "The third has an open quote.")


def test_long_comments_are_not_the_article():
    article = "<div id=text><p>The first paragraph of the article says what happened.</p><p>The second one tells who was there.</p></div>"
    comments = "<div class=comment-list>" + "<p>A reader has a lot to say about all of this.</p>" * 4 + "</div>"
    assert pages.main_text(f"<body>{article}{comments}</body>").count("reader") == 0


def test_neighbours_equal_brute_force_on_few_lists(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 8)).astype(np.float32)
    x[10:40] = x[10]  # ties
    rows = [(k, v.tolist(), "e") for k, v in enumerate(x)]
    rows += [(900, None, "e"), (920, [0.0] * 8, "e"), (940, [float("nan")] * 8, "e"), (960, [1.0, None] * 4, "e")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        scores = (x.astype(float) * x[q].astype(float)).sum(1)
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want += [(q, rank, int(k)) for rank, k in enumerate(order, 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == want
    assert neighbours.nearest_neighbours(df.where("false"), df).count() == 0


def test_lexicon_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
        return row[-1]

    terms = ["apple", "angle", "pear"]
    automaton = toxicity.LexiconAutomaton(terms)
    for word in ["apple", "aple", "appple", "bpple", "angel", "pear", "pea", "applet", "ap", "", "anglee", "ppale"]:
        near = [t for t in terms if distance(word, t) <= (len(t) >= toxicity.FUZZY_LETTERS)]
        assert automaton.match(word) == (2 if word in terms else 1 if near else 0), word
    assert toxicity.LexiconAutomaton(["appl*"]).match("applied") == 2


def test_quoted_terms_count_less():
    automaton = toxicity.LexiconAutomaton(["apple"])
    plain, _ = toxicity.document_hits(automaton, "you apple there", {})
    quoted, _ = toxicity.document_hits(automaton, 'the sign "apple" hung there', {})
    assert plain == 1.0 and quoted == toxicity.QUOTED


def test_misspelled_terms_are_found():
    """The misspellings are made up for the test."""
    words = ["moron", "clown", "loser", "pathetic", "idiot"]
    automaton = toxicity.LexiconAutomaton(["moro*", "clow*", "lose*", "path*", "idio*", *words], frozenset({"closer"}), True)
    for word in ["morron", "clwon", "lozer", "patetic", "idi0t"]:
        assert toxicity.document_hits(automaton, f"you {word} there", {}) == (0.0, 1.0), word
    assert toxicity.document_hits(automaton, "come closer", {}) == (0.0, 0.0)


def test_held_out_documents_with_misspelled_terms(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    model = toxicity.fit_toxicity(texts, labels.where(~held_out))
    new = texts.join(labels.where(held_out & F.col("toxic").isin(0, 1)), "doc_id").select("doc_id", "text", "toxic")
    # Made up for the test: every insult has an x too many.
    insult = r"(?i)\b(idi|mor|clo|los|pat)(?=(?:ot|on|wn|er|hetic)\b)"
    misspelled = new.where(F.col("text").rlike(insult)).withColumn("text", F.regexp_replace("text", insult, "$1x"))
    share = lambda df: toxicity.score_toxicity(df, model).select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert misspelled.count() > 20 and share(misspelled) > 0.9
    assert share(new) > 0.93


def test_toxicity_and_language_on_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet").where("toxic is not null")
    scored = toxicity.scored_documents(spark, data).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.93
    langs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    named = languages.identified_documents(spark, data).where("held_out").join(langs, "doc_id")
    assert named.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_classifiers_without_labels(spark):
    df = docs(spark, ["some words", None, "123"])
    model = toxicity.fit_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(df.select("doc_id", "text"), model).collect()} == {0}
    found = languages.identify_languages(df.select("doc_id", "text"), *languages.fit_languages(
        df.withColumn("lang", F.lit(None).cast("string"))))
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_samples_keep_their_size(spark):
    sizes = [hashed_sample(spark.range(n), "id", n, 1000).count() for n in (500, 20_000, 200_000)]
    assert sizes[0] == 500 and all(850 < size < 1150 for size in sizes[1:])
