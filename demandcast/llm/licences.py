"""Find licence notices in texts by word-bigram overlap with known templates.

A text is read as one run of normalised words, across line ends. Wherever a telltale word
of a template stands, the words around it that would make up the notice are compared with
the template by the Dice coefficient of their sets of word bigrams. Of notices that overlap,
the one that shares most with its template stays. All steps are built-in Spark functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

#: The usual notice in programs under a GNU licence; its words differ by what it covers, the licence and its version.
_GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the
Free Software Foundation, either version {} of the License, or (at your option) any later version."""
#: Licences that source files name in a line of their own.
_SPDX_LINES = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-4.0",
               "CC-BY-SA-4.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only",
               "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later"]
#: Creative Commons licences by address; each stands at creativecommons.org/licenses/<terms>/4.0.
_COMMONS = ["by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"]

#: Notices and licence texts by SPDX identifier (or the usual name where there is none).
TEMPLATES = [
    ("MIT", _MIT),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_3),
    ("ISC", _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this "
                "work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    # The headings by which the full texts begin.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    *[(re.sub("-only|-or-later", "", name), f"SPDX-License-Identifier: {name}") for name in _SPDX_LINES],
    *[(f"CC-{terms.upper()}-4.0", f"creativecommons.org/licenses/{terms}/4.0") for terms in _COMMONS],
]
#: Least Dice coefficient of a match.
THRESHOLD = 0.8
#: A phrase of so few words is a notice only where it ends a sentence or a line.
PHRASE = 3


def normalised_words(text: F.Column) -> F.Column:
    """Lower-case words of letters and digits; a version number stays one word. The last of a sentence ends in ``|``."""
    marked = F.regexp_replace(F.concat(F.lower(text), F.lit(".")), r"[\s\p{P}&&[^|]]*[.;:!?](?=\s|$)", "| ")
    cleaned = F.regexp_replace(marked, r"[^\p{L}\p{N}.|]+|\.(?!\p{N})", " ")
    return F.filter(F.split(F.trim(cleaned), " +"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def _plain(words: F.Column) -> F.Column:
    """The words without the marks of sentence ends."""
    return F.transform(words, lambda w: F.replace(w, F.lit("|"), F.lit("")))


def _bigrams(words: F.Column) -> F.Column:
    """The set of pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def could_match(a: F.Column, b: F.Column, threshold: float) -> F.Column:
    """Whether sets of ``a`` and ``b`` bigrams can reach ``threshold``: the smaller one may lie wholly in the other."""
    return 2 * F.least(a, b) >= threshold * (a + b)


def telltale_words(templates: list[tuple[str, str]], threshold: float) -> list[str]:
    """Words of which every match of a template holds at least one.

    A match shares all but a few of a template's bigrams, so words that cover more
    bigrams than those few can't all be missing. Words that other templates have
    already brought in come first, then long words, being rare.
    """
    chosen: set[str] = set()
    for _, notice in templates:
        words = re.sub(r"[^\w.]+|\.(?!\d)", " ", notice.lower()).split()
        pairs = set(zip(words, words[1:]))
        missing = (1 - threshold / (2 - threshold)) * len(pairs)
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(not chosen.isdisjoint(pair) for pair in pairs) > missing:
                break
            chosen.add(word)
    return sorted(w for w in chosen if not any(o != w and o in w for o in chosen))


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Every licence notice in ``docs`` (doc_id, text): doc_id, the line it begins in, licence, score.

    line counts from 0; it has several rows if notices of several licences begin in it. A
    null or empty text has no notice. Repeated rows count once.
    """
    spark = docs.sparkSession
    telling = telltale_words(templates, threshold)
    notices = (spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, licence string, notice string")
               .select("licence", _plain(normalised_words(F.translate("notice", "\n", " "))).alias("asked")).collect())
    # A notice with words added or left out is longer or shorter than its template, at either end.
    known = [(n.licence, n.asked, word, offset, span) for n in notices for at, word in enumerate(n.asked)
             if any(t in word for t in telling)
             for span in sorted({len(n.asked) + d * max(1, len(n.asked) // 8) for d in (-1, 0, 1)}) if span > 1
             for offset in sorted({at, at + span - len(n.asked)}) if 0 <= offset < span]
    table = (spark.createDataFrame(known, "licence string, asked array<string>, word string, offset int, span int")
             .withColumn("asked_parts", _bigrams(F.col("asked"))))
    reach = max(row[-1] for row in known)
    anchors = sorted({row[2] for row in known})

    text = F.lower("text")
    lines = (docs.where(reduce(or_, (F.contains(text, F.lit(word)) for word in telling)))
             .select("doc_id", F.xxhash64("text").alias("copy"),
                     F.transform(F.split("text", "\n"), normalised_words).alias("lines")))
    words = lines.select("doc_id", "copy", F.flatten("lines").alias("words"), F.flatten(F.transform(
        "lines", lambda line, k: F.array_repeat(k, F.size(line)))).alias("numbers"))
    places = words.withColumn("places", F.filter(
        F.transform(_plain(F.col("words")), lambda w, k: F.when(w.isin(anchors), F.struct(w.alias("word"), k.alias("at")))),
        lambda p: p.isNotNull()))
    first = lambda p: F.greatest(p["at"] - reach, F.lit(0))
    around = places.where(F.size("places") > 0).select("doc_id", "copy", F.explode(F.transform("places", lambda p: F.struct(
        p["word"].alias("word"), p["at"].alias("at"), first(p).alias("first"),
        F.slice("words", first(p) + 1, F.lit(2 * reach)).alias("near"),
        F.slice("numbers", first(p) + 1, F.lit(reach + 1)).alias("lines")))).alias("p")).select("doc_id", "copy", "p.*")
    windows = (around.join(F.broadcast(table), "word")
               .withColumn("start", F.greatest(F.col("at") - F.col("offset"), F.lit(0)))
               .withColumn("window", F.slice("near", F.col("start") - F.col("first") + 1, F.col("span")))
               .where((F.size("asked") > PHRASE) | F.element_at("window", -1).endswith("|"))
               .withColumn("parts", _bigrams(_plain(F.col("window"))))
               .where(could_match(F.size("parts"), F.size("asked_parts"), threshold))
               .withColumn("shared", F.size(F.array_intersect("parts", "asked_parts")))
               .withColumn("score", 2 * F.col("shared") / (F.size("parts") + F.size("asked_parts")))
               .where(F.col("score") >= threshold))
    found = F.struct((-F.col("shared")).alias("shared"), (-F.col("score")).alias("score"), "licence", "start",
                     (F.col("start") + F.size("window")).alias("end"),
                     F.element_at("lines", F.col("start") - F.col("first") + 1).alias("line"))
    matches = windows.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set(found)).alias("found"))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    best = F.aggregate("found", F.slice("found", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: overlap(old, new)), kept).otherwise(F.concat(kept, F.array(new))))
    return (matches.select("doc_id", F.explode(best).alias("n"))
            .groupBy("doc_id", F.col("n.line").alias("line"), F.col("n.licence").alias("licence"))
            .agg((-F.min("n.score")).alias("score")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
