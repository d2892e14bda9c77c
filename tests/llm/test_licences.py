"""Licence notices: those in common use, and made-up edits of them against every window compared in plain Python."""

from __future__ import annotations

import random
import re

from demandcast.llm import licences

FILLER = "the quick brown fox jumps over a lazy dog while seven old men read maps near some quiet river".split()


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licences.licence_notices(docs).collect():
        found.setdefault(r.doc_id, {})[r.licence] = r.score
    return found


def test_notices_in_common_use(spark):
    cases = {
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
        "License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later "
        "version.": "GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License.": "AGPL-3.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "# SPDX-License-Identifier: BSD-2-Clause\nimport os": "BSD-2-Clause",
        "Photo: https://creativecommons.org/licenses/by-nc-sa/4.0/deed.en": "CC-BY-NC-SA-4.0",
        "Text under http://creativecommons.org/licenses/by/4.0/.": "CC-BY-4.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/": "Apache-2.0",
    }
    clean = ["The public may redistribute leaflets under the terms of the library.", "A licence identifier is a short name.",
             "creativecommons.org has many pages", "This program is free for visitors: you can join it at your option."]
    found = _found(spark, [*cases, *clean])
    assert {k: set(v) for k, v in found.items()} == {k: {licence} for k, licence in enumerate(cases.values())}


def _pairs(words):
    return set(zip(words, words[1:]))


def _best(text):
    """The highest Dice coefficient of any stretch of ``text`` and any template, all compared."""
    plain = lambda t: re.sub(r"[^\w.]+|_|\.(?!\d)", " ", t.lower()).split()
    words, best = plain(text), 0.0
    for _, notice in licences.TEMPLATES:
        asked = plain(notice)
        wanted, step = _pairs(asked), max(1, len(asked) // 8)
        if len(asked) <= licences.PHRASE:
            continue
        for span in (len(asked) - step, len(asked), len(asked) + step):
            for start in range(max(1, len(words) - span + 1)):
                own = _pairs(words[start:start + span])
                best = max(best, 2 * len(own & wanted) / (len(own) + len(wanted)))
    return best


def test_edited_notices_equal_plain_dice(spark):
    rng, texts = random.Random(3), []
    for _, notice in licences.TEMPLATES[4:34]:
        for edits in (0, 1, 2, 4):
            words = notice.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(FILLER)
            texts.append(" ".join(rng.choices(FILLER, k=9) + words + rng.choices(FILLER, k=9)))
    found, best = _found(spark, texts), [_best(t) for t in texts]
    assert sum(b >= licences.THRESHOLD for b in best) > 40 < sum(b < licences.THRESHOLD for b in best)
    got = {k: max(v.values()) for k, v in found.items() if set(v) != {"all-rights-reserved"}}
    assert set(got) == {k for k, b in enumerate(best) if b >= licences.THRESHOLD}
    assert all(score <= best[k] + 1e-9 for k, score in got.items())
