"""The license scan on notices, mere mentions, and random edits compared with a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from storeline.llm.license_notices import PASSAGES, usual_notices
from storeline.llm.license_scan import LEAST_CONTAINMENT, scan_licenses

NOTICES = {
    "Distributed under the MIT License.": {"MIT"},
    "Text is licensed under CC BY 4.0, images are not.": {"CC-BY-4.0"},
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
    "Licensed under the ISC License": {"ISC"},
    "This tool is licensed under the GNU GPL version 3.": {"GPL-3.0"},
    "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
    "licensed under the GNU General Public License, version 1": {"GPL"},
    "This code is released under GPLv3": {"GPL-3.0"},
    "Licensed under the Apache License, Version 2.0 (the \"License\")": {"Apache-2.0"},
    "Made available under the terms of the Eclipse Public License v2.0": {"EPL-2.0"},
    "released under the MIT licence": {"MIT"},
    "// SPDX-License-Identifier: BSD-3-Clause": {"BSD-3-Clause"},
    "Code is released under the MIT License; docs are licensed under CC BY-SA 4.0": {"MIT", "CC-BY-SA-4.0"},
    PASSAGES["ISC"][0]: {"ISC"},
    PASSAGES["0BSD"][0] + ".": {"0BSD"},
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
    "License, or (at your option) any later version": {"LGPL-2.1"},
    "under the terms of the GNU General Public License as published by the Free Software Foundation.": {"GPL"},
}

MENTIONS = [
    "The MIT License and the Apache License are both permissive.", "How does the GNU General Public License differ from the BSD License?",
    "She holds a driving licence, version 2.0 of which expired.", "Creative Commons publishes the Attribution 4.0 International License.",
    "The bar was licensed under the Gaming Act of 1968.", "MIT released under budget the plans of its new building.", "", None,
]


def scanned(spark, texts, notices=None):
    found = {i: {} for i in range(len(texts))}
    for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), notices).collect():
        found[r["doc_id"]][r["license"]] = (round(r["containment"], 9), r["word"])
    return found


def test_usual_notices_are_found_and_mentions_are_not(spark):
    texts = [*NOTICES, *MENTIONS]
    found = scanned(spark, texts)
    assert {texts[i]: set(x) for i, x in found.items()} == NOTICES | {text: set() for text in MENTIONS}


def test_long_notices_may_differ_in_a_few_words(spark):
    rng = random.Random(5)
    passages = {name: texts[0] for name, texts in PASSAGES.items() if len(texts[0].split()) > 20}
    texts = []
    for _ in range(400):
        words = "before " * rng.randint(0, 9) + rng.choice(list(passages.values())) + " after" * rng.randint(0, 9)
        words = words.split()
        for at in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[at] = rng.choice(["changed", "", "two words"])
        texts.append(" ".join(words))
    for name, passage in passages.items():  # one licence at a time: every match counts
        sought = shingles(passage)
        expected = {}
        for i, text in enumerate(texts):
            own = shingles(text)
            share = len(sought & own) / len(sought)
            expected[i] = {name: round(share, 9)} if share >= LEAST_CONTAINMENT else {}
        found = scanned(spark, texts, {name: [passage]})
        assert {i: {k: share for k, (share, _) in x.items()} for i, x in found.items()} == expected


def test_notices_need_three_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(spark.createDataFrame([(1, "x")], "doc_id int, text string"), {"MIT": ["MIT License"]})


def test_every_notice_names_its_licence(spark):
    known = [(name, text) for name, texts in usual_notices().items() for text in texts]
    found = scanned(spark, [f"one two {text} three" for _, text in known])
    assert [(name, text) for i, (name, text) in enumerate(known) if name not in found[i]] == []


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
