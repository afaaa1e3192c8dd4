"""Personal data on made-up texts: patterns against their plain regular expressions, and the model on lines it hasn't seen."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from storeline.llm.personal_data import (
    KINDS, ShapeModel, find_personal_data, is_card, marked_words, patterns, personal_data_report, word_features,
)
from storeline.llm.personal_examples import EXAMPLES

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = 0
    for i, x in enumerate(reversed(digits)):
        total += sum(map(int, str(int(x) * (1 + i % 2))))
    return total % 10 == 0


def plain(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def test_patterns_equal_their_plain_form():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "300", "4111111111111111", "10.0.0.1", "ä", "_", "%", "(", ")", "\n",
              "+1 (555) 555-0123", "x@y.example", "0"]
    found = 0
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        got = sorted(patterns(text), key=lambda x: (x[1], KINDS.index(x[0])))
        assert got == plain(text), text
        found += len(got)
    assert found > 10_000


def test_card_check_digit():
    assert is_card("4111 1111-1111 1111") and not is_card("4111111111111112") and not is_card("0" * 11) and not is_card("0" * 20)


@pytest.fixture(scope="module")
def model():
    return ShapeModel().fit(EXAMPLES)


def test_model_finds_values_in_new_lines(spark):
    """Made-up values in forms that no pattern covers, and numbers that aren't personal."""
    lines = ['the entry token = "[secret|0a1b2c3d4e5f60718293a4b5c6d7e8f901234567]" stays', "numbers [card|4222222222222] [card|4012888888881881] were used",
             "phone [phone|555-0171] after lunch", "in 1999 some 120 of 300 rooms were free", "order 4111111111111112 is late",
             "version 3.11.2 came out on 2022-12-06", "under the terms of version 3. of the license"]
    texts, want = [], set()
    for i, line in enumerate(lines):
        text, at = "", 0
        for m in re.finditer(r"\[(\w+)\|([^\]]*)\]", line):
            text += line[at:m.start()]
            want.add((i, m[1], len(text), len(text) + len(m[2])))
            text, at = text + m[2], m.end()
        texts.append((i, text + line[at:]))
    found = find_personal_data(spark.createDataFrame(texts, "doc_id int, text string"))
    assert {(r["doc_id"], *tuple(x)[:3]) for r in found.collect() for x in r["spans"]} == want


def test_model_learns_its_examples(model):
    for line in EXAMPLES.strip().splitlines():
        words, labels = marked_words(line)
        assert list(model.decode([np.array([word_features(words, i) for i in range(len(words))])])[0]) == labels, line


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "mail é a@b.example", 0), (3, " \n", 0), (4, "10.0.0.1", 0), (4, "10.0.0.1", 0),
            (5, "word " * 100_000 + "10.0.0.256 10.0.0.25", 0), (6, "7" * 300_000, 0), (7, "1 " * 100_000, 0)]
    found = personal_data_report(spark.createDataFrame(rows, "doc_id int, text string, spans int"))
    spans = sorted((r["doc_id"] or 0, r["spans"]) for r in found.collect())
    assert spans[:7] == [(0, "email:7:18"), (1, ""), (2, ""), (3, ""), (4, "ip:0:8"), (4, "ip:0:8"), (5, "ip:500011:500020")]
    assert found.limit(0).count() == 0
