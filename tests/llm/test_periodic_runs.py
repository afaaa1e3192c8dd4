"""Periodic runs against a plain search for every period, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from storeline.llm.periodic_runs import collapse_runs, run_report


def every_run(words):
    """All runs, found by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def texts():
    rng = random.Random(3)
    for _ in range(400):
        letters, words = "abcdefgh"[:rng.choice([1, 2, 3, 8])], []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice(letters) for _ in range(rng.randint(1, 14))]
            words += (unit * rng.randint(1, 12))[:rng.randint(1, 90)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_plain_search(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    total = 0
    for doc, text in rows:
        words = text.split()
        runs = every_run(words)
        total += len(runs)
        assert [tuple(x) for x in found[doc]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc]["collapsed"] == " ".join(x for i, x in enumerate(words) if i not in dropped)
        top = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert tuple(report[doc])[1:5] == (len(runs), *top)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert report[doc]["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert total > 100


def test_long_texts_of_one_word_or_period(spark):
    docs = spark.createDataFrame([(1, "x " * 200_000), (2, "a b c " * 50_000 + "end"), (3, " ".join(map(str, range(30_000))) * 3)],
                                 "doc_id int, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in collapse_runs(docs).collect()}
    assert found[1] == [(0, 200_000, 1)] and found[2] == [(0, 150_000, 3)]
    assert found[3] == []  # the joints between the three parts differ from what they repeat


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "a " * 30, 0), (3, " \n\t", 0), (4, "b " * 24, 0), (4, "b " * 24, 0), (5, "b " * 23, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = sorted((r["doc_id"] or 0, r["n_runs"], r["exponent_milli"]) for r in run_report(docs).collect())
    assert found == [(0, 1, 30_000), (1, 0, None), (2, 0, None), (3, 0, None), (4, 1, 24_000), (4, 1, 24_000), (5, 0, None)]
    assert run_report(docs.limit(0)).count() == 0
