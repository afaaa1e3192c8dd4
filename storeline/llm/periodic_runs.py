"""Periodic runs: stretches of words that repeat with a fixed period at least three times over.

Generated or broken pages often end in a loop of the same words. Such a run with period ``q`` from word ``s`` up to
word ``e`` is a pair of places, ``s`` and ``s + q``, from which the same ``e - s - q`` words follow, while the words before
them differ, and the words after. These maximal pairs are read off the tree of LCP intervals, bottom up: an interval
holds the places that share so many words, each listed with the class of the word on its left, and a pair is
maximal where places of different classes meet in one interval for the first time. A pair no further apart than half of what
it shares is a run as it stands; nothing needs to be extended. Within an interval only neighbouring
places can be such a pair, as anything between them would give a smaller period.

Only places from which a passage recurs within the text enter the tree, so ordinary texts cost no more than their word hashes.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.words import chunks, mix

#: A run has at least so many words, and at least so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words that the two places of any run share at least: all but one period of the shortest run.
LEAST_SHARED = MIN_WORDS - MIN_WORDS // MIN_PERIODS

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` (start, length, period; by start, then period) and ``collapsed`` of every row of ``docs``.

    ``start`` counts words from 0. ``collapsed`` holds the text's words joined by single spaces, each run cut to its first period.
    NULL and empty texts have no words and no runs. Repeated rows are treated alike, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            words = block.words()
            recurring = _recurring(words)
            found, texts = [], []
            for i in range(block.count):
                first, last = words.bounds[i], words.bounds[i + 1]
                places = np.flatnonzero(recurring[first:last])
                own = runs_of(words.hashes[first:last], places) if len(places) else []
                parts = block.text(i).split()
                found.append([dict(zip(("start", "length", "period"), x)) for x in own])
                texts.append(b" ".join(_kept(parts, own)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(words.bounds)), pa.array(found, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one is shown, then the one with the shorter period.
    """
    by_exponent = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]), F.lit(0.0)),
        F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)), F.signum(a["period"] - b["period"])).cast("int"))
    listed = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    top = F.get(by_exponent, F.lit(0))
    return (collapse_runs(docs)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), top.alias("top"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.expr("top.length * 1000 div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


_RUNS = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))


def _recurring(words) -> np.ndarray:
    """Which words begin a passage of ``LEAST_SHARED`` words that occurs more than once in their text."""
    hashes, bounds, first = words.ngrams(LEAST_SHARED)
    marks = np.zeros(len(words.hashes), bool)
    keys = hashes ^ np.repeat(mix(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        marks[first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]] = True
    return marks


def _kept(parts: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside runs and those of each run's first period, if no other run drops them."""
    if not runs:
        return parts
    drop = np.zeros(len(parts) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [word for word, times in zip(parts, np.cumsum(drop)) if not times]


def runs_of(words: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text, given as word hashes.

    ``places`` are the words that begin a recurring passage of ``LEAST_SHARED`` words, at least.
    """
    ids = np.unique(words, return_inverse=True)[1]
    order, rank = _suffixes(ids)
    shared = _shared(ids.tolist(), order, rank, places.tolist())
    left = [-1, *ids.tolist()]  # the class of a place: the word before it, and none at the start
    best: dict[tuple[int, int], int] = {}

    def meet(a: int, b: int, common: int) -> None:
        period = b - a
        length = period + common
        if left[a] != left[b] and length >= MIN_WORDS and length >= MIN_PERIODS * period:
            # multiples of a period give the same stretch: the smallest one counts
            best[a, length] = min(period, best.get((a, length), period))

    open_: list[tuple[int, list[int]]] = []  # intervals not yet closed: words shared with what follows, and sorted places
    for place in order[np.isin(order, places)].tolist():
        common, own = shared.get(place, 0), [place]
        while open_ and open_[-1][0] >= common:
            level, others = open_.pop()
            if level < LEAST_SHARED:
                open_.clear()
                break
            few, many = (own, others) if len(own) < len(others) else (others, own)
            at = [bisect(many, x) for x in few]
            for x, i in zip(few, at):
                if i:
                    meet(many[i - 1], x, level)
                if i < len(many):
                    meet(x, many[i], level)
            for x in few:
                insort(many, x)
            own = many
        open_.append((common, own))
    return sorted(((a, length, period) for (a, length), period in best.items()), key=lambda x: (x[0], x[2]))


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's suffixes in order, and the place of each in that order, by doubling the words compared."""
    rank, width = ids + 1, 1
    size = len(ids)
    while True:
        after = np.zeros(size, np.int64)
        after[:max(size - width, 0)] = rank[width:]
        both = rank * (size + 2) + after
        order = np.argsort(both, kind="stable")
        steps = np.concatenate([[1], both[order][1:] != both[order][:-1]])
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == size:
            return order, rank - 1
        width *= 2


def _shared(ids: list[int], order: np.ndarray, rank: np.ndarray, places: list[int]) -> dict[int, int]:
    """For each place, how many words its suffix shares with the next one in order, if that is a recurring passage."""
    size, found, common, last = len(ids), {}, 0, -2
    following = np.append(order[1:], -1)[rank].tolist()
    for place in places:  # the place after this one shares at least one word less
        common = max(common - 1, 0) if place == last + 1 else 0
        other, last = following[place], place
        if other < 0:
            common = 0
            continue
        while place + common < size and other + common < size and ids[place + common] == ids[other + common]:
            common += 1
        found[place] = common
    return found
