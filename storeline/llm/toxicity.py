"""Toxicity: expected severity of each document by cumulative-link ordinal regression.

A text's features are its different words and word beginnings, hashed. One set of weights gives
each text a position on a line, and ordered thresholds cut that line into grades, so every grade's examples
shape the same weights. The model learns from a bounded sample of labelled rows and then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.words import TextBlock, chunks, hash_runs
from storeline.session import staged

FEATURE_BITS = 20
#: Labelled rows that the model learns from at most, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
#: Features of fewer sampled texts have no weight: they would only tell those texts apart.
LEAST_TEXTS = 3
#: Bytes of a word's beginning that are a feature of their own.
BEGINNING = 5
_LETTER = np.arange(256) >= 128
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def features(block: TextBlock) -> list[np.ndarray]:
    """Different features of each text: hashes of its words, in lower case and without signs, and of their beginnings."""
    block.bytes = np.where(_LETTER[block.bytes], block.bytes, np.uint8(32))
    words = block.words(lower=True)
    lower = block.bytes + ((block.bytes - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    starts = hash_runs(lower, words.starts, np.minimum(words.lengths, BEGINNING)) * np.uint64(3)
    short = np.uint64(64 - FEATURE_BITS)
    both = np.column_stack([words.hashes >> short, starts >> short]).astype(np.int32)
    return [np.unique(both[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]


class OrdinalRegression:
    """P(grade <= k) = logistic(threshold k - sum of the weights of a text's features)."""

    def __init__(self, grades: int):
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.thresholds = np.linspace(1, 2, grades - 1) if grades > 1 else np.zeros(0)

    def _below(self, position: np.ndarray) -> np.ndarray:
        """Chance of a grade below 0, 1, ... and of any grade, for each position."""
        inner = 1 / (1 + np.exp(-np.clip(self.thresholds - position[:, None], -30, 30)))
        return np.hstack([np.zeros((len(position), 1)), inner, np.ones((len(position), 1))])

    def positions(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum(dtype=np.float64) for x in texts])

    def severity(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected grade of each text."""
        return (1 - self._below(self.positions(texts))[:, 1:-1]).sum(1)

    def fit(self, texts: list[np.ndarray], grades: np.ndarray, steps: int = 3000, rate: float = 0.3, prior: float = 0.6,
            batch: int = 64) -> OrdinalRegression:
        """Stochastic gradient ascent on the likelihood, with steps that shrink as a feature gathers evidence.

        ``prior`` pulls weights to zero, the less the more texts there are.
        """
        if not len(self.thresholds):
            return self
        count = np.bincount(np.concatenate(texts), minlength=len(self.weights))
        texts = [x[count[x] >= LEAST_TEXTS] for x in texts]
        random, seen = np.random.default_rng(0), np.full(len(self.weights), 10, np.float32)
        for _ in range(-(-steps * batch // len(texts))):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                own, grade = [texts[i] for i in rows], grades[rows]
                below, at = self._below(self.positions(own)), np.arange(len(rows))
                low, high = below[at, grade], below[at, grade + 1]
                used, place = np.unique(np.concatenate(own), return_inverse=True)
                slope = np.bincount(place, np.repeat(low + high - 1, [len(x) for x in own]), len(used)) * -1
                step = -slope - prior / len(texts) * len(rows) * self.weights[used]
                seen[used] += step ** 2
                self.weights[used] += rate * step / np.sqrt(seen[used])
                chance = np.maximum(high - low, 1e-9)
                for k in range(len(self.thresholds)):
                    s = below[:, k + 1] * (1 - below[:, k + 1]) / chance
                    self.thresholds[k] += 0.05 * (s[grade == k].sum() - s[grade == k + 1].sum()) / len(rows) ** 0.5
                self.thresholds = np.maximum.accumulate(self.thresholds)
        return self


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", train: Column | None = None,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, severity (expected grade) and ``toxic`` (severity of 0.5 or more) of every row of ``docs``.

    ``labels`` holds whole grades from 0 up under ``label``; the model learns from at most ``sample_rows``
    of those that meet ``train``. NULL labels and ids teach nothing. Texts without words have the severity that no evidence gives.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = staged(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if train is None else train))
                    .select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("grade")).dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "labelled")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([x.tobytes() for x in features(block)], pa.binary())], ["grade", "features"])

    rows = (texts.join(F.broadcast(sample), "doc_id").select("grade", "text")  # at most sample_rows rows
            .mapInArrow(extract, "grade int, features binary").toArrow())
    grades = rows.column("grade").to_numpy().astype(np.int64)
    model = OrdinalRegression(int(grades.max(initial=0)) + 1)
    model.fit([np.frombuffer(x, np.int32) for x in rows.column("features").to_pylist()], grades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            severity = model.severity(features(block))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(severity), pa.array(severity >= 0.5)],
                                             ["doc_id", "severity", "toxic"])

    return texts.mapInArrow(judge, "doc_id bigint, severity double, toxic boolean")
