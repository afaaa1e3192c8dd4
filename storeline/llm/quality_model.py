"""Quality classifier: a regularised quadratic discriminant over statistics of whole texts.

Both classes are normal distributions of the same statistics, each with its own covariance, shrunk
towards the common one and its diagonal. Their means and covariances come from sums that Spark adds up over all
labelled rows; scoring uses Cholesky factors worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.repetition import repeated_lines, repeated_words
from storeline.llm.words import TextBlock, chunks
from storeline.session import staged

#: Share of the common covariance in each class's own, and of its diagonal in the common one.
SHRINKAGE, DIAGONAL = 0.2, 0.1
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "calls": b"!?",
            "signs": b"#*$%&|<>=+_~^\\/{}[]", "lines": b"\n"}
_TABLES = [np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in _CLASSES.values()]


def text_statistics(block: TextBlock) -> np.ndarray:
    """Transformed statistics of each text of a block (texts x 13): sizes as logarithms, shares as square roots."""
    words = block.words()
    n = np.diff(words.bounds)
    chars = np.maximum(np.diff(block.ends), 1)
    shares = [block.per_text(table[block.bytes]) / chars for table in _TABLES]
    again, _ = repeated_words(words, 3)
    total = [np.concatenate([[0.0], np.cumsum(x)]) for x in (again, words.lengths, words.lengths.astype(float) ** 2)]
    again, length, squares = ((x[words.bounds[1:]] - x[words.bounds[:-1]]) / np.maximum(n, 1) for x in total)
    texts = np.repeat(np.arange(block.count, dtype=np.uint64) << np.uint64(40), n)
    kinds = np.unique(texts | (words.hashes >> np.uint64(24)))  # different words of each text
    different = np.bincount((kinds >> np.uint64(40)).astype(np.int64), minlength=block.count)
    _, in_lines = repeated_lines(block)
    return np.column_stack([
        np.log1p(n), np.log1p(length), np.sqrt(np.maximum(squares - length ** 2, 0)).clip(0, 50), np.sqrt(again),
        np.log1p(different) / np.log1p(np.maximum(n, 1)), np.sqrt(in_lines / chars),
        np.sqrt(block.per_text(block.bytes >= 128) / chars), *map(np.sqrt, shares)])


class Discriminant:
    """Two normal distributions, fitted from each class's count, sums and sums of products."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        self.share = None
        total = sum(n for n, _, _ in moments.values())
        if len(moments) < 2:  # nothing to tell apart
            self.share = float(next(iter(moments), 0.5))
            return
        means = {k: s / n for k, (n, s, _) in moments.items()}
        own = {k: p / n - np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
        common = sum(moments[k][0] / total * own[k] for k in moments)
        common = (1 - DIAGONAL) * common + DIAGONAL * np.diag(np.diag(common)) + 1e-5 * np.eye(len(common))
        self.parts = []
        for k in (0, 1):
            factor = np.linalg.cholesky((1 - SHRINKAGE) * own[k] + SHRINKAGE * common)
            constant = np.log(moments[k][0] / total) - np.log(np.diag(factor)).sum()
            self.parts.append((means[k], np.linalg.inv(factor), constant))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1: a logistic function of the difference of log-densities."""
        if self.share is not None:
            return np.full(len(x), self.share)
        bad, good = (constant - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, constant in self.parts)
        return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", train: Column | None = None) -> DataFrame:
    """doc_id, score (0 to 1, higher for label 1) and predicted (1 from 0.5 on) of every row of ``docs``.

    The model learns from all rows of ``labels`` (doc_id, 0 or 1) that meet ``train``; NULL labels
    and ids teach nothing. NULL and empty texts are scored like any other. With labels of one class only, every score is that class.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(text_statistics(block)))], ["doc_id", "x"])

    measured = staged(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                      .mapInArrow(measure, "doc_id bigint, x array<double>"), "statistics")
    chosen = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if train is None else train))
    taught = measured.join(chosen.select(F.col("doc_id").cast("bigint"), F.col(label).alias("label")), "doc_id")
    model = Discriminant(_moments(taught))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return measured.mapInArrow(judge, "doc_id bigint, score double, predicted int")


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _moments(taught: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of each class's statistics, added up by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            for k in np.unique(label):
                x = _matrix(batch.column(1))[label == k]
                x = np.column_stack([np.ones(len(x)), x])
                sums = (x.T @ x).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), k, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                    ["label", "cell", "total"])

    rows = (taught.select(F.col("label").cast("int"), "x").mapInArrow(add, "label int, cell int, total double")
            .groupBy("label", "cell").agg(F.sum("total").alias("total")).collect())
    found = {}
    for k in {x["label"] for x in rows}:
        cells = np.array([x["total"] for x in sorted(rows, key=lambda x: x["cell"]) if x["label"] == k])
        square = cells.reshape(int(len(cells) ** 0.5), -1)
        found[k] = (square[0, 0], square[0, 1:], square[1:, 1:])
    return found
