"""Quality rules on repetition: how much of a text stands in lines and word runs that it has already had.

Rolling hashes of five, seven and ten words mark every run that repeats an
earlier one of the same text, and the characters under those marks are counted.
A text fails when repeats cover more than the share given for a length, when repeated
lines hold more than a fifth of it, or when it fails the base rules: fewer than 50 words, or
more than half of its words in three-word runs that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.words import TextBlock, Words, chunks, mix

#: Largest share of a text's characters in repeated runs of so many words.
RUN_SHARES = {5: 0.15, 7: 0.13, 10: 0.10}
LINE_SHARE = 0.20
MIN_WORDS = 50
_BLANK = b" \t\n\r\x0b\x0c"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share", *(f"dup_{n}_share" for n in RUN_SHARES)]


def repetition_report(docs: DataFrame) -> DataFrame:
    """doc_id, counts, shares of repeated characters, base_failed and kept, for every row of ``docs``.

    NULL and empty texts have no words and fail the base rules. Rows are judged one by one, repeated ones alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            found = measure(block)
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    types = [*(f"{x} bigint" for x in COUNTS), *(f"{x} double" for x in SHARES), "base_failed boolean, kept boolean"]
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id bigint, {', '.join(types)}"))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            yield rows.filter(pa.array(measure(block)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts, shares and verdicts of each text of a block."""
    words = block.words()
    letters = ~words.blank & ((block.bytes & 0xC0) != 0x80)  # the first byte of each character in a word
    total = np.concatenate([[0], np.cumsum(letters)])
    chars = total[words.starts + words.lengths] - total[words.starts]
    n_words, word_chars = np.diff(words.bounds), block.per_text(letters)
    lines, line_chars = repeated_lines(block)
    again, _ = repeated_words(words, 3)
    found = {"n_words": n_words, "word_chars": word_chars, "n_symbols": block.per_text(_SYMBOL[block.bytes]),
             "n_dup_lines": lines, "n_repeat_words": _per_text(again, words.bounds),
             "dup_line_share": line_chars / np.maximum(word_chars, 1)}
    good = found["dup_line_share"] <= LINE_SHARE
    for n, most in RUN_SHARES.items():
        _, later = repeated_words(words, n)
        share = _per_text(later * chars, words.bounds) / np.maximum(word_chars, 1)
        found[f"dup_{n}_share"] = share
        good &= share <= most
    failed = (n_words < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * n_words)
    return found | {"base_failed": failed, "kept": good & ~failed}


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a run of ``n`` that occurs twice or more in its text, and which in one that occurred before."""
    hashes, bounds, first = words.ngrams(n)
    keys = hashes ^ np.repeat(mix(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        none = np.zeros(len(words.hashes), bool)
        return none, none
    runs = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
    _, earliest = np.unique(keys[runs], return_index=True)
    return _cover(first[runs], n, len(words.hashes)), _cover(first[np.delete(runs, earliest)], n, len(words.hashes))


def _cover(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def repeated_lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that equal an earlier one and hold a word, and the characters of their words."""
    counts, chars = np.zeros(block.count, np.int64), np.zeros(block.count, np.int64)
    for i in range(block.count):
        lines = block.text(i).split(b"\n")
        if len(lines) == len(set(lines)):
            continue
        seen = set()
        for line in lines:
            if line in seen and line.strip(_BLANK):
                counts[i] += 1
                chars[i] += len(b"".join(line.split()).decode("utf-8", "replace"))
            seen.add(line)
    return counts, chars
