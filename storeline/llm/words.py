"""Words, shingles and repeats of whole texts, computed on Arrow batches with NumPy.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Words and n-grams are compared by 64-bit hashes, which are the same in every
process. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are taken apart at a time, so that memory stays small whatever the batch.
CHUNK_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISHER = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * _FINISHER
    values = values ^ (values >> np.uint64(29))
    return values * _MULTIPLIER


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut batches into slices of whole rows holding about ``max_bytes`` of text each."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield batch.slice(start, end - start), TextBlock(texts, offsets[start:end + 1])
            start = end


class TextBlock:
    """Consecutive texts as one run of UTF-8 bytes with the place of each text in it."""

    def __init__(self, texts: pa.Array, offsets: np.ndarray):
        data = texts.buffers()[2]
        size = int(offsets[-1] - offsets[0])
        self.bytes = (np.frombuffer(data, np.uint8, size, int(offsets[0])) if size
                      else np.zeros(0, np.uint8))
        self.ends = offsets - offsets[0]  # text i is bytes[ends[i]:ends[i + 1]]
        self.count = len(offsets) - 1

    def text(self, i: int) -> bytes:
        return self.bytes[self.ends[i]:self.ends[i + 1]].tobytes()

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.ends[1:]] - total[self.ends[:-1]]

    def words(self, lower: bool = False) -> Words:
        return Words(self, lower)


class Words:
    """The words of a block: hash, first byte and length of each, and each text's share of them."""

    def __init__(self, block: TextBlock, lower: bool):
        data = block.bytes
        if lower:
            capital = (data - np.uint8(65)) < 26
            data = data + capital.astype(np.uint8) * np.uint8(32)
        self.blank = (data == 32) | ((data - np.uint8(9)) < 5)
        before = np.ones(len(data) + 1, bool)
        before[1:] = self.blank
        before[block.ends] = True  # no word crosses from one text into the next
        self.starts = np.flatnonzero(~self.blank & before[:-1])
        self.lengths = np.flatnonzero(~self.blank & before_next(self.blank, block.ends)) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, block.ends)
        self.hashes = hash_runs(data, self.starts, self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, the bounds of each text's runs, and each run's first word."""
        counts = np.maximum(np.diff(self.bounds) - (n - 1), 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        if not bounds[-1]:
            return np.zeros(0, np.uint64), bounds, np.zeros(0, np.int64)
        total = np.zeros(len(self.hashes) - n + 1, np.uint64)
        for i in range(n):
            total = (total + self.hashes[i:len(self.hashes) - n + 1 + i]) * _MULTIPLIER
        inside = np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        return mix(total[inside]), bounds, inside


def before_next(blank: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte, whether white space or the end of its text follows."""
    after = np.ones(len(blank) + 1, bool)
    after[:-1] = blank
    after[ends] = True
    return after[1:]


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, taken eight bytes at a time."""
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    rows, at, left = np.arange(len(starts)), starts, lengths
    while len(rows):
        unused = np.maximum(64 - 8 * left, 0).astype(np.uint64)
        hashes[rows] = mix(hashes[rows] ^ ((eights[at] << unused) >> unused))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes
