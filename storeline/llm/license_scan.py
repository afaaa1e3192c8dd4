"""License scan: notices of known licences inside documents, also when a few words of a long notice differ.

Notices are cut into windows of 1, 4 or 16 shingles, all of which are indexed by MinHash bands. Documents are cut into
overlapping windows of the same sizes, and a shared band retrieves the notice. A window with a similarity of 0.8 or more to a notice's is
found with a chance above 0.999. Then the share of the notice's shingles that the whole document holds decides. A shingle has five words;
notices of three or four words are a single shingle of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.license_notices import usual_notices
from storeline.llm.words import TextBlock, Words, chunks, mix

SHINGLES = (5, 4, 3)
WINDOWS = (16, 4, 1)
BANDS, ROWS = 8, 2
#: Share of a long notice's shingles that a document must hold. Short notices must be complete, as one word can name another licence.
LEAST_CONTAINMENT = 0.8
LONG_NOTICE = 8
_FACTORS = mix(np.arange(101, 101 + BANDS * ROWS, dtype=np.uint64)) | np.uint64(1)
_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


class NoticeIndex:
    """Notices with shingles of one length: their sets, and which notices have a band key of a window size."""

    def __init__(self, shingle: int):
        self.shingle = shingle
        self.licenses: list[str] = []
        self.sets: list[np.ndarray] = []
        self.notices: dict[int, dict[int, list[int]]] = {}

    def add(self, license: str, shingles: np.ndarray) -> None:
        size = next(w for w in WINDOWS if w <= len(shingles))
        keys = self.notices.setdefault(size, {})
        for key in np.unique(_bands(shingles, size, 1)).tolist():
            keys.setdefault(key, []).append(len(self.sets))
        self.licenses.append(license)
        self.sets.append(np.unique(shingles))

    def finish(self) -> None:
        self.keys = {size: np.array(sorted(keys), np.uint64) for size, keys in self.notices.items()}
        self.known = np.unique(np.concatenate(self.sets))

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, notice) pairs that share a band."""
        found = set()
        for size, known in self.keys.items():
            if len(shingles) < size:
                continue
            stride = max(1, size // 4)
            bands = _bands(shingles, size, stride)  # a window across two texts is harmless: whole texts decide
            hits, columns = np.nonzero(_among(bands, known))
            ends = np.minimum(hits * stride + size, len(shingles))  # the last window can be shorter
            first = np.searchsorted(bounds, hits * stride, side="right") - 1
            last = np.searchsorted(bounds, ends - 1, side="right") - 1
            for key, a, b in set(zip(bands[hits, columns].tolist(), first.tolist(), last.tolist())):
                found |= {(text, notice) for notice in self.notices[size][key] for text in range(a, b + 1)}
        return found

    def matches(self, words: Words) -> Iterator[tuple[int, str, float, np.ndarray]]:
        """(text, license, containment, covered words) of each notice that a text holds."""
        shingles, bounds, _ = words.ngrams(self.shingle)
        for text, pairs in groupby(sorted(self.candidates(shingles, bounds)), key=lambda pair: pair[0]):
            own = shingles[bounds[text]:bounds[text + 1]]
            places = np.flatnonzero(_among(own, self.known))
            own = own[places]
            for _, notice in pairs:
                held = _among(own, self.sets[notice])
                share = len(np.unique(own[held])) / len(self.sets[notice])
                if share >= (LEAST_CONTAINMENT if len(self.sets[notice]) >= LONG_NOTICE else 1):
                    yield text, self.licenses[notice], share, np.unique(places[held][:, None] + np.arange(self.shingle))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, containment, word): each licence whose notice a document holds, how fully, and where it begins.

    ``notices`` maps licence names to notices of three words or more; it is sent to every task, so it must stay small.
    Case and signs between words don't count. Of a licence's notices the fullest match is given. Where notices of several licences share
    words, only those count that explain most of them: "GNU GPL version 3" is no notice of the GPL without a version.
    NULL and empty texts hold none. Repeated rows give repeated results.
    """
    indexes = _index(usual_notices() if notices is None else notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            words = _words(block)
            found: dict[int, dict[str, list[tuple[float, np.ndarray]]]] = {}
            for index in indexes:
                for text, license, share, covered in index.matches(words):
                    found.setdefault(text, {}).setdefault(license, []).append((share, covered))
            ids = rows.column(0).to_pylist()
            out = [(ids[text], *match) for text, licenses in sorted(found.items()) for match in _explained(licenses)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(list(zip(*out)) or [()] * 4, (pa.int64(), pa.string(), pa.float64(), pa.int64()))],
                ["doc_id", "license", "containment", "word"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, license string, containment double, word bigint"))


def _index(notices: dict[str, list[str]]) -> list[NoticeIndex]:
    texts = [(name, text) for name, known in notices.items() for text in known]
    words = _words(TextBlock(pa.array([text for _, text in texts], pa.large_string()),
                             np.cumsum([0, *(len(text.encode()) for _, text in texts)])))
    lengths = np.diff(words.bounds)
    indexes = []
    for n in SHINGLES:
        index = NoticeIndex(n)
        shingles, bounds, _ = words.ngrams(n)
        for i in np.flatnonzero(lengths >= n if n == max(SHINGLES) else lengths == n):
            index.add(texts[i][0], shingles[bounds[i]:bounds[i + 1]])
        if index.sets:
            index.finish()
            indexes.append(index)
    short = np.flatnonzero(lengths < min(SHINGLES))
    if len(short):
        raise ValueError(f"a notice of {texts[short[0]][0]} has fewer than {min(SHINGLES)} words")
    return indexes


def _explained(licenses: dict[str, list[tuple[float, np.ndarray]]]) -> list[tuple[str, float, int]]:
    """(license, containment, first word) of licences whose words aren't all part of a fuller match of another licence."""
    best = {name: (max(share for share, _ in found), set(np.concatenate([covered for _, covered in found]).tolist()))
            for name, found in licenses.items()}
    return [(name, share, min(covered)) for name, (share, covered) in sorted(best.items())
            if not any(covered < other or covered == other and share < fuller for fuller, other in best.values())]


def _words(block: TextBlock) -> Words:
    block.bytes = np.where(_WORD[block.bytes], block.bytes, np.uint8(32))
    return block.words(lower=True)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _bands(shingles: np.ndarray, size: int, stride: int) -> np.ndarray:
    """Band keys (windows x bands) of the MinHashes of windows of ``size`` shingles, one every ``stride``."""
    if size == 1:
        return shingles[:, None]  # all bands of a single shingle agree exactly when the shingles do
    lowest = []
    for factor in _FACTORS:
        steps = np.minimum.reduceat(shingles * factor, np.arange(0, len(shingles), stride))
        lowest.append(np.lib.stride_tricks.sliding_window_view(steps, min(size // stride, len(steps))).min(1))
    pairs = np.column_stack(lowest).reshape(-1, BANDS, ROWS)
    return mix(pairs[:, :, 0] ^ mix(pairs[:, :, 1]) ^ np.arange(BANDS, dtype=np.uint64))
