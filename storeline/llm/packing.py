"""Packing: tokenised documents laid into training sequences of a fixed length with little padding.

Documents are cut into whole sequences and a rest. The rests are packed by
their lengths alone: a histogram of 1,024 counts is small however many documents there are. From the longest
length down, each rest goes onto a pack that it fills exactly or else onto the shortest pack, which changes only how often each
pattern of lengths is used. Documents then take their places in the patterns by their rank among
the pieces of their length, without a sort of the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.words import chunks
from storeline.session import staged

SEQUENCE = 1024
#: Byte-level BPE never joins bytes across these runs of letters, digits, signs and white space, so each run is tokenised once.
RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Texts with other characters than these, for which "letter" or "digit" may mean something else, are tokenised whole.
USUAL = re.compile("[\t\n\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-՗‐-‧₠-₿]*")
#: Runs a process remembers.
MEMORY = 400_000
#: Bytes of text tokenised at a time: an executor has several processes, and each holds the runs of its texts.
TEXT_BYTES = 1 << 20
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, rank bigint"


class Encoder(dict):
    """Token ids of runs of text as little-endian 32-bit numbers, each worked out once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def learn(self, runs: list[str]) -> None:
        """Remember the ids of new runs, all worked out in one call of the tokenizer."""
        found = self.tokenizer.encode(runs, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(runs) + 1))).tolist()
        self.update((run, ids[start:end]) for run, start, end in zip(runs, ends, ends[1:]))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if len(self) > MEMORY:  # frequent runs came first
            for run in list(islice(self, MEMORY // 2, None)):
                del self[run]
        cut = [RUNS.findall(x) if USUAL.fullmatch(x) and not any(y in x for y in self.special) else None for x in texts]
        if new := [x for x in set().union(*filter(None, cut)) if x not in self]:
            self.learn(new)
        for text, runs in zip(texts, cut):
            yield self.whole(text) if runs is None else b"".join(map(self.__getitem__, runs))


@lru_cache(1)
def process_encoder(path: str) -> Encoder:
    """The encoder that all tasks of a Python process share, with the runs it remembers."""
    return Encoder(path)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies: one row per piece, with its place in a sequence.

    ``tokenizer`` is a tokenizer file that executors can read (by default ``byte_bpe_50k.json`` in
    TOKENIZER_DIR). A document's ids are followed by id 0; NULL and empty texts are that id alone.
    ``start`` and ``length`` say which of the document's ids the piece holds, ``ids_crc32`` is their checksum,
    ``sequence_id`` and ``offset`` say where they go. Every row of ``docs`` is packed, repeated ones again.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = process_encoder(path), TaskContext.get().partitionId()
        ranks = [0] * (SEQUENCE + 1)
        for rows, block in chunks(batches, max_bytes=TEXT_BYTES):
            pieces = []
            texts = [block.text(i).decode() for i in range(len(rows))]
            for doc_id, encoded in zip(rows.column(0).to_pylist(), encoder.encode_all(texts)):
                ids = memoryview(encoded + bytes(4))
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE):
                    length = min(SEQUENCE, total - start)
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    pieces.append((doc_id, start, length, crc, total, part, ranks[length]))
                    ranks[length] += 1
            yield _pieces(pieces)

    pieces = staged(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE),
                    "pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "lengths")
    histogram = {x["length"]: x["pieces"] for x in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = places(shortest_pack_first(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(x)).to_numpy() for x in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                mine = length == n
                first, start, at = slots[n]
                k = np.searchsorted(first, rank[mine], side="right") - 1
                sequence[mine], offset[mine] = start[k] + rank[mine] - first[k], at[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    ranked = (pieces.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("before")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"])


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill up to ``size``, and how often each is used, so that every piece has its place."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by ids so far: number of packs and their pattern
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = size - length if size - length in packs else min(packs, default=size)
            if used + length <= size:
                count, pattern = packs[used].pop()
                if count > left:
                    packs[used].append((count - left, pattern))
                if not packs[used]:
                    del packs[used]
                taken, pattern = min(count, left), (*pattern, length)
                left -= taken
            else:  # pieces that open packs of their own fill these before they open more
                fit = min(size // length, left)
                taken, pattern, used = left // fit, (length,) * fit, (fit - 1) * length
                left -= taken * fit
            packs.setdefault(used + length, []).append((taken, pattern))
    return [(pattern, count) for same in packs.values() for count, pattern in same]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, ranks at which a run of places begins, the run's first sequence and the offset in it."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + count
            offset += length
        sequence += count
    return {n: tuple(np.array(x, np.int64) for x in zip(*runs)) for n, runs in slots.items()}
