"""Exact duplicates: documents with the same text but for white space, found with counting quotient filters.

Each partition turns its texts' 64-bit fingerprints into a filter: the leading bits of a fingerprint name
a block, the rest are kept sorted with a count for each. Filters of all partitions merge block by block
without loss, so a fingerprint held by a third of all rows travels once per partition. Only texts whose fingerprint has a
count above one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import broadcast_if_small, staged

#: Fingerprints that a block of the merged filter holds on average.
BLOCK_FINGERPRINTS = 50_000


def quotient_filter(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(block, sorted remainders, counts) of each block that has fingerprints; equal fingerprints add up."""
    order = np.argsort(fingerprints)
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])) if len(order) else order
    kinds = fingerprints[first]
    counts = np.add.reduceat(counts, first) if len(first) else counts
    blocks = (kinds >> np.uint64(63 - bits)) >> np.uint64(1)  # in two steps, as there may be no bits
    remainders = kinds & np.uint64((1 << (64 - bits)) - 1)
    starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(first) else first
    for a, b in zip(starts, np.append(starts[1:], len(kinds))):
        yield int(blocks[a]), remainders[a:b], counts[a:b]


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the one column that occur more than once, from merged filters."""
    name = fingerprints.columns[0]
    bits = max(0, int(np.ceil(np.log2(max(fingerprints.count(), 1) / BLOCK_FINGERPRINTS))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.int64), *(x.column(0).to_numpy() for x in batches)]).view(np.uint64)
        for block, remainders, counts in quotient_filter(values, np.ones(len(values), np.int64), bits):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([remainders.tobytes()]), pa.array([counts.tobytes()])], ["block", "remainders", "counts"])

    def merge(filters: pa.Table) -> pa.Table:
        remainders, counts = (np.frombuffer(b"".join(filters.column(x).to_pylist()), t)
                              for x, t in (("remainders", np.uint64), ("counts", np.int64)))
        _, remainders, counts = next(quotient_filter(remainders, counts, 0))
        block = filters.column("block")[0].as_py()
        repeated = remainders[counts > 1] | np.uint64(block << (64 - bits) if bits else 0)
        return pa.table({name: repeated.view(np.int64)})

    return (fingerprints.mapInArrow(build, "block bigint, remainders binary, counts binary")
            .groupBy("block").applyInArrow(merge, f"{name} bigint"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``.

    Texts are equal when they are the same after each run of white space became one space; NULL counts as empty.
    The row with the smallest doc_id of a group is kept. Rows that repeat that id are kept with it;
    rows without an id are kept only if no other row has their text.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    rows = staged(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("fingerprint")), "digests")
    repeated = staged(repeated_fingerprints(rows.select("fingerprint")), "repeated")
    suspects = texts.withColumn("fingerprint", F.xxhash64("text")).join(broadcast_if_small(repeated), "fingerprint", "left_semi")
    groups = staged(suspects.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "groups")
    found = rows.join(broadcast_if_small(groups, 500_000), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.coalesce(F.col("doc_id") == F.col("keep_id"), alone).alias("kept"), "text_sha256")
