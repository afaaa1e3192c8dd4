"""Near-duplicate documents: equal up to a few words, found with SetSketches.

Each text becomes the set of its five-word shingles, and each set a SetSketch:
140 registers, each the smallest of the shingles' exponential variables on a
logarithmic scale. Registers of equal sets are equal, and those of similar sets mostly are, so
documents that agree in one of 28 bands of five registers are compared. Of
those, the likelihood of how many registers are larger, smaller or equal gives an estimate
of the similarity; pairs that may reach the threshold are then confirmed on
their full shingle sets. A pair right at a similarity of 0.8 is missed with a chance below 2 in 100,000.

Documents with equal sets count once, whatever their number, and buckets too
large for one task are compared block by block, so no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.words import Words, chunks, mix
from storeline.operators.components import connected_components
from storeline.session import broadcast_if_small, staged

BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
#: Base of the registers' scale: a step of one register is a factor of 1.2 in the minimum.
BASE = 1.2
#: Rate of the exponential variables; keeps registers of 1 to 10**9 shingles between 0 and 255.
RATE = 1e4
#: Documents of a bucket that are compared in one task; larger buckets are split into blocks.
BLOCK_DOCUMENTS = 8192
#: Shingles that one task holds to confirm the links of a bucket.
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:REGISTERS] | np.uint64(1), _SEEDS[REGISTERS:]


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when 100 x shared shingles >= ``percent`` x all their
    shingles. ``component_id`` is the smallest key that links lead to, and the
    document holding it is kept. Texts shorter than a shingle are one shingle.
    Documents without words link with nothing and are kept. Rows without a key
    are kept too, with a NULL component. Rows that repeat a key share its fate.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    sketches = staged(texts.mapInArrow(_sketcher(shingle), "id bigint, n bigint, high bigint, low bigint, sketch binary"),
                      "sketches")
    sets = ["high", "low", "n"]
    classes = staged(sketches.where("id is not null and n > 0").groupBy(*sets)
                     .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    texts = texts.where("id is not null")
    edges = _confirmed(texts, _candidates(classes, percent), percent, shingle)
    components = connected_components(edges)
    named = (classes.select("id", *sets).join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(*sets, F.coalesce("component", "id").alias("component")))
    found = sketches.select("id", *sets).join(named, sets, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were."""
    dropped = staged(near_duplicates(docs, percent).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


# ---------------------------------------------------------------- sketches

def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, with repeats, and each text's bounds; a shorter text is one shingle."""
    hashes, bounds, _ = words.ngrams(size)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [int(mix(np.array([_sequence(words.hashes[words.bounds[i]:words.bounds[i + 1]])]))[0]) for i in short]
        hashes = np.insert(hashes, bounds[short], np.array(whole, np.uint64))
        sizes = np.diff(bounds)
        sizes[short] = 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
    return hashes, bounds


def _sequence(hashes: np.ndarray) -> np.uint64:
    total = np.array([len(hashes)], np.uint64)
    for value in hashes:
        total = mix(total ^ value)
    return total[0]


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (texts x 140, bytes) of texts that all have shingles."""
    lowest = np.empty((REGISTERS, len(bounds) - 1), np.uint64)
    for i in range(REGISTERS):
        lowest[i] = np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], bounds[:-1])
    exponential = -np.log1p(-(lowest.T.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def _sketcher(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in chunks(batches):
            hashes, bounds = shingle_hashes(block.words(lower=True), shingle)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            n, high, low = (np.zeros(block.count, np.int64) for _ in range(3))
            sketches = np.full(block.count, None, object)
            for i in filled:
                own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                n[i] = len(own)
                high[i], low[i] = own.sum().astype(np.int64), mix(own).sum().astype(np.int64)
            if len(filled):
                registers = sketch(hashes, np.append(bounds[filled], bounds[-1]))
                sketches[filled] = [x.tobytes() for x in registers]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n), pa.array(high), pa.array(low), pa.array(sketches, pa.binary())],
                ["id", "n", "high", "low", "sketch"])
    return run


# ---------------------------------------------------------------- candidates

def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, from their registers (pairs x 140).

    The chance that a register of the first set is the larger one depends on the share of the union
    that only the first set holds; the similarity that explains the three counts best is found by golden-section search.
    """
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - larger - smaller
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return (larger * np.log(p + 1e-12) + smaller * np.log(q + 1e-12)
                + equal * np.log(np.maximum(1 - p - q, 0) + 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(16):
        third = (high - low) * 0.381966
        better = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(better, low + third, low), np.where(better, high, high - third)
    return (low + high) / 2


def banded(registers: np.ndarray) -> np.ndarray:
    """The registers of each band as one number (texts x bands)."""
    padded = np.zeros((registers.size // REGISTERS, BANDS, 8), np.uint8)
    padded[:, :, :ROWS] = registers.reshape(-1, BANDS, ROWS)
    return padded.view("<u8")[:, :, 0]


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """(bucket, part, id): documents to compare with each other on their full sets."""
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            packed = banded(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8))
            keys = mix(packed | (np.arange(BANDS, dtype=np.uint64) << np.uint64(8 * ROWS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS)),
                 pa.array(keys.reshape(-1).astype(np.int64)),
                 pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows))], ["id", "bucket", "band"])

    keys = staged(classes.select("id", "sketch").mapInArrow(bands, "id bigint, bucket bigint, band int"), "bands")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = (keys.join(shared, "bucket")
              .select("id", "bucket", "band", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("id", "bucket", "band", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q")))
    members = placed.join(classes.select("id", "n", "sketch"), "id")
    ordered = members.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q", "id")
    return ordered.select("bucket", "p", "q", "band", "id", "n", "sketch").mapInArrow(
        _estimator(percent), "bucket bigint, part bigint, id bigint")


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        new = np.zeros(batch.num_rows, bool)
        new[0] = last is None or last != tuple(c[0] for c in columns)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = np.append(np.flatnonzero(new), batch.num_rows)
        if held and (cuts[0] > 0):
            held.append(batch.slice(0, cuts[0]))
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held:
                yield pa.Table.from_batches(held)
            held = [batch.slice(start, end - start)]
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def _estimator(percent: int):
    least = percent / 100
    #: Six standard errors of the estimate.
    lowest = least - 6 * np.sqrt(least * (1 - least) / REGISTERS)

    def compare(group: pa.Table) -> set[tuple[int, int]]:
        """(row, part) of documents with a possible partner; parts split what is too large to hold at once."""
        n = group.column("n").to_numpy()
        registers = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        bands = banded(registers)
        band = group.column("band")[0].as_py()
        part = (np.cumsum(n) // (BLOCK_SHINGLES // 2)).astype(np.int64)
        found = set()
        for i in range(1, len(n)):
            near = np.minimum(n[:i], n[i]) * 100 >= percent * np.maximum(n[:i], n[i])
            if band:  # an earlier band that both share has them already
                near &= ~(bands[:i, :band] == bands[i, :band]).any(1)
            rows = np.flatnonzero(near)
            if len(rows):
                mine = np.broadcast_to(registers[i], (len(rows), REGISTERS))
                likely = likely_similarity(registers[rows], mine, n[rows], np.full(len(rows), n[i]))
                for j in rows[likely >= lowest]:
                    pair = int(part[j]) << 31 | int(part[i])
                    found |= {(int(j), pair), (i, pair)}
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, ids = [], [], []
        for group in groups(batches, 3):
            if found := compare(group):
                rows, pairs = zip(*sorted(found))
                block = group.column("p")[0].as_py() << 20 | group.column("q")[0].as_py()
                bucket += [group.column("bucket")[0].as_py() ^ block] * len(rows)
                parts += pairs
                ids += group.column("id").to_numpy()[list(rows)].tolist()
            if len(ids) > 50_000:
                yield _longs(bucket=bucket, part=parts, id=ids)
                bucket, parts, ids = [], [], []
        yield _longs(bucket=bucket, part=parts, id=ids)
    return run


def _longs(**columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns.values()], list(columns))


# ---------------------------------------------------------------- confirmation

def _confirmed(texts: DataFrame, candidates: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Edges (a, b) that join all linked documents of each bucket, tested on their full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups(batches, 2):
            ids, sets = [], []
            for rows, block in chunks(iter(group.to_batches())):
                hashes, bounds = shingle_hashes(block.words(lower=True), shingle)
                for i, x in enumerate(rows.column(2).to_pylist()):
                    if not ids or ids[-1] != x:  # a repeated row
                        ids.append(x)
                        sets.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
            for i, j in linked(sets, percent):
                a.append(ids[i])
                b.append(ids[j])
        yield _longs(a=a, b=b)

    found = staged(candidates, "candidates")
    named = texts.join(broadcast_if_small(found.select("id").distinct()), "id", "left_semi")
    chosen = found.join(named, "id").select("bucket", "part", "id", "text")
    return (chosen.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id")
            .mapInArrow(run, "a bigint, b bigint"))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sorted sets that reach the threshold, as few as join all that are linked."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    owners, first = owner[order], np.searchsorted(codes[order], np.arange(len(values) + 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = []
    for i in range(1, len(sets)):
        own = codes[bounds[i]:bounds[i + 1]]
        starts, counts = first[own], first[own + 1] - first[own]
        holders = owners[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        shared = np.bincount(holders, minlength=len(sets))[:i]
        for j in np.flatnonzero(100 * shared >= percent * (sizes[:i] + sizes[i] - shared)):
            if (x := find(i)) != (y := find(int(j))):
                root[max(x, y)] = min(x, y)
                found.append((i, int(j)))
    return found
