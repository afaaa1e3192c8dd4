"""The prefix tree of conversations: which opening turns are shared, and what sharing them saves.

Conversations that begin with the same turns can share the work on those turns. Each different opening is a node;
this operator counts the conversations, branches and ends below every node, and the text that sharing saves.

Different conversations are sorted by their turns and cut into range shards of bounded size. Every shard encodes its turns as
numbers and puts its conversations into a ternary search tree, middle ones first, which keeps it balanced. One pass
from the newest node back sums up what lies below each. Only openings of the first and the last conversation of a shard can go on
in another one; a shard counts such a node as new only if no shard before it has it, so that the sums of all shards
add up, and these few nodes are merged at the end. Texts are read once and replaced by digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import broadcast_if_small, staged

#: Turns that one shard holds about.
SHARD_TURNS = 250_000
PATH = "array<struct<turn: binary, bytes: bigint>>"
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, node binary, parent binary")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each different opening of ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id: the smallest conversation that begins so; depth: its number of turns; parent_conv_id: conv_id of the opening without
    the last turn; n_convs: conversations that begin so; n_children: openings with one turn more; n_leaves: openings below, or this
    one, that nothing continues; saved_tokens: UTF-8 bytes of last turns that needn't be repeated, over this opening and
    all below; ends_sha256: digest of the ids, in order and joined by commas, of the conversations that end here.

    Turns are ordered by ``turn`` (NULL first), then role and text digest; repeated rows are repeated turns. NULL roles and texts are
    empty ones. Rows without a conv_id are left out. ``conversations`` names conversations that may have no turns. No conversations give no rows.
    A conversation's turns are held together as digests, 24 bytes each.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct(F.col("turn").cast("bigint").alias("at"), role.alias("role"), digest.alias("turn"),
                                                  F.octet_length(text).cast("bigint").alias("bytes")).alias("own"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        rows = rows.unionByName(ids.withColumn("own", F.lit(None).cast(rows.schema["own"].dataType)))
    path = F.transform(F.array_sort(F.collect_list("own")), lambda x: F.struct(x["turn"], x["bytes"]))  # NULLs aren't collected
    paths = rows.groupBy("conv_id").agg(path.alias("path"))
    whole = F.unhex(F.md5(F.array_join(F.transform("path", lambda x: F.hex(x["turn"])), "")))
    paths = staged(paths.withColumn("whole", whole), "paths")

    ends = (paths.select("whole", "conv_id").repartition("whole").sortWithinPartitions("whole", "conv_id")
            .mapInArrow(_ends, "conv_id bigint, n_convs bigint, ends_sha256 string"))
    different = staged(paths.select("conv_id", "path").join(ends, "conv_id"), "different")
    size = different.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = -(-size // shard_turns) or 1
    ranged = staged(different.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "ranged")
    order = Window.orderBy("shard")  # one row for each shard
    edges = (ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")))
    nodes = staged(ranged.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_shard_nodes, NODE), "nodes")

    shared = staged(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(x).alias(x) for x in SUMS),
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent", ignorenulls=True).alias("parent")), "shared")
    # a few rows for each shard; most nodes below them may have the same parent, so these aren't shuffled by it
    above = broadcast_if_small(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    open_ = nodes.where("node is null and parent is not null").drop("node", "parent_conv_id").unionByName(shared.drop("node"))
    placed = open_.join(above, "parent", "left").unionByName(nodes.where("parent is null and node is null").drop("node"))
    return placed.select("conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of equal conversations in order: the first id, how many there are, and the digest of their ids."""
    whole, digest, done = None, None, {"conv_id": [], "n_convs": [], "ends_sha256": []}

    def finish() -> None:
        if digest:
            done["ends_sha256"].append(digest.hexdigest())

    for batch in batches:
        for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == whole:
                done["n_convs"][-1] += 1
                digest.update(b",%d" % conv)
                continue
            finish()
            if len(done["conv_id"]) >= 10_000:
                yield pa.RecordBatch.from_pydict(done)
                done = {x: [] for x in done}
            whole, digest = key, hashlib.sha256(b"%d" % conv)
            done["conv_id"].append(conv)
            done["n_convs"].append(1)
    finish()
    yield pa.RecordBatch.from_pydict(done, pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))


class TernaryTree:
    """Sequences of numbers: each node holds one, with smaller and larger ones beside it and what follows below it.

    Node 0 is the empty sequence. A node is always newer than the one it follows.
    """

    def __init__(self):
        self.value, self.less, self.more, self.below, self.above = [-1], [0], [0], [0], [-1]

    def insert(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence from the first to the last, made where they don't exist yet."""
        value, less, more, below = self.value, self.less, self.more, self.below
        path, at = [0], 0
        for x in sequence:
            links, holder, node = below, at, below[at]
            while node and value[node] != x:
                links, holder = (less if x < value[node] else more), node
                node = links[holder]
            if not node:
                node = links[holder] = len(value)
                value.append(x)
                for links in (less, more, below):
                    links.append(0)
                self.above.append(at)
            path.append(node)
            at = node
        return path


def middle_first(size: int) -> Iterator[int]:
    """0 to size - 1: the middle one first, then the middles of both halves, and so on."""
    level = [(0, size)] if size else []
    while level:
        following = []
        for low, high in level:
            middle = (low + high) // 2
            yield middle
            following += [x for x in ((low, middle), (middle + 1, high)) if x[0] < x[1]]
        level = following


def _sequences(paths: pa.ListArray) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Conversations as sequences of numbers that sort like their turns, the bytes of all turns, and where each conversation's begin."""
    starts = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy(zero_copy_only=False))])
    turns = paths.flatten()
    codes = turns.field("turn").dictionary_encode()
    dictionary = codes.dictionary.to_pylist()
    rank = np.empty(len(dictionary), np.int64)
    rank[sorted(range(len(dictionary)), key=dictionary.__getitem__)] = np.arange(len(dictionary))
    numbers = rank[codes.indices.to_numpy()].tolist()
    return [numbers[a:b] for a, b in zip(starts[:-1], starts[1:])], turns.field("bytes").to_numpy(), starts


def _shard_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """All nodes of a shard, with this shard's share of their sums.

    ``edges`` holds the last conversation of the shard before and the first one of the shard after. Nodes that these have in
    common with this shard's get a key, by which the shares are added up.
    """
    convs, paths, counts, digests = (rows.column(x).combine_chunks() for x in ("conv_id", "path", "n_convs", "ends_sha256"))
    sequences, turn_bytes, starts = _sequences(paths)
    order = sorted(range(len(sequences)), key=sequences.__getitem__)
    tree, ends, weight, routes = TernaryTree(), {}, [0], {}
    for i in middle_first(len(order)):
        own, known = order[i], len(tree.value)
        path = routes[i] = tree.insert(sequences[own])
        ends[path[-1]] = own
        weight += turn_bytes[starts[own]:starts[own + 1]][len(path) - 1 - (len(tree.value) - known):].tolist()
        if 0 < i < len(order) - 1:
            del routes[i]

    size, above = len(tree.value), tree.above
    keys: list[bytes | None] = [None] * size
    is_new, ended = [1] * size, None  # nodes of earlier shards aren't new; an end that the next shard continues is none
    for i, side in ((0, "before"), (len(order) - 1, "after")):
        own = [x["turn"] for x in paths[order[i]].as_py()]
        other = edges.column(side)[0].as_py()
        common = _alike(own, [x["turn"] for x in other or ()])
        digest = hashlib.md5()
        for depth, node in enumerate(routes[i][:common + 1]):
            digest.update(own[depth - 1] if depth else b"")
            keys[node] = digest.digest()
            if side == "before" and other is not None:
                is_new[node] = 0
        if side == "after" and other is not None and common == len(own):
            ended = routes[i][-1]

    members, smallest, depth = [0] * size, [None] * size, [0] * size
    for node, own in ends.items():
        members[node], smallest[node] = counts[own].as_py(), convs[own].as_py()
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    has_below = set(above)
    for node in range(size - 1, -1, -1):  # all below a node are newer, so their sums are complete
        leaves[node] += node not in has_below and node != ended
        saved[node] += (members[node] - is_new[node]) * weight[node]
        if node:
            up = above[node]
            members[up] += members[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += is_new[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
    for node in range(1, size):
        depth[node] = depth[above[node]] + 1
    return pa.table({
        "conv_id": pa.array(smallest, pa.int64()), "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([None, *(None if keys[x] else smallest[x] for x in above[1:])], pa.int64()),
        "n_convs": pa.array(members, pa.int64()), "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([digests[ends[x]].as_py() if x in ends else None for x in range(size)], pa.string()),
        "node": pa.array(keys, pa.binary()), "parent": pa.array([None, *(keys[x] for x in above[1:])], pa.binary())})


def _alike(turns: list[bytes], others: list[bytes]) -> int:
    """How many turns two conversations have in common from the start."""
    return next((i for i, (a, b) in enumerate(zip(turns, others)) if a != b), min(len(turns), len(others)))
