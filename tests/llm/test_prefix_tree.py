"""The prefix tree against one built from plain dictionaries, on small conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from storeline.llm.prefix_tree import TernaryTree, middle_first, prefix_tree

TURNS = "conv_id int, turn int, role string, text string, node int, path int"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, following = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                following[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = following[node]
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * own
    return {(min(own), len(x), min(members[x[:-1]]) if x else None, len(own), len(following[x]), leaves[x], saved[x],
             hashlib.sha256(",".join(map(str, sorted(ends[x]))).encode()).hexdigest()) for x, own in list(members.items())}


@pytest.fixture(scope="module")
def conversations():
    """Openings shared by many, whole conversations repeated, conversations that others continue, and a very long one."""
    rng = random.Random(2)
    found = {i: [(rng.choice("ua"), rng.choice(["", "é", "hello", "why"])) for _ in range(rng.randint(0, 6))] for i in range(300)}
    found |= {i: [("u", "hello"), ("a", "yes")] for i in range(300, 420)}
    found[500] = [("u", "again")] * 3000
    return found


@pytest.mark.parametrize("shard_turns", [250_000, 40])
def test_tree_equals_a_plain_one(spark, conversations, shard_turns):
    rows = [(conv, at, *turn, 0, 0) for conv, turns in conversations.items() for at, turn in enumerate(turns)]
    ids = spark.createDataFrame([(x,) for x in conversations], "conv_id int")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids, shard_turns).collect()
    assert {tuple(x) for x in found} == plain_tree(conversations) and len(found) == len(set(found))


def test_odd_rows(spark):
    rows = [(1, 1, "u", "b"), (1, None, None, "a"), (1, 1, "u", "b"), (2, 0, "", "a"), (None, 0, "u", "x"), (3, None, None, None)]
    turns = spark.createDataFrame([(*x, 0, 0) for x in rows], TURNS)
    want = plain_tree({1: [("", "a"), ("u", "b"), ("u", "b")], 2: [("", "a")], 3: [("", "")]})
    assert {tuple(x) for x in prefix_tree(turns).collect()} == want
    assert prefix_tree(turns.limit(0)).count() == 0


def test_ternary_tree_finds_what_it_holds():
    assert sorted(middle_first(11)) == list(range(11)) and next(middle_first(11)) == 5
    tree, rng = TernaryTree(), random.Random(1)
    sequences = [[rng.randrange(9) for _ in range(rng.randint(0, 5))] for _ in range(200)]
    paths = [tree.insert(x) for x in sequences]
    assert [tree.insert(x) for x in sequences] == paths
    assert [[tree.value[x] for x in path[1:]] for path in paths] == sequences
    assert len(tree.value) == len({tuple(x[:i]) for x in sequences for i in range(len(x) + 1)} | {()})
