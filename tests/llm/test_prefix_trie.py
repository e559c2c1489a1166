"""The prefix trie against plain counting, over several shards, with hot and odd conversations. All turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tipoff.llm.prefix_trie import DoubleArray, joined_digests, prefix_trie


def plain_nodes(told: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for c in sorted(told):
        for d in range(len(told[c]) + 1):
            members[tuple(told[c][:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return {(c[0], len(p)): (members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p]) for p, c in members.items()}


@pytest.fixture
def shards(spark):
    """Several shards also for small tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_double_array():
    choose, paths = random.Random(2), set()
    trie, states = DoubleArray(), {(): 0}
    for depth in range(1, 6):
        new = sorted({(*p, choose.randrange(40)) for p in states if len(p) == depth - 1 for _ in range(choose.choice([0, 1, 1, 2, 9]) + (depth == 1))})
        new.sort(key=lambda p: (states[p[:-1]], p[-1]))
        parent, symbol = np.array([states[p[:-1]] for p in new], np.int64), np.array([p[-1] for p in new], np.int64)
        trie.add_children(parent, symbol)
        states |= dict(zip(new, trie.step(parent, symbol).tolist()))
        paths |= set(new)
    assert len(set(states.values())) == len(states) and min(states.values()) == 0
    for path, state in states.items():
        for symbol in range(40):
            assert int(trie.step(np.array([state]), np.array([symbol]))[0]) == states.get((*path, symbol), -1)


def test_equals_plain_counting(spark, shards):
    choose = random.Random(4)
    told = {c: [(choose.choice("ub"), choose.choice(["hi", "été", ""])) for _ in range(choose.randint(1, 6))] for c in range(300)}
    told |= {c: [("u", "hot")] * 3 for c in range(300, 500)} | {c: [("u", "hot")] * choose.randint(1, 40) for c in range(500, 520)}
    rows = [(c, i, role, text, "x") for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    choose.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    silent = spark.createDataFrame([(1000,), (1001,), (3,), (None,)], "conv_id long")
    trie = prefix_trie(turns, silent)
    got = trie.nodes.collect()
    want = plain_nodes(told | {1000: [], 1001: []})
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    ends = defaultdict(list)
    for r in trie.ends.orderBy("conv_id", "depth", "part").collect():
        ends[r.conv_id, r.depth].extend(r.ends)
    by_path = defaultdict(list)
    for c in sorted(told | {1000: [], 1001: []}):
        by_path[tuple(told.get(c, []))].append(c)
    assert sorted(ends.values()) == sorted(by_path.values())
    assert joined_digests(trie.ends).count() == len(ends)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "", None), (2, 5, "", "a"), (2, 5, "", ""), (None, 0, "u", "lost"), (3, 1, "x", "yz"), (4, 1, "xy", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).nodes.collect()}
    # Turns of conversation 2 share a number, so their contents decide their order; roles and texts never run together.
    assert got.pop((1, 0)) == 4 and got.pop((3, 1)) == got.pop((4, 1)) == 1
    assert got in ({(1, 1): 2, (1, 2): 2}, {(1, 1): 1, (1, 2): 1, (2, 1): 1, (2, 2): 1})
    assert prefix_trie(turns.where("false")).nodes.collect() == []
