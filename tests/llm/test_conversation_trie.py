"""Beginnings of conversations against counting them one by one."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from reviewhouse.llm.conversation_trie import DoubleArray, first_turns, later_turns, prefix_nodes, turn_paths


def _nodes(conversations):
    """What ``prefix_nodes`` returns for conv_ids and their lists of (role, text), counted one by one."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns) == depth))
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] += sum(saved[n] for n in below[node])
    ends = lambda found: hashlib.sha256(",".join(str(i) for i, end in sorted(found) if end).encode()).hexdigest()
    return sorted((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found), len(below[node]),
                   leaves[node], saved[node], ends(found)) for node, found in members.items())


@pytest.mark.parametrize("shard_bytes", [0, 150, 10**7])
def test_nodes_equal_counting(spark, shard_bytes):
    rng = random.Random(shard_bytes)
    hot = ("user", "héllo")  # made-up turns
    rows, conversations = [], []
    for conv_id in range(200):
        turns = [hot] * (conv_id % 3 > 0) + [(rng.choice("ua"), rng.choice("abé") * rng.randint(0, 2)) for _ in range(rng.randint(1, 6))]
        turns = turns if conv_id % 4 else [hot, ("a", "b")]  # a quarter are copies
        conversations.append((conv_id, turns))
        rows += [(conv_id, at, role, text, "x") for at, (role, text) in enumerate(turns)]
    conversations.append((500, [("", ""), ("", "t"), ("u", "")]))
    rows += [(500, None, None, None, "x"), (500, 0, None, "t", "x"), (500, 1, "u", None, "x"), (None, 0, "u", "t", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    assert sorted(map(tuple, prefix_nodes(turn_paths(table), shard_bytes).collect()), key=str) == sorted(_nodes(conversations), key=str)


def test_paths_without_turns(spark):
    paths = spark.createDataFrame([(4, b""), (2, None)], "conv_id long, path binary")
    assert [tuple(r) for r in prefix_nodes(paths).collect()] == _nodes([(4, []), (2, [])])
    assert prefix_nodes(paths.limit(0)).count() == 0


def test_paths_can_be_cut_between_turns(spark):
    table = spark.createDataFrame([(1, i, "u", str(i)) for i in range(5)], "conv_id long, turn long, role string, text string")
    whole = turn_paths(table)
    for n in (0, 2, 5, 9):
        n_turns = spark.range(1).selectExpr(f"{n}L AS n")
        start, end = whole.join(n_turns).select(first_turns(whole.path, n_turns.n), later_turns(whole.path, n_turns.n)).first()
        assert start == turn_paths(table.where(f"turn < {n}")).first().path if n else start == b""
        assert start + end == whole.first().path


def test_double_arrays_hold_exactly_their_paths():
    rng = random.Random(1)
    for turns in (3, 40, 2000):
        paths = sorted({tuple(rng.randrange(turns) for _ in range(rng.randint(0, 6))) for _ in range(800)})
        trie = DoubleArray([np.array(p, np.int64) for p in paths])
        known = {p[:d] for p in paths for d in range(len(p) + 1)}
        assert len(set(trie.slots.tolist())) == len(known)
        for path in paths + [tuple(rng.randrange(turns + 5) for _ in range(3)) for _ in range(300)]:
            at = np.array([0])
            for depth, turn in enumerate(path, 1):
                at = trie.step(at, np.array([turn]))
                assert (at[0] >= 0) == (path[:depth] in known)
                if at[0] < 0:
                    break
        assert len(trie.check) < 4 * len(known) + turns
