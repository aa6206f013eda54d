import hashlib
import random

import numpy as np
import pytest

from careerscope.llm.turn_trie import DoubleArrayTrie, dense_ids, prefix_nodes

TURNS = "conv_id bigint, turn bigint, role string, text string, ends string"


def _plain(conversations):
    """All nodes by comparing every prefix; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for p, ids in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = sorted(c for c in ids if len(conversations[c]) == len(p))
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[:-1] == q for r in below)]
        rows.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids),
                  sum(len(q) == len(p) + 1 for q in below), len(leaves),
                  sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def _found(spark, conversations, shard_turns):
    rows = [(c, i, role, text, "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = [tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, TURNS), ids, shard_turns).collect()]
    assert len(found) == len(set(found))
    return set(found)


# All turns here are made up for the tests.
@pytest.mark.parametrize("shard_turns", [15, 2_000_000])
def test_nodes_equal_all_prefixes(spark, shard_turns):
    rng = random.Random(7)
    made = {}
    for c in range(160):
        start = made.get(rng.randrange(max(1, c)), [])[:rng.randrange(6)] if c % 3 else []
        made[c] = start + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "é", "", f"t{rng.randrange(30)}"]))
                           for _ in range(rng.randrange(5))]
    made |= {200 + c: made[5] for c in range(60)}  # equal conversations
    made[300] = [("user", "again")] * 300
    made[301] = made[300][:250] + [("user", "other")]
    assert _found(spark, made, shard_turns) == _plain(made)


def test_null_turns_and_empty_tables(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "b", ""), (2, 5, "", "", ""), (None, 1, "user", "x", "")]
    found = {tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == _plain({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []


def test_repeated_turn_numbers_take_one_order(spark):
    rows = [(c, 1, "user", t, "") for c, order in ((1, "ab"), (2, "ba")) for t in order]
    found = prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(r.n_convs for r in found) == [2, 2, 2]


def test_double_array_holds_exactly_its_sequences():
    rng = np.random.default_rng(2)
    keys = [bytes([k]) * 16 for k in range(40)]
    rows = sorted({b"".join(keys[k] for k in rng.integers(0, 40, rng.integers(0, 6))) for _ in range(3000)})
    turns, starts = dense_ids(rows)
    trie = DoubleArrayTrie(turns, starts)
    nodes = {r[:16 * d] for r in rows for d in range(len(r) // 16 + 1)}
    assert (trie.check >= 0).sum() == len(nodes)
    number = {rows[i][16 * d:16 * d + 16]: turns[starts[i] + d] for i in range(len(rows)) for d in range(len(rows[i]) // 16)}
    for row in rows[::50]:
        at = np.zeros(1, np.int64)
        for d in range(len(row) // 16 + 1):
            for key in keys:
                to = trie.follow(at, np.array([number[key]]))
                assert (to[0] >= 0) == (row[:16 * d] + key in nodes)
            if d < len(row) // 16:
                at = trie.follow(at, np.array([number[row[16 * d:16 * d + 16]]]))
