import hashlib
import random
from collections import defaultdict

import pytest

from churnlens.llm.prefix_trie import prefix_nodes

TURNS = "conv_id long, turn int, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def every_node(conversations):
    """Brute force over all beginnings of {conv_id: [(role, text), ...]}."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container_strings", [1, 7, 5000])
def test_nodes_equal_brute_force(spark, container_strings):
    # Made-up turns of few kinds, so that beginnings, whole conversations and ends coincide.
    rng = random.Random(5)
    conversations = {i * 977: [(rng.choice(["user", "assistant"]), rng.choice(["", "ä", "no"]))
                               for _ in range(rng.randrange(5))] for i in range(150)}
    common = [("user", "hello")] * 3
    conversations |= {i: common + t[:2] for i, t in enumerate(list(conversations.values())[:60], 1)}
    conversations |= {i + 200_000: common for i in range(40)}
    rows = [(i, k, *t) for i, turns in conversations.items() for k, t in enumerate(turns)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_nodes(spark.createDataFrame(rows, TURNS), members, container_strings).select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == every_node(conversations)


def test_odd_conversations(spark):
    # Made-up rows: nulls in every column, a repeated turn, a text of a megabyte, columns of the operator's own names.
    rows = [(1, None, None, None), (1, 0, "user", "x" * 1_000_000), (2, 0, "", ""), (2, 1, "user", "x" * 1_000_000),
            (3, 0, "user", "hi"), (3, 0, "user", "hi"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], TURNS + ", depth int, head int")
    found = {tuple(r) for r in prefix_nodes(turns).select(*COLUMNS).collect()}
    long = ("user", "x" * 1_000_000)
    assert found == every_node({1: [("", ""), long], 2: [("", ""), long], 3: [("user", "hi")] * 2})
    assert prefix_nodes(turns.limit(0)).count() == 0
