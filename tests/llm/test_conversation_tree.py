"""The conversation tree against brute force over small made-up conversations."""

import hashlib
import random

import pytest

from emporia.llm import conversation_tree as tree


def _brute(conversations):
    """``conversations`` maps conv_id to its turns as (role, text) pairs."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [4096, 3])
def test_equals_brute_force(spark, monkeypatch, shard):
    """With small shards most nodes are put together from several of them."""
    monkeypatch.setattr(tree, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(4)
    turns = [(role, text) for role in ("user", "") for text in ("hi", "é", "", "what?")]
    conversations = {i * 7 % 101: [rng.choice(turns[:3]) for _ in range(rng.choice([1, 2, 3, 6]))] for i in range(60)}
    conversations |= {200 + i: [turns[0]] * 3 for i in range(15)} | {300: [], 301: [], 302: turns * 9, -5: turns * 9}
    rows = [(c, n, role or None, text or None, "clash") for c, own in conversations.items() for n, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    rows = [(c, n or None, *more) for c, n, *more in rows] + [(None, 1, "user", "nobody's", "clash")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    got = tree.conversation_tree(table, spark.createDataFrame([(300,), (301,), (200,), (None,)], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == _brute(conversations)


def test_rows_that_repeat_a_turn_number_keep_all_their_texts(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "b")]
    got = tree.conversation_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_bytes) for r in got) == [(1, 0, 2, 3), (1, 1, 2, 3), (1, 2, 2, 2), (1, 3, 2, 1)]


def test_a_long_conversation_and_none(spark):
    table = spark.range(6000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "string(id div 2) as text")
    got = tree.conversation_tree(table)
    assert got.count() == 3001 and got.agg({"saved_bytes": "max"}).first()[0] == sum(len(str(i)) for i in range(3000))
    assert tree.conversation_tree(table.limit(0)).count() == 0
