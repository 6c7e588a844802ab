"""The prefix trie against plain Python, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from spanlake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    nodes, below, totals = defaultdict(list), defaultdict(list), {}
    for conversation in sorted(conversations):
        turns = conversations[conversation]
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conversation)
    for node in filter(None, nodes):
        below[node[:-1]].append(node)
    found = set()
    for node in sorted(nodes, key=len, reverse=True):
        members = nodes[node]
        leaves = sum(totals[child][0] for child in below[node]) or 1
        saved = sum(totals[child][1] for child in below[node]) + (len(members) - 1) * len(node[-1][1].encode() if node else b"")
        totals[node] = leaves, saved
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        found.add((members[0], len(node), parent, len(members), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def trie(spark, conversations, ids=None):
    rows = [(c, i, *turn, "own") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    rows = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("shard", [1, 5, 100])
def test_trie_equals_plain_python(spark, monkeypatch, shard):
    """Few distinct turns, so that conversations share beginnings; some have no turn, one is cut by every range of rows."""
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    source = random.Random(shard)
    turns = [("user", "hällo"), ("user", ""), ("assistant", "hällo")]
    conversations = {c: source.choices(turns, weights=[8, 1, 1], k=source.choice([0, 1, 2, 5, 9])) for c in range(-5, 60)}
    conversations[7] = conversations[8] = source.choices(turns, k=3000)
    assert trie(spark, conversations, list(conversations)) == plain_trie(conversations)


def test_nulls_and_empty_tables(spark):
    conversations = {1: [(None, None)], 2: [("", "")], None: [("user", "left out")]}
    assert trie(spark, conversations) == plain_trie({1: [("", "")], 2: [("", "")]})
    assert trie(spark, {}) == set()


def test_queue_gives_back_all_items_in_order():
    """Items that go to disk and others that stay in memory, repeated ones among them."""
    source, queue, waiting = random.Random(1), prefix_trie.SpillingQueue(2, limit=50), []
    for step in range(4000):
        if source.random() < 0.6 or not waiting:
            item = (step // 100 + source.randint(0, 40), source.randint(0, 2))
            queue.push(item)
            waiting.append(item)
        else:
            assert queue.first() == min(waiting)
            waiting.remove(queue.pop())
    assert [queue.pop() for _ in range(len(waiting))] == sorted(waiting)
    assert queue.first() is None
