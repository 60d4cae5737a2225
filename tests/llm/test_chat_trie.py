"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from kerbside.llm import chat_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Every node of {conv_id: ((role, text), ...)}, as tuples of the result's columns."""
    nodes, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])

    def total(node, value):
        return value(node) + sum(total(child, value) for child in below[node])

    def saved(node):
        return (len(nodes[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    return sorted((min(convs), len(node), min(nodes[node[:-1]]) if node else -1, len(convs), len(below[node]),
                   total(node, lambda x: not below[x]), total(node, saved), hashlib.sha256(",".join(
                       str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, convs in list(nodes.items()))


def found(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect())


@pytest.mark.parametrize("proved", [True, False])
def test_trie_equals_brute_force(spark, monkeypatch, proved):
    if not proved:  # a sketch so full that it proves nothing
        monkeypatch.setattr(chat_trie.Screen, "single", lambda self, nodes: chat_trie.np.zeros(len(nodes), bool))
    rng = random.Random(3)
    # Made-up turns, few enough to make many conversations start alike.
    made_up = [("user", "a b"), ("user", "a  b c"), ("assistant", ""), ("", "user a"), ("assistant", "one\ntwo")]
    chats = {k: tuple(rng.choice(made_up) for _ in range(rng.choice([0, 1, 2, 3, 9]))) for k in range(200)}
    chats |= {k: chats[7] + (("user", "more"),) for k in range(200, 260)}
    rows = [(k, t or None, role or None, text or None) for k, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    trie = chat_trie.prefix_trie(spark.createDataFrame([*rows, (None, 0, "user", "x")], TURNS).repartition(4), spark.createDataFrame(
        [(k,) for k in chats] * 2, "conv_id long"))
    assert found(trie) == brute_force(chats)


def test_no_turns(spark):
    none, some = spark.createDataFrame([], TURNS), spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert found(chat_trie.prefix_trie(none)) == []
    assert found(chat_trie.prefix_trie(none, some)) == brute_force({4: (), 5: ()})


def test_sketch_never_calls_a_repeated_digest_single(spark):
    digests = [hashlib.blake2b(str(k % 4000).encode(), digest_size=16).digest() for k in range(5000)]
    table = spark.createDataFrame([(x,) for x in digests], "node binary").repartition(5)
    single = chat_trie.screen(table).single(chat_trie.pa.array(digests))
    assert not single[:1000].any() and single[1000:4000].mean() > 0.8
