"""The trie of conversation beginnings against plain dictionaries, on made-up turns."""

import hashlib
import random

from crease.llm.contraction import subtree_totals
from crease.llm.prefixes import member_digests, prefix_trie


def test_trie_matches_dictionaries(spark):
    generator = random.Random(5)
    turns = [(c, t, "user" if t % 2 else None, generator.choice(["a", "bb", None, ""]) if t < 3 else str(t % 3))
             for c in range(-2, 60) for t in range(generator.choice([1, 2, 4]) if c else 30)]
    turns += [(70, None, "user", "first"), (70, 0, "user", "x" * 200000), (71, 1, "a", "b"), (71, 1, "a", "b")]
    rows = spark.createDataFrame([(*turn, 9, 9) for turn in turns], "conv_id long, turn long, role string, text string, depth int, node int")
    ids = spark.createDataFrame([(99,), (5,), (98,)], "conv_id long")
    said = {98: (), 99: ()}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[conv] = (*said.get(conv, ()), (role or "", text or ""))
    members, children = {}, {}
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members.setdefault(said[conv][:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(n for n, _ in below) or 1, own + sum(chars for _, chars in below)

    want = {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), *totals(node))
            for node, m in members.items()}
    trie = prefix_trie(rows, ids)
    assert {tuple(r) for r in trie.nodes.collect()} == want
    ends = {}
    for conv in sorted(said):
        ends.setdefault((min(members[said[conv]]), len(said[conv])), []).append(str(conv))
    assert {tuple(r) for r in member_digests(trie.ends).collect()} == {
        (*node, hashlib.sha256(",".join(convs).encode()).hexdigest()) for node, convs in ends.items()}


def test_rows_without_a_conversation_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 0, "user", "a"), (4, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    trie = prefix_trie(rows)
    assert {tuple(r) for r in trie.nodes.collect()} == {(None, 0, None, 2, 1, 1, 1), (None, 1, None, 2, 0, 1, 1)}
    assert [r["conv_id"] for r in member_digests(trie.ends).collect()] == [None]
    assert prefix_trie(rows.limit(0)).nodes.count() == 0


def test_totals_of_a_deep_chain_with_side_branches(spark):
    parents = {i: i - 1 if i % 3 else max(i - 5, 0) for i in range(1, 120)}
    tree = spark.createDataFrame([(0, None, 1)] + [(i, p, i) for i, p in parents.items()], "node long, parent long, weight long")
    want = {i: i or 1 for i in range(120)}
    for node in sorted(parents, reverse=True):
        want[parents[node]] += want[node]
    assert {r["node"]: r["weight"] for r in subtree_totals(tree, ["weight"]).collect()} == want
