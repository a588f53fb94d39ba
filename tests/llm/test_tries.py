"""The prefix trie against one built node by node.  All chat turns are made up for the tests."""

import random
from collections import defaultdict

from epiclime.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(rows, ids):
    """Per node, by its conversations' smallest id and depth: all columns and the ends."""
    said = {c: [] for c in ids}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    inner, out = {n[:-1] for n in members if n}, {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (
            parent, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            [c for c in convs if len(said[c]) == len(node)])
    return out


def found(nodes, ends):
    of = defaultdict(list)
    for r in ends.collect():
        of[r.node].append(r.conv_id)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(of[r.node]))
            for r in nodes.collect()}


def test_trie_equals_one_built_node_by_node(spark):
    rng = random.Random(3)
    texts = [None, "", "é", "yes", "no, thanks", "x" * 3000]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts)) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", "the same") for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "user", f"turn {t}") for t in range(150)] + [(201, None, "user", "first"), (201, 0, "user", "then")]
    rows += [(202, 1, "user", "twice")] * 2
    ids = {r[0] for r in rows} | {300, 301}
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'z' AS node", "0 AS depth", "1 AS size", "2 AS a")
    assert found(*prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))) == expected(rows, ids)


def test_odd_tables(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
    nodes, ends = prefix_trie(spark.createDataFrame([(None, 1, "user", "lost"), (4, 1, None, None)], TURNS))
    assert found(nodes, ends) == {(4, 0): (None, 1, 1, 1, 0, []), (4, 1): (4, 1, 0, 1, 0, [4])}
