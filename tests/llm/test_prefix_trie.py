"""The prefix trie against a plain one. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tablewatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_trie(rows, members=()):
    """The same nodes from Python dictionaries."""
    turns = {c: [] for c in members}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for c, *rest in sorted((r for r in rows if r[0] is not None), key=order):
        turns.setdefault(c, []).append((rest[1] or "", rest[2] or ""))
    nodes = {}
    for c, path in turns.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(c)
    children = {p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes) for p in nodes}
    out = set()
    for path, found in nodes.items():
        below = [q for q in nodes if q[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in found if len(turns[c]) == len(path))))
        out.add((min(found), len(path), min(nodes[path[:-1]]) if path else None, len(found), children[path],
                 sum(not children[q] for q in below),
                 sum((len(nodes[q]) - 1) * len(q[-1][1]) for q in below if q),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_trie_matches_a_plain_one(spark):
    rng = random.Random(4)
    rows = []
    for c in rng.sample(range(-50, 20_000), 70):
        for turn in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 25])):
            rows.append((c, turn, rng.choice(["user", None]), rng.choice("ab") * rng.choice([1, 1, 1, 3]), "x"))
    rows += [(c, t, "user", "é\U0001F600" * (t + 1), "x") for c in range(30, 5000, 600) for t in range(20)]
    rows += [(7, None, "user", None, None), (7, 3, None, "z", None), (7, 3, None, "z", None), (7, 3, "", "y", None),
             (None, 1, "user", "lost", None)]
    members = [(c,) for c in [7, 99_999, 100_000, None]]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert found(prefix_trie(conversations)) == plain_trie(rows)
    assert found(prefix_trie(conversations, spark.createDataFrame(members, "conv_id int"))) == plain_trie(
        rows, [7, 99_999, 100_000])


def test_trie_of_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
