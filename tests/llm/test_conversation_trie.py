"""The tree of conversation openings against one built turn by turn; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tallyframe.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def tree(turns, conversations=()):
    """Every node by brute force, as sorted rows in the operator's column order."""
    paths = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "")):
        paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children, rows = defaultdict(list), []
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found, todo = [], [node]
        while todo:
            found.append(todo.pop())
            todo += children[found[-1]]
        return found

    for node, convs in members.items():
        under = below(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def result(spark, turns, conversations=None):
    named = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_nodes(spark.createDataFrame(turns, SCHEMA), named).collect()), key=lambda r: r[:2])


def test_nodes_match_brute_force(spark):
    draw, turns = random.Random(4), []
    for conv in draw.sample(range(-50, 5000), 120):
        length = draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 40])
        turns += [(conv, i, draw.choice(["user", "assistant"]) if i > 6 else "user", "yes" if i % 5 else draw.choice(["a", "bb", "ñç"]))
                  for i in range(length)]
    draw.shuffle(turns)
    assert result(spark, turns) == tree(turns)


def test_missing_values_and_repeated_rows(spark):
    turns = [(5, None, None, None), (5, 2, "user", None), (6, None, "", ""), (6, 1, "user", ""), (7, 4, "ab", "c"),
             (8, 4, "a", "bc"), (20, 1, "user", "again"), (20, 1, "user", "again"), (21, 0, "user", "again")]
    ids = [5, 30, 31, 31]
    assert result(spark, turns, ids) == tree(turns, ids)


def test_very_long_conversations(spark):
    turns = [(c, i, "user", f"turn {i}") for c in (3, 9, 12) for i in range(9000 if c < 12 else 8200)]
    nodes = {r[1]: r for r in result(spark, turns)}
    assert len(nodes) == 9001
    last = len("turn 8999")
    assert nodes[9000] == (3, 9000, 3, 2, 0, 1, last, hashlib.sha256(b"3,9").hexdigest())
    assert nodes[8201][2:7] == (3, 2, 1, 1, 800 * last)
    assert nodes[8200][2:] == (3, 3, 1, 1, 802 * last, hashlib.sha256(b"12").hexdigest())


def test_tables_without_turns(spark):
    assert result(spark, []) == []
    assert result(spark, [], [4, 2]) == tree([], [4, 2])


def test_other_columns_do_not_matter(spark):
    rows = [(i, 0, "user", "hello", i, i, i) for i in range(3)]
    turns = spark.createDataFrame(rows, SCHEMA + ", block int, place int, id int")
    assert [r.n_convs for r in prefix_nodes(turns).collect()] == [3, 3]
