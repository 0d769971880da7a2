"""The trie against a plain one built prefix by prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitwall.llm import conversation_trie as ct
from pitwall.llm.tables import SharedTables

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(turns: list[tuple], ids: list[int]) -> tuple[set, set]:
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for conv, said in sequences.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    nodes = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        children = sum(len(p) == len(prefix) + 1 for p in below)
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(convs), len(prefix), parent, len(convs), children, leaves, saved))
    return nodes, {(c, min(members[said]), len(said)) for c, said in sequences.items()}


def odd_turns() -> list[tuple]:
    """Made-up turns: long and short conversations, common openings, nulls, ties and repeated rows."""
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            same = rng.random() < 0.9
            rows.append((conv, turn, "user" if turn % 2 else "assistant", "hello é🎉" * (turn % 3) if same else str(conv % 4), "x"))
    return rows + rows[:4] + [(70, None, None, None, None), (70, 1, "user", None, None), (71, None, "", "", "x"), (72, 3, "b", "t", "x"),
                              (72, 3, "a", "t", "x"), (None, 1, "user", "lost", "x"), (73, None, "user", "word " * 50_000, "x"), (-5, 1, "user", "", "x")]


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_equals_plain_one(spark, band):
    turns, silent = odd_turns(), [80, 81, 3]
    trie = ct.prefix_trie(spark.createDataFrame(turns, SCHEMA), SharedTables(spark), spark.createDataFrame([(i,) for i in silent], "conv_id long"), band=band)
    nodes, ends = plain_trie(turns, silent)
    found = [tuple(r) for r in trie.nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == nodes
    assert {tuple(r) for r in trie.ends.collect()} == ends


def test_members_are_hashed_in_numeric_order(spark):
    ids = [5, 40, 300, 70_000, 1_000_000, 9]
    ends = spark.createDataFrame([(i, 5, 2) for i in ids] + [(7, 7, 2), (8, 7, 3)], "conv_id long, node long, depth long")
    found = {(r["node"], r["depth"]): r["members_sha256"] for r in ct.digest_of_ends(ends).collect()}
    expected = {(5, 2): sorted(ids), (7, 2): [7], (7, 3): [8]}
    assert found == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in expected.items()}


def test_no_conversations(spark):
    trie = ct.prefix_trie(spark.createDataFrame([], SCHEMA), SharedTables(spark))
    assert trie.nodes.count() == trie.ends.count() == ct.digest_of_ends(trie.ends).count() == 0
