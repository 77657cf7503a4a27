"""Shared starts of conversations against a plain dictionary of tuples. All
turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from tillroll.llm.prefix_tree import Node, encode_turns, shared_prefixes

TURNS = "conv_id long, turn int, role string, text string, code string, words string"


def turn(conv, number, role, text):
    return conv, number, role, text, "clashing", "clashing"


def expected(turns):
    """Rows by (conv_id, depth), straight from their definition."""
    convs = defaultdict(list)
    for conv, number, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((number is not None, number or 0, role or "", text or ""))
    convs = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in convs.items()}
    starts = {own[:depth] for own in convs.values() for depth in range(len(own) + 1)}
    members = {start: sorted(c for c, own in convs.items() if own[: len(start)] == start) for start in starts}
    rows = set()
    for start in starts:
        below = [other for other in starts if other[: len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        leaves = [leaf for leaf in below if not any(o != leaf and o[: len(leaf)] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(c) for c in members[start] if convs[c] == start)
        parent = members[start[:-1]][0] if start else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((members[start][0], len(start), parent, len(members[start]), len(children), len(leaves), saved, digest))
    return rows


def test_nodes_of_every_size_keep_their_keys():
    rng = random.Random(1)
    keys = [bytes([i]) for i in range(256)] + [b"\x07" + rng.randbytes(rng.randint(1, 6)) for _ in range(500)]
    keys = list(dict.fromkeys([*keys, b"", b"\x07\x01\x02\x03\x04", b"\x07\x01\x02"]))
    rng.shuffle(keys)
    root = Node(b"")
    for key in keys:
        root.insert(key, (key,))
    for key in keys:
        node, at = root, 0
        while at + len(node.path) < len(key):
            at += len(node.path) + 1
            node = node.branch(key[at - 1])
        assert node.end == (key,)


def test_starts_match_their_definition(spark):
    rng = random.Random(2)
    turns = [turn(c, n, rng.choice("ab"), rng.choice(["x", "two words"])) for c in range(60) for n in range(rng.randint(1, 5))]
    turns += [turn(c, n, "a", f"the same {n}") for c in range(100, 220) for n in range(3)]  # a large group of copies
    turns += [turn(300, n, "a", "x") for n in range(400)]  # far longer than the rest
    turns += [turn(-5, None, None, None), turn(-5, 1, "a", None), turn(-5, 1, "a", None), turn(None, 1, "a", "x")]
    table = encode_turns(spark.createDataFrame(turns, TURNS).repartition(5))
    for tree_bytes in (100, 1 << 24):
        rows = [tuple(r) for r in shared_prefixes(table, tree_bytes).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == expected(turns)


def test_conversations_without_turns(spark):
    bare = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<struct<turn int, code string, words int>>")
    assert [tuple(r) for r in shared_prefixes(bare).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]
    assert shared_prefixes(bare.limit(0)).count() == 0
