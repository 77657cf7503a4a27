"""Conversations that start alike, as a tree of shared turns.

Every turn gets an id of fixed width, so that a conversation is one string of
bytes and conversations that share their first turns share their first bytes.
Sorted by these strings, the conversations are cut into ranges. Every task puts
its range into adaptive radix trees, whose nodes change their layout as they
grow and keep unbranched runs as one path, and reads off how many conversations
share each turn; depths inside a turn's id are skipped. Turns on the edge of a
range, which other ranges may share, are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged

WIDTH = 16  # bytes of a turn's id
IDS_PER_BLOCK = 100_000


class Node:
    """Node of an adaptive radix tree: a path of bytes, then branches by byte.

    Up to 16 branches are searched by their key. Up to 48 have their place
    looked up in a table of all bytes; beyond that each byte has its own place.
    """

    __slots__ = ("path", "keys", "branches", "end")

    def __init__(self, path: bytes, end: tuple | None = None):
        self.path, self.end = path, end
        self.keys, self.branches = bytearray(), []

    def branch(self, byte: int) -> Node | None:
        if len(self.branches) == 256:
            return self.branches[byte]
        place = self.keys.find(byte) if len(self.branches) <= 16 else self.keys[byte] - 1
        return self.branches[place] if place >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        """Add a branch for a byte that has none."""
        if len(self.branches) == 256:
            self.branches[byte] = node
            return
        self.branches.append(node)
        if len(self.branches) <= 16:
            self.keys.append(byte)
            return
        if len(self.branches) == 17:
            places = bytearray(256)
            for place, key in enumerate(self.keys):
                places[key] = place + 1
            self.keys = places
        self.keys[byte] = len(self.branches)
        if len(self.branches) > 48:
            self.branches = [self.branches[place - 1] if place else None for place in self.keys]

    def insert(self, key: bytes, end: tuple) -> None:
        """Store ``end`` under a key that isn't in the tree yet."""
        node, at = self, 0
        while True:
            shared = len(node.path)
            if not key.startswith(node.path, at):
                shared = len(commonprefix([node.path, key[at : at + shared]]))
                below = Node(node.path[shared + 1 :], node.end)
                below.keys, below.branches = node.keys, node.branches
                byte, node.path, node.end, node.keys, node.branches = node.path[shared], node.path[:shared], None, bytearray(), []
                node.add(byte, below)
            at += shared
            if at == len(key):
                node.end = end
                return
            below = node.branch(key[at])
            if below is None:
                node.add(key[at], Node(key[at + 1 :], end))
                return
            node, at = below, at + 1


def _prefix_ids(key: bytes) -> list[bytes]:
    """Id of the turns up to each depth of ``key``, from none on."""
    running = hashlib.sha256()
    ids = [running.digest()[:WIDTH]]
    for at in range(0, len(key), WIDTH):
        running.update(key[at : at + WIDTH])
        ids.append(running.copy().digest()[:WIDTH])
    return ids


NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
ROW = [*NODE, "words", "tree", "id", "parent_id"]
ROW_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, words long, tree long, id binary, parent_id binary"
)


def tree_rows(sequences: list[tuple], tree: int) -> list[tuple]:
    """Shared turns of sorted distinct sequences, as rows of ``ROW``.

    A sequence is ``(key, conv_id, n_convs, ends_sha256, words by turn)``. Turns
    of the first or last sequence can go on in another tree: they have an
    ``id``, and their sums leave out children that have one too. Their other
    children name them in ``parent_id``.
    """
    root = Node(b"")
    for number, (key, *end) in enumerate(sequences):
        root.insert(key, (number, *end))
    first, last = _prefix_ids(sequences[0][0]), _prefix_ids(sequences[-1][0])
    nodes = [(root, -1, -1, 0)]  # node, place of the one above, bytes above, bytes to its end
    for place, (node, _, _, stop) in enumerate(nodes):
        nodes.extend((below, place, stop, stop + 1 + len(below.path)) for below in node.branches if below)
    parts: list[list[tuple]] = [[] for _ in nodes]  # what hangs below each node
    rows = []
    for place in range(len(nodes) - 1, -1, -1):
        node, above, start, stop = nodes[place]
        below = parts[place]
        number, conv, n, ends, words = node.end or (None, None, 0, None, None)
        low, high = (number, number) if node.end else (below[0][0], below[0][1])
        for part in below:
            low, high, n = min(low, part[0]), max(high, part[1]), n + part[3]
            conv = part[2] if conv is None else min(conv, part[2])
            words = part[4] if words is None else words
        children = [child for part in below for child in part[5]]
        for depth in range(stop // WIDTH, start // WIDTH, -1):
            at_edge = first if low == 0 else last if high == len(sequences) - 1 else None
            own = at_edge and at_edge[depth]
            inner = [child for child in children if child[10] is None]
            for child in children:
                rows.append((*child[:2], None if own else conv, *child[3:11], own if child[10] is None else child[11]))
            spent = int(words[depth - 1]) if depth else 0
            leaves = sum(child[5] for child in inner) or int(not (own or children))
            saved = sum(child[6] for child in inner) + (0 if own else (n - 1) * spent)
            ended = ends if depth * WIDTH == stop else None
            parent = at_edge[depth - 1] if own and depth else None
            children = [(conv, depth, None, n, len(inner), leaves, saved, ended, spent, tree, own, parent)]
        if above >= 0:
            parts[above].append((low, high, conv, n, words, children))
        parts[place] = []
    return rows + children


def _trees(tree_bytes: int):
    """Puts a range of conversations into trees of about ``tree_bytes`` of keys.
    Blocks of equal conversations become one sequence first."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (row for batch in batches for row in zip(*(batch[c] for c in ("key", "conv_id", "n", "ids", "words")), strict=True))
        tree, held, sequences = TaskContext.get().partitionId() << 32, 0, []
        for key, same in groupby(blocks, itemgetter(0)):
            if held >= tree_bytes:
                yield pd.DataFrame(tree_rows(sequences, tree), columns=ROW, dtype=object)
                tree, held, sequences = tree + 1, 0, []
            ends, conv, total = hashlib.sha256(), None, 0
            for _, smallest, n, ids, words in same:
                ends.update(f"{',' if total else ''}{ids}".encode())
                conv, total = smallest if conv is None else conv, total + n
            sequences.append((bytes(key), int(conv), int(total), ends.hexdigest(), words))
            held += len(key) + WIDTH
        if sequences:
            yield pd.DataFrame(tree_rows(sequences, tree), columns=ROW, dtype=object)

    return rows


def _rolled_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds turns at the edges to the turns before them, deepest first."""
    waiting: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = []
        for row in batch[ROW].astype(object).itertuples(index=False):
            children, leaves, saved = waiting.pop(row.id, (0, 0, 0))
            children, leaves = children + row.n_children, leaves + row.n_leaves
            saved, leaves = saved + row.saved_tokens + (row.n_convs - 1) * row.words, leaves or 1
            if row.depth:
                before = waiting.get(row.parent_id, (0, 0, 0))
                waiting[row.parent_id] = [before[0] + 1, before[1] + leaves, before[2] + saved]
            rows.append(row._replace(n_children=children, n_leaves=leaves, saved_tokens=saved))
        yield pd.DataFrame(rows, columns=ROW, dtype=object)


def encode_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of
    ``(turn, code, words)`` in the order of turns, null first.

    ``code`` stands for role and text, of which null counts as empty. Turns with
    equal numbers are ordered by code, repeated rows stay, and rows without a
    conversation are left out. A conversation has to fit a task's memory, at
    about 50 bytes for each turn whatever its text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    code = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    coded = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), code.alias("code"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"),
    )
    return coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def shared_prefixes(conversations: DataFrame, tree_bytes: int = 1 << 24) -> DataFrame:
    """Every distinct start of a conversation, and what sharing it would save.

    Takes ``conv_id`` (no value twice) and ``turns`` as ``encode_turns`` makes
    them; conversations without turns count too. Returns one row per start:

    - ``conv_id``, the smallest conversation that starts so, and ``depth``, the
      number of its turns, 0 for the empty start that all share
    - ``parent_conv_id``: ``conv_id`` of the start that is one turn shorter
    - ``n_convs``: conversations that start so
    - ``n_children``, ``n_leaves``: starts one turn longer; starts from here on
      that no conversation continues
    - ``saved_tokens``: words that needn't be processed again from here on if
      each start is processed once
    - ``ends_sha256``: SHA-256 of the conversations that end here (ascending,
      joined by commas)

    No conversations give no rows. One task adds up the edges of all ranges: two
    conversations for each tree, which holds ``tree_bytes`` of codes.
    """
    key = F.unhex(F.array_join("turns.code", ""))
    rows = conversations.select("conv_id", key.alias("key"), F.col("turns.words").alias("words"))
    blocks = rows.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.first("words").alias("words"),
    )
    ranges = staged(blocks, "conversations").repartitionByRange("key").sortWithinPartitions("key", "block")
    found = staged(ranges.mapInPandas(_trees(tree_bytes), ROW_SCHEMA), "prefixes")

    edges = found.where("id IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "parent_conv_id", "ends_sha256", "words", "tree", "parent_id")]
    merged = edges.groupBy("id").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    top = staged(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInPandas(_rolled_up, ROW_SCHEMA), "edges")
    owners = top.select(F.col("id").alias("of"), F.col("conv_id").alias("owner"))
    # Children are matched within their tree, so that a turn shared by very many is spread.
    local = edges.select(F.col("tree").alias("in"), "id").join(owners, F.col("id") == F.col("of")).select("in", "of", "owner")
    inner = found.where("id IS NULL")
    hanging = inner.where("parent_id IS NOT NULL").join(local, (F.col("tree") == F.col("in")) & (F.col("parent_id") == F.col("of")))
    hanging = hanging.unionByName(top.join(owners, F.col("parent_id") == F.col("of"), "left"), allowMissingColumns=True)
    whole = inner.where("parent_id IS NULL").select(*NODE)
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return whole.union(hanging.withColumn("parent_conv_id", F.col("owner")).select(*NODE)).select(*NODE[:-1], ends)
