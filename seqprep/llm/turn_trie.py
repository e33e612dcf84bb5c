"""Prefix trie of conversations: which openings they share, and what storing each once would save.

A node is a sequence of first turns; conversations that start with it are its
members.  Turns are known by digests of role and text, so texts aren't moved.
Conversations are sorted by their turns and cut into shards.  In a shard, turns
get numbers in their order, and sequences go into a ternary search tree, the
median of every range first, which keeps it balanced.  A walk over the tree
sums up its nodes.

Only prefixes of a shard's first and last sequence can go on in another shard.
They are merged in the order of the shards, with the current sequence's nodes
open.  That takes two rows a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqprep.session import job_dir

#: A shard ends after this many turns or conversations; a longer conversation is a shard of its own.
SHARD_SIZE = 1 << 17
KEY_DIGITS = 32
COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``side`` and ``up_side`` tell a shard's first sequence (0) from its last (1).
SHARD_ROWS = (f"conv_id long, depth long, parent_conv_id long, {COUNTS}, shard long, up_side int, side int, path string, sizes array<long>, "
              "members array<long>, first array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<array<long>>")
MERGED_ROWS = f"node long, parent long, conv_id long, depth long, {COUNTS}, shard long, side int"


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (32 hex digits a turn) and ``sizes`` (code points of each text)."""
    def key(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, KEY_DIGITS)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.array_join(F.transform(turns, key), "").alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("long")).alias("sizes"))


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


class TurnTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the root of the trie, before any turn."""

    def __init__(self):
        self.turn, self.size, self.members, self.first, self.ends = [-1], [0], [0], [None], [()]
        self.lower, self.higher, self.next = [0], [0], [0]

    def add(self, turns: list[int], sizes: list[int], ids: list[int]) -> None:
        """``ids`` are the conversations with exactly these turns, in ascending order."""
        node = 0
        self._count(0, ids)
        for turn, size in zip(turns, sizes):
            link, at = self.next, node
            while (node := link[at]) and self.turn[node] != turn:
                link, at = (self.lower if turn < self.turn[node] else self.higher), node
            if not node:
                node = link[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.size, size), (self.members, 0), (self.first, None), (self.ends, ()),
                                      (self.lower, 0), (self.higher, 0), (self.next, 0)):
                    column.append(value)
            self._count(node, ids)
        self.ends[node] = ids

    def _count(self, node: int, ids: list[int]) -> None:
        self.members[node] += len(ids)
        self.first[node] = ids[0] if self.first[node] is None else min(self.first[node], ids[0])

    def walk(self) -> list[tuple[int, int, int]]:
        """(node, parent, depth) of all nodes, parents first."""
        found, open_ = [(0, -1, 0)], [(self.next[0], 0, 1)]
        while open_:
            node, parent, depth = open_.pop()
            if node:
                found.append((node, parent, depth))
                open_ += [(self.lower[node], parent, depth), (self.higher[node], parent, depth), (self.next[node], node, depth + 1)]
        return found

    def line(self, turns: list[int]) -> list[int]:
        """The nodes of a stored sequence, the root first."""
        nodes = [0]
        for turn in turns:
            node = self.next[nodes[-1]]
            while self.turn[node] != turn:
                node = self.lower[node] if turn < self.turn[node] else self.higher[node]
            nodes.append(node)
        return nodes


def shard_rows(shard: int, sequences: list[tuple[str, list[int], list[int]]]) -> Iterator[dict]:
    """The finished nodes of a shard, and its first and last sequence with what is known of their nodes.

    ``sequences`` are distinct (path, sizes, conversation ids), in order.
    """
    keys = [[path[i:i + KEY_DIGITS] for i in range(0, len(path), KEY_DIGITS)] for path, *_ in sequences]
    number = {key: i for i, key in enumerate(sorted({k for ks in keys for k in ks}))}
    turns = [[number[k] for k in ks] for ks in keys]
    tree, ranges = TurnTree(), [(0, len(sequences))]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            tree.add(turns[middle], *sequences[middle][1:])
            ranges += [(low, middle), (middle + 1, high)]

    lines = [tree.line(turns[i]) for i in sorted({0, len(sequences) - 1})]
    side = {node: i for i, line in reversed([*enumerate(lines)]) for node in line}
    n = len(tree.turn)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node, parent, depth in reversed(tree.walk()):
        if node in side:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * tree.size[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        yield {"conv_id": tree.first[node], "depth": depth, "parent_conv_id": None if parent in side else tree.first[parent],
               "n_convs": tree.members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
               "ends_sha256": ids_digest(tree.ends[node]), "shard": shard, "up_side": side.get(parent)}
    for i, line in enumerate(lines):
        path, sizes, _ = sequences[-i]
        own = [node if side[node] == i else None for node in line]  # what both sides share is told once
        values = {name: [0 if node is None else column[node] for node in own]
                  for name, column in (("members", tree.members), ("children", children), ("leaves", leaves), ("saved", saved))}
        yield {"shard": shard, "side": i, "path": path, "sizes": sizes, "first": [None if node is None else tree.first[node] for node in own],
               "ends": [[] if node is None else tree.ends[node] for node in own], **values}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    shard, sequences, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
            if size >= SHARD_SIZE:
                yield from shard_rows(shard, sequences)
                shard, sequences, size = shard + 1, [], 0
            if sequences and sequences[-1][0] == path:
                sequences[-1][2].append(conv_id)
                size += 1
            else:
                sequences.append((path, sizes, [conv_id]))
                size += len(sizes) + 1
    if sequences:
        yield from shard_rows(shard, sequences)


class OpenNode:
    """A node of the current sequence while shards are merged."""

    def __init__(self, number: int, size: int):
        self.number, self.size, self.members, self.first = number, size, 0, None
        self.children = self.leaves = self.saved = 0
        self.ends, self.ended = hashlib.sha256(), False

    def add_ends(self, ids: list[int]) -> None:
        self.ends.update((b"," if self.ended else b"") + ",".join(map(str, ids)).encode())
        self.ended = True


def merged_rows(edges: Iterator[dict]) -> Iterator[dict]:
    """Whole nodes from the first and last sequences of all shards, in order, and where each node occurs."""
    open_, path, count = [], "", 0

    def close():
        node, parent = open_.pop(), open_[-1] if open_ else None
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.size
        if parent:
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
        return {"node": node.number, "parent": parent and parent.number, "conv_id": node.first, "depth": len(open_), "n_convs": node.members,
                "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.ends.hexdigest()}

    for edge in edges:
        same = 0
        while same < len(open_) - 1 and path[same * KEY_DIGITS:(same + 1) * KEY_DIGITS] == edge["path"][same * KEY_DIGITS:(same + 1) * KEY_DIGITS]:
            same += 1
        while len(open_) > same + 1:
            yield close()
        path = edge["path"]
        for depth, size in enumerate([0, *edge["sizes"]]):
            if depth == len(open_):
                open_.append(OpenNode(count, size))
                count += 1
            node, first = open_[depth], edge["first"][depth]
            node.members += edge["members"][depth]
            node.first = first if node.first is None else node.first if first is None else min(node.first, first)
            node.children += edge["children"][depth]
            node.leaves += edge["leaves"][depth]
            node.saved += edge["saved"][depth]
            if edge["children"][depth]:
                yield {"node": node.number, "depth": depth, "shard": edge["shard"], "side": edge["side"]}
            if edge["ends"][depth]:
                node.add_ends(edge["ends"][depth])
    while open_:
        yield close()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``,
    an array of structs with role and text.  Returns conv_id (the smallest
    member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (code points
    saved in the subtree if each node's last text were stored once) and
    ends_sha256 (digest of the ids of conversations that end here, ascending).

    Null turns, roles and texts are empty.  A conversation without turns ends
    at the root.  Rows without an id are left out; rows that share one count
    each.  An empty table has no nodes.  A task must hold one conversation's
    digests, 32 bytes a turn.
    """
    spark = conversations.sparkSession
    folder = job_dir(spark, "turn-trie")
    turn_paths(conversations).write.parquet(f"{folder}/paths")
    ordered = spark.read.parquet(f"{folder}/paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    _map(ordered, _shards, SHARD_ROWS).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    edges = shards.where("side is not null").select("shard", "side", "path", "sizes", "members", "first", "children", "leaves", "saved", "ends")
    edges = edges.repartition(1).sortWithinPartitions("shard", "side")
    _map(edges, lambda batches: merged_rows(r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()), MERGED_ROWS).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = merged.where("conv_id is not null")
    ids = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = whole.join(ids, "parent", "left")
    places = merged.where("conv_id is null").select(F.col("node").alias("parent"), "shard", F.col("side").alias("up_side"), (F.col("depth") + 1).alias("depth"))
    nodes = shards.where("side is null")
    below = nodes.where("up_side is not null").drop("parent_conv_id").join(places.join(ids, "parent"), ["shard", "up_side", "depth"])
    return top.select(columns).unionByName(nodes.where("up_side is null").select(columns)).unionByName(below.select(columns))


def _map(rows: DataFrame, work, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(lambda batches: _batches(work(batches), arrow), schema)
