"""The trie of all conversations' beginnings, with what sharing them would save.

A node is a distinct sequence of first turns.  Conversations with the same
turns are merged first, however many there are, and the distinct sequences are
sorted into range shards.  A shard numbers its distinct turns in order and
builds a ternary search tree over the numbers: each node has a smaller, a
larger and a following node.  The middle sequence goes in first, then the middle
ones of both halves, which keeps the search balanced.  One pass from the newest
node to the oldest adds up members, leaves and savings.

Only nodes on the way to a shard's first and last sequence can occur in other
shards too.  They carry a key and are merged afterwards; what was counted once
per shard is taken off again on the way up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored
from flowsentry.session import broadcast_if_small

#: A shard has so many turns at most, unless one sequence has more.
TURNS_PER_SHARD = 200_000
#: Conversations whose numbers agree but for the last 12 bits are listed together.
LIST_BITS = 12
#: Bytes of a turn's entry: a hash of role and text, then the text's length.
HASH_BYTES, LENGTH_BYTES = 16, 8
ROOT_KEY = bytes(HASH_BYTES)

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PLACED = f"{_NODE}, size long, key binary, parent_key binary"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as a hash and the text's bytes.

    Turns without a number come first; equal numbers are ordered by role, then
    by hash.  A null role or text is empty.  Rows without conv_id are left out.
    A conversation takes about 24 bytes a turn in one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256), 1, 2 * HASH_BYTES)
    entry = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * LENGTH_BYTES, "0")))
    return (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), role.alias("role"), entry.alias("entry")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select("conv_id", F.col("turns.entry").alias("turns")))


@dataclass
class TernaryTrie:
    """A ternary search tree whose nodes are those of the trie; node 0 is the root."""

    turn: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    smaller: list[int] = field(default_factory=lambda: [0])
    larger: list[int] = field(default_factory=lambda: [0])
    following: list[int] = field(default_factory=lambda: [0])

    def _new(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.smaller, self.larger, self.following):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """Add a sequence and return its last node."""
        node = 0
        for turn in turns:
            links, at = self.following, node
            while (found := links[at]) and self.turn[found] != turn:
                links, at = (self.smaller if turn < self.turn[found] else self.larger), found
            if not found:
                found = links[at] = self._new(turn, node)
            node = found
        return node

    def insert_balanced(self, sequences: list[list[int]]) -> list[int]:
        """Add sorted sequences, middle ones first, and return their last nodes."""
        last, open_ = [0] * len(sequences), [(0, len(sequences))]
        while open_:
            begin, end = open_.pop()
            if begin < end:
                middle = (begin + end) // 2
                last[middle] = self.insert(sequences[middle])
                open_ += [(begin, middle), (middle + 1, end)]
        return last


def shard_nodes(sequences: list[list[bytes]], members: list[int], smallest: list[int], ends: list[str]) -> Iterator[tuple]:
    """The trie nodes of sorted distinct sequences, each with its number of conversations, the smallest one and the hash of all.

    Nodes that other shards may have too get a key; their children get it as parent_key.
    """
    numbers = {entry: n for n, entry in enumerate(sorted({entry for s in sequences for entry in s}))}
    sizes = [int.from_bytes(entry[HASH_BYTES:], "big") for entry in numbers]
    trie = TernaryTrie()
    last = trie.insert_balanced([[numbers[entry] for entry in s] for s in sequences])
    n = len(trie.turn)
    convs, first, hashes = [0] * n, [None] * n, [None] * n
    for node, k, c, h in zip(last, members, smallest, ends):
        convs[node], first[node], hashes[node] = k, c, h
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    size = [sizes[turn] if turn >= 0 else 0 for turn in trie.turn]
    for node in range(n - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * size[node]
        if node:
            up = trie.parent[node]
            convs[up] += convs[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    keys = {0: ROOT_KEY}
    for sequence, node in ((sequences[0], last[0]), (sequences[-1], last[-1])):
        path = [node]
        while path[-1]:
            path.append(trie.parent[path[-1]])
        for up, node, entry in zip(path[::-1], path[-2::-1], sequence):
            keys[node] = hashlib.sha256(keys[up] + entry).digest()[:HASH_BYTES]
    for node in range(n):
        up = trie.parent[node]
        known = node and up not in keys
        yield (first[node], trie.depth[node], first[up] if known else None, convs[node], children[node], leaves[node], saved[node], hashes[node], size[node], keys.get(node), keys.get(up))


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard from its sorted sequences; the lists of a sequence's conversations follow each other."""
    schema = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string()), ("size", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary())])
    sequences, members, smallest, hashes = [], [], [], []
    for batch in batches:
        for turns, n, first, listed in zip(*(batch[c].to_pylist() for c in ("turns", "n", "first", "listed"))):
            if sequences and sequences[-1] == turns:
                members[-1] += n
                hashes[-1].update(b"," + listed.encode())
            else:
                sequences.append(turns)
                members.append(n)
                smallest.append(first)
                hashes.append(hashlib.sha256(listed.encode()))
    rows = []
    if sequences:
        for row in shard_nodes(sequences, members, smallest, [h.hexdigest() for h in hashes]):
            rows.append(row)
            if len(rows) == 10_000:
                yield _record_batch(rows, schema)
                rows = []
    if rows:
        yield _record_batch(rows, schema)


def _surplus(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each node of several shards has too much in children, leaves and savings, from the deepest node up."""
    children, leaves, saved, out = {}, {}, {}, []
    for frame in frames:
        for key, parent, shards, childless, size in zip(*(frame[c] for c in ("key", "parent_key", "shards", "childless", "size"))):
            key = bytes(key)
            more_leaves = leaves.pop(key, 0) + childless - (childless == shards)
            less_saved = saved.pop(key, 0) + (shards - 1) * size
            out.append((key, children.pop(key, 0), more_leaves, less_saved))
            if parent is not None:
                up = bytes(parent)
                children[up] = children.get(up, 0) + shards - 1
                leaves[up] = leaves.get(up, 0) + more_leaves
                saved[up] = saved.get(up, 0) + less_saved
    yield pd.DataFrame(out, columns=["key", "more_children", "more_leaves", "less_saved"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """A row per node of the trie over ``turns`` (conv_id, turns as from ``conversation_turns``).

    conv_id is the smallest conversation that begins so, depth its number of
    turns, parent_conv_id the parent's conv_id (null for the root).  n_convs
    counts the conversations, n_children and n_leaves the nodes below,
    saved_tokens the text bytes that the subtree repeats, and ends_sha256 is a
    hash of the conversations that end here, in ascending order and joined by
    commas.  A conversation without turns belongs to the root alone; an empty
    table gives no rows.
    """
    spark = turns.sparkSession
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    merged = stored(turns.groupBy("turns", F.shiftright("conv_id", LIST_BITS).alias("list")).agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), listed.alias("listed")), "sequences")
    total = merged.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TURNS_PER_SHARD)
    nodes = stored(merged.repartitionByRange(shards, "turns").sortWithinPartitions("turns", "list").mapInArrow(_build, _PLACED), "trie-nodes")

    edges = stored(nodes.where("key is not null").groupBy("key").agg(
        F.count("*").alias("shards"), F.count_if(F.col("n_children") == 0).alias("childless"), F.min("conv_id").alias("conv_id"),
        *(F.max(c).alias(c) for c in ("depth", "size", "parent_key", "ends_sha256")), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))), "edge-nodes")
    # A few nodes per shard: the turns that its first sequence shares with the shard before it.
    surplus = (edges.where("shards > 1").select("key", "parent_key", "shards", "childless", "size", "depth").repartition(1).sortWithinPartitions(F.desc("depth"))
               .mapInPandas(_surplus, "key binary, more_children long, more_leaves long, less_saved long"))
    less = lambda column, more: (F.col(column) - F.coalesce(F.col(more), F.lit(0))).alias(column)
    whole = stored(edges.join(surplus, "key", "left").select(
        "conv_id", "depth", "n_convs", less("n_children", "more_children"), less("n_leaves", "more_leaves"),
        (F.col("saved_tokens") + F.coalesce("less_saved", F.lit(0))).alias("saved_tokens"), "ends_sha256", "key", "parent_key"), "merged-nodes")

    parents = broadcast_if_small(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    columns = [c.split()[0] for c in _NODE.split(", ")]
    below = nodes.where("key is null and parent_key is not null").select(*(c for c in columns if c != "parent_conv_id"), "parent_key")
    named = below.union(whole.where("parent_key is not null").select(below.columns)).join(parents, "parent_key")
    return (nodes.where("key is null and parent_key is null").select(columns)
            .unionByName(named.select(columns)).unionByName(whole.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))


def with_shared_beginnings(turns: DataFrame, group: int = 5, most: int = 9) -> DataFrame:
    """Conversations that begin as the first of their group does.

    Every conversation takes its first h turns from the one whose number is the
    next lower multiple of ``group`` (none if that is absent), h being below
    ``most`` and drawn from a checksum of its number, and goes on with its own.
    """
    own = stored(turns, "conversation-turns")
    heads = own.where(F.pmod("conv_id", F.lit(group)) == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, most).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    return (own.withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(group))).join(heads, "base", "left").withColumn("taken", taken)
            .select("conv_id", F.concat(F.coalesce(F.slice("head", F.lit(1), F.col("taken")), F.array().cast("array<binary>")), F.slice("turns", F.col("taken") + 1, F.size("turns"))).alias("turns")))


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations after they took over their group's beginning."""
    return prefix_trie(with_shared_beginnings(conversation_turns(read(spark, folder, "conversations"))))
