"""Trie of conversation prefixes: which conversations begin alike, and the tokens that sharing them saves.

A node stands for a sequence of first turns. It is found with vertical bitmaps. A shard holds some
thousand conversations; for every position and turn it keeps a bitmap of the conversations that have
that turn there. A depth-first walk starts with all conversations; the bitmap of a node, intersected
with a posting of the next position, is the bitmap of a child. Its set bits count the members, and
those without a further turn are the ones that end there.

Shards may hold parts of one node. A node's key is a hash of its turns, so one grouping joins the parts.
Sums over subtrees take log2(depth) groupings: in step k every node passes its sum on to the ancestor
2**k levels above, whose key the walk noted down.

Defined results: turns are ordered by number, null first, then by a hash of role and text; null roles and
texts are empty; repeated turns stay; conversations without turns are members of the root alone; no
conversations, no nodes. A conversation's turns, as hashes, are held by one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualsite.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Conversations in a shard, and turns at which it is closed earlier.
SHARD, SHARD_TURNS = 4096, 100_000
KEY_BYTES = 16
PART = ("key binary, above array<binary>, depth int, turn_chars int, conv_id long, n_convs long, "
        "ends array<long>")


class Turn(NamedTuple):
    digest: bytes
    chars: int


class Part(NamedTuple):
    """A shard's part of a node; ``above`` has the keys of the ancestors 1, 2, 4, ... levels up."""

    key: bytes
    above: list[bytes]
    depth: int
    turn_chars: int
    conv_id: int
    n_convs: int
    ends: list[int]


def shard_nodes(ids: list[int], conversations: list[list[Turn]]) -> Iterator[Part]:
    """Nodes of the conversations, whose ids ascend."""
    postings: dict[tuple[int, bytes], int] = {}
    for place, turns in enumerate(conversations):
        for position, turn in enumerate(turns):
            key = position, turn.digest
            postings[key] = postings.get(key, 0) | 1 << place
    path: list[bytes] = []  # keys from the root to the node
    to_visit = [(0, b"", 0, (1 << len(ids)) - 1)]
    while to_visit:
        depth, digest, chars, members = to_visit.pop()
        del path[depth:]
        path.append(blake2b((path[-1] if path else b"") + digest, digest_size=KEY_BYTES).digest())
        ends, rest = [], members
        while rest:
            first = (rest & -rest).bit_length() - 1
            if len(conversations[first]) == depth:
                ends.append(ids[first])
                rest &= rest - 1
            else:
                turn = conversations[first][depth]
                child = rest & postings[depth, turn.digest]
                to_visit.append((depth + 1, *turn, child))
                rest ^= child
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        yield Part(path[-1], above, depth, chars, ids[(members & -members).bit_length() - 1],
                   members.bit_count(), ends)


def _all_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of shards cut from a stream of conversations in order of id."""
    def found() -> pa.RecordBatch:
        columns = zip(*shard_nodes(ids, conversations))
        types = (pa.binary(), pa.list_(pa.binary()), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(Part._fields))

    ids, conversations, n_turns = [], [], 0
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            own = turns.values
            conversations.append([*map(Turn, own.field("digest").to_pylist(), own.field("chars").to_pylist())])
            ids.append(conv_id)
            n_turns += len(own)
            if len(ids) == SHARD or n_turns >= SHARD_TURNS:
                yield found()
                ids, conversations, n_turns = [], [], 0
    if ids:
        yield found()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from parts that stand together in order."""
    key, digest, separator = None, None, ""
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest, separator = own, sha256(), ""
            digest.update((separator + ",".join(map(str, ends))).encode())
            separator = ","
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _subtree_sums(nodes: DataFrame, depth: int) -> DataFrame:
    """(key, n_leaves, saved_tokens) over the subtree of each of ``nodes``, which has both of its own."""
    for k in range(depth.bit_length()):
        own = F.struct("key", "above", "n_leaves", "saved_tokens")
        passed = F.struct(F.get("above", F.lit(k)).alias("key"), F.lit(None).cast("array<binary>").alias("above"),
                          "n_leaves", "saved_tokens")
        nodes = (nodes.select(F.explode(F.when(F.size("above") > k, F.array(own, passed)).otherwise(F.array(own)))
                              .alias("row")).select("row.*").groupBy("key")
                 .agg(F.max("above").alias("above"), F.sum("n_leaves").alias("n_leaves"),
                      F.sum("saved_tokens").alias("saved_tokens")))
    return nodes.select("key", "n_leaves", "saved_tokens")


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node, the root included.

    ``turns`` has (conv_id, turn, role, text); ``conversations`` the conv_id of all conversations, also of
    those without turns. Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (over the subtree: characters of each node's last turn, once for every
    member but one) and ends_sha256 (of the sorted ids that end there).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told_apart = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.substring(F.unhex(F.sha2(told_apart, 256)), 1, KEY_BYTES).alias("digest"),
                    F.length(text).alias("chars"))
    listed = conversations.select("conv_id", F.lit(None).cast("struct<turn:long,digest:binary,chars:int>").alias("own"))
    by_id = (turns.where("conv_id is not null").select("conv_id", turn.alias("own")).union(listed.where("conv_id is not null"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("turns")))
    parts = stored(by_id.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
                   .mapInArrow(_all_nodes, PART), "trie-parts")
    nodes = stored(parts.groupBy("key").agg(
        F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("turn_chars").alias("turn_chars"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "trie-nodes")

    parent = F.get("above", F.lit(0)).alias("parent")
    n_children = stored(nodes.select(parent).where("parent is not null").groupBy("parent")
                        .agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "key"), "trie-children")
    counted = stored(nodes.join(n_children, "key", "left").fillna(0, ["n_children"]), "trie-counted", done=[n_children])
    depth = counted.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(counted.select(
        "key", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("turn_chars")).alias("saved_tokens")), depth)
    ends = (parts.where(F.size("ends") > 0).select("key", "conv_id", "ends").withColumn("first_end", F.get("ends", F.lit(0)))
            .repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
            .mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(sums, "key").join(ends, "key", "left").withColumn("parent", parent)
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
