"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Every row is a leaf. The leaves of a source are ordered by id, and runs of three neighbours are hashed
into the level above until one node is left, the source's root; the roots of all sources form the top
tree in the same way. Whoever knows the root can check any row by its proof, the siblings on its way up.

Proofs are made for many rows at once, as an octopus multiproof. A task has a block of leaves. It lists the
coordinates of the nodes that it can't derive from its own leaves, each once; one join fetches them;
the task then derives the nodes that its leaves share and expands the proof of every row from those.

Defined results: a null field is written ``-``; sources are ordered by their bytes, null first; rows that
share source and id are ordered by their hashes, and each is a leaf; a tree of one leaf has it as its root;
an empty table has no nodes and no proofs.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dualsite.llm.common import in_order, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes under one parent, and leaves in a block, which holds whole subtrees.
FAN, BLOCK_LEVELS = 3, 8
BLOCK = FAN ** BLOCK_LEVELS
#: Number of the tree whose leaves are the roots of the sources; theirs are numbered from 0.
TOP = -1
NODE = "tree long, level int, at long, width long, digest string"
COORDINATE = "tree long, block long, of_tree long, level int, at long"
PROVEN = "subroot string, root string, proof array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each with its length so that their borders count."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _parents(digests: dict[int, str], parents: list[int], width: int) -> dict[int, str]:
    """Digests of ``parents`` on the level above one of ``width`` nodes, from those of all their children."""
    return {p: sha256("".join([digests[c] for c in _children(p, width)]).encode()).hexdigest() for p in parents}


def _children(parent: int, width: int) -> range:
    return range(FAN * parent, min(FAN * parent + FAN, width))


def _subtree(group: pa.Table) -> pa.Table:
    """The nodes above a block's own, up to its top or the root."""
    tree, level, width = (group.column(name)[0].as_py() for name in ("tree", "level", "width"))
    digests = dict(zip(group.column("at").to_pylist(), group.column("digest").to_pylist()))
    rows = []
    for up in range(1, BLOCK_LEVELS + 1):
        if width == 1:
            break
        digests = _parents(digests, sorted({at // FAN for at in digests}), width)
        width = -(-width // FAN)
        rows += [(tree, level + up, at, width, digest) for at, digest in digests.items()]
    return pa.table(dict(zip(("tree", "level", "at", "width", "digest"), zip(*rows) if rows else [[]] * 5)),
                    schema=pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64()),
                                      ("width", pa.int64()), ("digest", pa.string())]))


def _nodes_above(leaves: DataFrame) -> list[DataFrame]:
    """All nodes above the ``leaves`` (columns of NODE), in tables that each hold some levels."""
    tables, top = [], leaves
    while not (top := top.where("width > 1")).isEmpty():
        block = F.floor(F.col("at") / BLOCK).alias("block")
        tables.append(stored(top.groupBy("tree", block).applyInArrow(_subtree, NODE), "nodes"))
        level = BLOCK_LEVELS * len(tables)
        top = tables[-1].where(F.col("level") == level)
    return tables


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the rows given, with tree, at (place in it) and width (leaves of the tree);
    ``nodes`` all nodes (columns of NODE), leaves included; ``n_sources`` the width of the top tree."""

    leaves: DataFrame
    nodes: DataFrame
    n_sources: int

    def proofs(self, rows: DataFrame) -> DataFrame:
        """``rows``, any of the ``leaves``, with ``subroot``, ``root`` and ``proof``.

        A proof has a step for each level: the digests before and after the node in its run.
        """
        n_sources = self.n_sources
        block = F.floor(F.col("at") / BLOCK)
        wanted = stored(rows.select("tree", block.alias("block"), "at", "width").groupBy("tree", "block").applyInArrow(
            lambda group: _missing(group, n_sources), COORDINATE), "coordinates")
        fetched = wanted.join(self.nodes.select(F.col("tree").alias("of_tree"), "level", "at", "digest"),
                              ["of_tree", "level", "at"])
        asked = rows.withColumn("block", block)
        schema = StructType([*rows.schema, *StructType.fromDDL(PROVEN)])
        return (asked.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
                .applyInArrow(lambda own, others: _expanded(own, others, n_sources), schema))


def manifest(leaves: DataFrame) -> Manifest:
    """Trees over ``leaves``: (source, doc_id, leaf) with any other columns."""
    placed = in_order(leaves, ["source", "doc_id", "leaf"], "_place")
    sources = placed.groupBy("source").agg(F.min("_place").alias("_first"), F.count("*").alias("width"))
    sources = in_order(sources, ["source"], "tree").withColumnRenamed("source", "_source")
    leaves = stored(placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
                    .withColumn("at", F.col("_place") - F.col("_first")).drop("_place", "_first", "_source"), "leaves")
    of_sources = leaves.select("tree", F.lit(0).alias("level"), "at", "width", F.col("leaf").alias("digest"))
    tables = [of_sources, *_nodes_above(of_sources)]
    nodes = tables[0]
    for table in tables[1:]:
        nodes = nodes.unionByName(table)
    n_sources = sources.count()
    roots = stored(nodes.where("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"),
        F.lit(n_sources).cast("long").alias("width"), "digest"), "source-roots")
    for table in (roots, *_nodes_above(roots)):
        nodes = nodes.unionByName(table)
    return Manifest(leaves, nodes, n_sources)


def _missing(group: pa.Table, n_sources: int) -> pa.Table:
    """Coordinates of the siblings that the proofs of a block need and its own leaves don't give."""
    tree, block = group.column("tree")[0].as_py(), group.column("block")[0].as_py()
    found = [[], [], []]
    for of_tree, known, width in ((tree, np.asarray(group.column("at")), group.column("width")[0].as_py()),
                                  (TOP, np.array([tree]), n_sources)):
        level, known = 0, np.unique(known)
        while width > 1:
            parents = np.unique(known // FAN)
            children = (parents[:, None] * FAN + np.arange(FAN)).ravel()
            siblings = np.setdiff1d(children[children < width], known)
            for column, values in zip(found, (np.full(len(siblings), of_tree), np.full(len(siblings), level), siblings)):
                column.append(values)
            known, width, level = parents, -(-width // FAN), level + 1
    of_tree, level, at = (np.concatenate(column) if column else np.array([], np.int64) for column in found)
    return pa.table({"tree": np.full(len(at), tree), "block": np.full(len(at), block), "of_tree": of_tree,
                     "level": level.astype(np.int32), "at": at})


def _steps(asked: set[int], own: dict[int, str], fetched: dict[int, dict[int, str]], width: int
           ) -> tuple[str, Iterator[dict[int, tuple[str, str]]]]:
    """The root of a tree and, from the leaves up, the step of every node between ``asked`` and the root."""
    steps, level, digests = [], 0, own
    while width > 1:
        digests = digests | fetched.get(level, {})
        parents = sorted({at // FAN for at in asked})
        steps.append({at: ("".join([digests[c] for c in _children(at // FAN, width) if c < at]),
                           "".join([digests[c] for c in _children(at // FAN, width) if c > at])) for at in asked})
        digests, asked = _parents(digests, parents, width), set(parents)
        width, level = -(-width // FAN), level + 1
    return digests[0], steps


def _expanded(own: pa.Table, others: pa.Table, n_sources: int) -> pa.Table:
    """The rows of a block with their roots and proofs."""
    fetched: dict[int, dict[int, dict[int, str]]] = defaultdict(lambda: defaultdict(dict))
    for of_tree, level, at, digest in zip(*(others.column(c).to_pylist() for c in ("of_tree", "level", "at", "digest"))):
        fetched[of_tree][level][at] = digest
    tree, width = own.column("tree")[0].as_py(), own.column("width")[0].as_py()
    places = own.column("at").to_pylist()
    subroot, in_source = _steps(set(places), dict(zip(places, own.column("leaf").to_pylist())), fetched[tree], width)
    root, in_top = _steps({tree}, {tree: subroot}, fetched[TOP], n_sources)
    above = {0: []}
    for steps in reversed(in_top):
        above = {at: [step, *above[at // FAN]] for at, step in steps.items()}
    above = {0: above[tree] if in_top else []}
    for steps in reversed(in_source):
        above = {at: [step, *above[at // FAN]] for at, step in steps.items()}
    proofs = [above[at] for at in places]
    lengths = np.cumsum([0, *map(len, proofs)], dtype=np.int32)
    before, after = zip(*(step for proof in proofs for step in proof)) if lengths[-1] else ((), ())
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return (own.drop_columns(["block"]).append_column("subroot", pa.array([subroot] * len(own)))
            .append_column("root", pa.array([root] * len(own)))
            .append_column("proof", pa.ListArray.from_arrays(pa.array(lengths), steps)))


def audited(records: DataFrame) -> DataFrame:
    """Check a copy of a dataset against the original's manifest.

    ``records`` has the original's columns (doc_id, source, lang, n_chars, text) and ``found_text``, the
    text that the copy holds. Returns, per row, its hashes and proof, the root that the copy's row leads
    to, and whether that is the manifest's.
    """
    found = [F.col("found_text") if name == "text" else F.col(name) for name in FIELDS]
    leaves = stored(records.select("source", "doc_id", row_digest(*map(F.col, FIELDS)).alias("leaf"),
                                   row_digest(*found).alias("found_leaf")), "row-digests")
    made = manifest(leaves)
    proven = made.proofs(made.leaves)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded(F.col("found_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
