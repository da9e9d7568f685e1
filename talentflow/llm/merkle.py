"""Merkle manifest of a dataset: one hash that vouches for every row, and proofs for single rows.

The rows of each group form a tree of hashes with three children a node; the
groups' roots form one more tree on top.  A parent keeps a copy of its hash
state from before each child.  To see what a changed row does to the root,
folding resumes the state at the row's place and hashes only the replacement
and what lies to its right.

Trees are built in chunks of 2,187 neighbouring nodes: each chunk is one
complete subtree, and the chunks' roots are the nodes of the next level.  On
the way down, each chunk is told the siblings on its path to the root, so a
proof needs no lookups.  Only digests move, never row contents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from talentflow.llm.shared import settled
from talentflow.operators.scans import keyed_running

WIDTH = 3
LEVELS = 7
SPAN = WIDTH ** LEVELS  # nodes in a chunk
TOP = ""  # name of the tree over all sources
OUTPUT = 5_000  # rows in a batch of results


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 in hex over all columns: ``-`` for null, else the value's UTF-8 length, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


class Parent:
    """A node whose hash can be recomputed from any child on."""

    def __init__(self, children: list[str]):
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def folded(self, slot: int, replacement: str) -> str:
        """The hash with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1:]]).encode())
        return state.hexdigest()


class Subtree:
    """The tree over the nodes of one chunk, and its path to the root of everything.

    ``path`` lists the (left, right) siblings above the chunk, digests joined.
    The only chunk of a tree ends when one node is left; others always have
    ``LEVELS`` levels, since their neighbours do.
    """

    def __init__(self, digests: list[str], only: bool, path: list[dict] | None = None):
        self.levels: list[list[Parent]] = []
        while len(digests) > 1 if only else len(self.levels) < LEVELS:
            self.levels.append([Parent(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
            digests = [parent.digest for parent in self.levels[-1]]
        self.digest = digests[0]
        # What lies above the chunk never changes within it: its left siblings are hashed once.
        self.above = [(hashlib.sha256(step["before"].encode()), step["after"].encode()) for step in path or []]
        self.above_siblings = "".join(step["before"] + step["after"] for step in path or []).encode()

    def siblings(self, place: int) -> list[dict]:
        """The (before, after) siblings at every level of the chunk."""
        found = []
        for level in self.levels:
            place, slot = divmod(place, WIDTH)
            nodes = level[place].children
            found.append({"before": "".join(nodes[:slot]), "after": "".join(nodes[slot + 1:])})
        return found

    def proof(self, place: int) -> str:
        """Hash of all siblings from the node to the root."""
        own = "".join(step["before"] + step["after"] for step in self.siblings(place))
        return hashlib.sha256(own.encode() + self.above_siblings).hexdigest()

    def folded_root(self, place: int, digest: str) -> str:
        """The root if the node at ``place`` had this digest."""
        for level in self.levels:
            place, slot = divmod(place, WIDTH)
            digest = level[place].folded(slot, digest)
        for state, after in self.above:
            state = state.copy()
            state.update(digest.encode() + after)
            digest = state.hexdigest()
        return digest


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each chunk, from batches sorted by tree and place."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, chunk in groupby(rows, key=lambda row: (row["tree"], row["chunk"])):
        yield list(chunk)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, OUTPUT)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _is_only(nodes: list[dict]) -> bool:
    return nodes[0]["chunk"] == 0 and len(nodes) < SPAN


def _by_chunk(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", F.asc_nulls_first("place"))


def _in_chunks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("place") / SPAN).cast("long"))


def _chunk_roots(nodes: DataFrame) -> DataFrame:
    """(tree, place, digest, below, below_chunk): each chunk's root as a node of the next level."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string())])

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(({"tree": chunk[0]["tree"], "place": chunk[0]["chunk"],
                          "digest": Subtree([row["digest"] for row in chunk], _is_only(chunk)).digest}
                         for chunk in _chunks(batches)), schema)

    found = _by_chunk(nodes.select("tree", "chunk", "place", "digest")).mapInArrow(
        roots, "tree string, place long, digest string")
    return settled(_in_chunks(found.withColumns({"below": F.col("tree"), "below_chunk": F.col("place")})))


PATH = "array<struct<before:string,after:string>>"
PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _with_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes and, ahead of each chunk's nodes, a row with the chunk's path."""
    return _by_chunk(nodes.unionByName(paths, allowMissingColumns=True))


def _paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, chunk, path, subroot) for the chunk under every node."""
    schema = pa.schema([("tree", pa.string()), ("chunk", pa.int64()), ("path", PATH_ARROW), ("subroot", pa.string())])

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for above, *chunk in _chunks(batches):
            tree = Subtree([row["digest"] for row in chunk], _is_only(chunk))
            for i, row in enumerate(chunk):
                enters_source = row["tree"] == TOP and row["below"] != TOP
                yield {"tree": row["below"], "chunk": row["below_chunk"], "path": tree.siblings(i) + above["path"],
                       "subroot": row["digest"] if enters_source else above["subroot"]}

    return _with_paths(nodes, paths).mapInArrow(lambda batches: _batches(descend(batches), schema), f"tree string, chunk long, path {PATH}, subroot string")


@dataclass
class Manifest:
    """The hashes of a dataset, from its rows up to one root (null without rows)."""

    root: str | None
    levels: list[DataFrame]

    def verify(self) -> DataFrame:
        """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

        ``folded_root`` is the root that the row's ``presented`` digest leads
        to; the row is verified if it equals the manifest's root.
        ``proof_sha256`` hashes all siblings on the way up.
        """
        lowest, root = self.levels[0], self.root
        if root is None:
            return lowest.select("id", F.col("digest").alias("leaf"),
                                 *[F.lit(None).cast("string").alias(c)
                                   for c in ("subroot", "root", "proof_sha256", "folded_root")],
                                 F.lit(False).alias("verified"))
        paths = lowest.sparkSession.createDataFrame([(TOP, 0, [], None)],
                                                    f"tree string, chunk long, path {PATH}, subroot string")
        for nodes in reversed(self.levels[1:]):
            paths = _paths_below(nodes, paths)
        id_field = lowest.select("id").schema
        names = ("leaf", "subroot", "proof_sha256", "folded_root")
        schema = pa.schema([to_arrow_schema(id_field).field(0), *[(name, pa.string()) for name in names]])

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for above, *chunk in _chunks(batches):
                tree = Subtree([row["digest"] for row in chunk], _is_only(chunk), above["path"])
                for i, row in enumerate(chunk):
                    yield {"id": row["id"], "leaf": row["digest"], "subroot": above["subroot"],
                           "proof_sha256": tree.proof(i), "folded_root": tree.folded_root(i, row["presented"])}

        folded = _with_paths(lowest, paths).mapInArrow(
            lambda batches: _batches(fold(batches), schema),
            f"id {id_field['id'].dataType.simpleString()}, " + ", ".join(f"{name} string" for name in names))
        return folded.select("id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                             (F.col("folded_root") == root).alias("verified"))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order; large trees stay spread over tasks."""
    placed = keyed_running(nodes, "tree", order, {"place": ("count", "tree")}, frame="before")
    return _in_chunks(placed)


def _up_to_roots(levels: list[DataFrame]) -> None:
    """Add levels until every tree has one node left."""
    while not levels[-1].where("place > 0").isEmpty():
        levels.append(_chunk_roots(levels[-1]))


def build_manifest(leaves: DataFrame) -> Manifest:
    """Hash all rows of ``leaves`` (id, source, digest, presented) up to one root.

    ``digest`` is what the manifest vouches for and ``presented`` the digest
    of the row as it was received; both come from ``leaf_digest``.  Rows are
    ordered by id within their source, null first; rows that repeat an id are
    ordered by digest.  Sources are ordered by their UTF-8 bytes, null first.
    """
    # The leading digit tells an empty name from a null one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    rows = leaves.select("id", tree.alias("tree"), "digest", "presented")
    levels = [settled(_placed(rows, "id", "digest", "presented"))]
    if levels[0].isEmpty():
        return Manifest(None, levels)
    levels.append(_chunk_roots(levels[0]))
    _up_to_roots(levels)
    subroots = levels.pop().select(F.lit(TOP).alias("tree"), F.col("tree").alias("below"), "below_chunk", "digest")
    levels.append(settled(_placed(subroots, "below")))
    _up_to_roots(levels)
    return Manifest(levels[-1].first()["digest"], levels)
