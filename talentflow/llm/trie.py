"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns, so that conversations with a common
beginning are neighbours.  Each run of neighbours is joined by a union-find
over the lengths of the beginnings that neighbours share, longest first:
every merge of two components makes the node where they branch.  Nodes that
the first or last conversation of a run belongs to may continue in the next
run.  They are contracted to one row each, and these rows are merged in the
same way, in fewer and fewer runs, until one run is left.  Texts never move:
a turn is a 32-character digest and a number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.shared import settled
from talentflow.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
STEP = 32  # characters of a turn's digest
RUN = 20_000  # conversations that one union-find joins
RUN_CHARACTERS = 1 << 26
IDS_A_ROW = 1_000
NO_IDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
BRANCH = ("path string, words array<int>, convs long, low long, children long, leaves long, saved long, "
          "ends string")


def conversation_paths(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, path, words) of every conversation in ``turns``.

    ``path`` joins the digests of its turns (role and text) in the order of
    ``turn``, null first; turns with equal numbers are ordered by digest.
    ``words`` holds each turn's number of words.  A null role or text counts
    as empty; rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    step = F.struct(F.col(turn_col).alias("turn"),
                    F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    ordered = (turns.where(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list(step)).alias("steps")))
    return ordered.select("conv_id", F.array_join("steps.digest", "").alias("path"),
                          F.col("steps.words").alias("words"))


def _shared_steps(a: str, b: str) -> int:
    """How many turns two paths have in common at the start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + STEP] == b[at:at + STEP]:
        at += STEP
    return at // STEP


@dataclass(slots=True)
class Branch:
    """A node and what is known of it: sums over the finished branches below and the conversations ending here."""

    path: str
    words: list[int]
    convs: int = 0
    low: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    first: int = field(default=0, compare=False)
    last: int = field(default=0, compare=False)
    below: list[dict] = field(default_factory=list, compare=False)

    @property
    def depth(self) -> int:
        return len(self.path) // STEP

    def add(self, other: Branch) -> None:
        """Take over what another part of the same node holds."""
        self.convs += other.convs
        self.low = other.low if self.low is None else self.low if other.low is None else min(self.low, other.low)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.below += other.below


class Forest:
    """The tree above one run of sorted branches.

    ``nodes`` receives finished nodes, ``unfinished`` the branches that may
    continue in other runs.  With ``whole`` there are no other runs.
    ``named`` adds each branching node's path to its row, so that nodes
    finished earlier can find it.
    """

    def __init__(self, branches: list[Branch], whole: bool, named: bool):
        self.size, self.whole, self.named = len(branches), whole, named
        self.nodes: list[dict] = []
        self.unfinished: list[Branch] = []
        for place, branch in enumerate(branches):
            branch.first = branch.last = place
        top = self._joined(branches)
        if whole and top.depth:
            root = Branch("", [])
            self._hang(top, root)
            top = root
        if whole:
            self._finish(top, 0)
        else:
            self._leave_open(top)

    def _joined(self, tops: list[Branch]) -> Branch:
        """Merge neighbours, those with the longest common beginning first; the topmost branch remains."""
        group = list(range(self.size))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        shared = [_shared_steps(a.path, b.path) for a, b in zip(tops, tops[1:])]
        for i in sorted(range(self.size - 1), key=shared.__getitem__, reverse=True):
            left, right = find(i), find(i + 1)
            node = self._at(tops[left], shared[i])
            if tops[right].depth == shared[i]:
                node.add(tops[right])
            else:
                self._hang(tops[right], node)
            tops[left], group[right] = node, left
        return tops[find(0)]

    def _at(self, branch: Branch, depth: int) -> Branch:
        """The branch itself if it is ``depth`` deep, else a new node there with the branch below it."""
        if branch.depth == depth:
            return branch
        node = Branch(branch.path[:depth * STEP], branch.words[:depth], first=branch.first, last=branch.last)
        self._hang(branch, node)
        return node

    def _hang(self, child: Branch, node: Branch) -> None:
        node.first, node.last = min(node.first, child.first), max(node.last, child.last)
        if not self.whole and (child.first == 0 or child.last == self.size - 1):
            self._leave_open(child)
            return
        node.below.append(self._finish(child, node.depth))
        node.add(Branch("", [], child.convs, child.low, 1, child.leaves, child.saved,
                        first=child.first, last=child.last))

    def _leave_open(self, branch: Branch) -> None:
        for row in branch.below:
            row["under"] = branch.path
        branch.below = []
        self.unfinished.append(branch)

    def _finish(self, branch: Branch, above: int) -> dict:
        """Add the branch's node and the unbranched ones between it and depth ``above``; returns the topmost."""
        for row in branch.below:
            row["parent_conv_id"] = branch.low
        branch.below = []
        branch.leaves = branch.leaves or 1
        children, ends, row = branch.children, branch.ends or NO_IDS, None
        for depth in range(branch.depth, min(above, branch.depth - 1), -1):
            branch.saved += (branch.convs - 1) * branch.words[depth - 1] if depth else 0
            if row:
                row["parent_conv_id"] = branch.low
            row = {"conv_id": branch.low, "depth": depth, "parent_conv_id": None, "n_convs": branch.convs,
                   "n_children": children, "n_leaves": branch.leaves, "saved_tokens": branch.saved,
                   "ends_sha256": ends, "under": None,
                   "at": branch.path if self.named and depth == branch.depth else None}
            self.nodes.append(row)
            children, ends = 1, NO_IDS
        return row


def _branches(rows: Iterator[dict]) -> Iterator[Branch]:
    """One branch per path from sorted rows; ids that end there are hashed as they pass."""
    for path, parts in groupby(rows, key=lambda row: row["path"]):
        branch, digest = None, None
        for part in parts:
            ids = part.pop("ids")
            if ids is not None:
                if digest is None:
                    digest = hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if branch is None:
                branch = Branch(**part)
            else:
                branch.add(Branch(**part))
        if digest:
            branch.ends = digest.hexdigest()
        yield branch


def _runs(branches: Iterator[Branch]) -> Iterator[list[Branch]]:
    """Lists of at most ``RUN`` branches, shorter ones if paths are very long."""
    run, characters = [], 0
    for branch in branches:
        run.append(branch)
        characters += len(branch.path)
        if len(run) >= RUN or characters >= RUN_CHARACTERS:
            yield run
            run, characters = [], 0
    if run:
        yield run


def _merged(branches: DataFrame, whole: bool, named: bool) -> DataFrame:
    """Join the sorted runs in each partition; rows hold a finished ``node`` or an unfinished ``branch``."""
    schema = f"node struct<{_fields(NODE)},under:string,at:string>, branch struct<{_fields(BRANCH)}>"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for run in _runs(_branches(rows)):
            forest = Forest(run, whole, named)
            found = iter([{"node": n, "branch": None} for n in forest.nodes]
                         + [{"node": None, "branch": {k: v for k, v in asdict(b).items() if k in KEPT}}
                            for b in forest.unfinished])
            while part := list(islice(found, 10_000)):
                yield pa.RecordBatch.from_pylist(part, ARROW)

    return settled(branches.mapInArrow(join, schema))


def _fields(ddl: str) -> str:
    return ",".join(":".join(part.split()) for part in ddl.split(", "))


_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
_NODE_FIELDS, _BRANCH_FIELDS = ([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, ddl.split(", "))]
                                for ddl in (NODE + ", under string, at string", BRANCH))
KEPT = {name for name, _ in _BRANCH_FIELDS}
ARROW = pa.schema([("node", pa.struct(_NODE_FIELDS)), ("branch", pa.struct(_BRANCH_FIELDS))])


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``paths``, rows as ``conversation_paths`` gives them.

    A node is a distinct beginning of ``depth`` turns; the root has none.
    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id``
    that of the node above (null for the root).  ``n_leaves`` counts the nodes
    without children in the node's subtree, itself included.
    ``saved_tokens`` sums over the subtree the words of each node's last turn
    times the conversations that could share it, less one.  ``ends_sha256``
    hashes the sorted, comma-joined ids of the conversations that end here.

    Conversations without turns end at the root.  Without conversations there
    are no nodes.  A conversation's path lies in one row; equal conversations,
    however many, are spread over tasks.
    """
    sorted_ids = settled(paths.select("path", "words", "conv_id").repartitionByRange("path", "conv_id")
                         .withColumn("part", F.spark_partition_id()))
    parts = sorted_ids.groupBy("path", "words", "part").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    slices = F.transform(F.sequence(F.lit(1), F.size("ids"), F.lit(IDS_A_ROW)),
                         lambda start: F.slice("ids", start, IDS_A_ROW))
    branches = parts.select("path", "words", F.explode(slices).alias("ids")).select(
        "path", "words", F.size("ids").cast("long").alias("convs"), F.col("ids")[0].alias("low"),
        *[F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")],
        F.lit(None).cast("string").alias("ends"), F.array_join("ids", ",").alias("ids"))
    found = _merged(branches.repartitionByRange("path").sortWithinPartitions("path", "low"), False, False)
    rounds, before = [found], None
    while not (open_ends := found.where("branch is not null").select("branch.*")).isEmpty():
        open_ends = open_ends.withColumn("ids", F.lit(None).cast("string"))
        number = open_ends.count()
        last = number <= RUN or number == before
        runs = open_ends.repartition(1) if last else open_ends.repartitionByRange(-(-2 * number // RUN), "path")
        found = _merged(runs.sortWithinPartitions("path"), last, True)
        rounds.append(found)
        before = number
    nodes = reduce(DataFrame.unionByName, rounds).where("node is not null").select("node.*")
    if len(rounds) == 1:
        return nodes.drop("under", "at")
    # Nodes finished early below one that was still open learn its smallest conversation now.
    late = bounded_broadcast(nodes.where("at is not null").select("at", F.col("conv_id").alias("above")))
    waiting = nodes.where("under is not null").drop("at").join(late, F.col("under") == F.col("at"))
    return (nodes.where("under is null").drop("under", "at")
            .unionByName(waiting.withColumn("parent_conv_id", F.col("above")).drop("under", "at", "above")))
