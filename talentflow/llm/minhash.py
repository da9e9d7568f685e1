"""Near-duplicate documents by the share of word shingles they have in common.

Each document gets a signature of minwise hashes, cut to 16 bits each, that
differ between two documents about as often as their shingles do.  All pairs
of signatures within a given distance are found by the pigeonhole principle:
if fewer than 16 places differ, one of 8 chunks differs in one place at most.
Every chunk is filed once for each place that may differ, so close signatures
meet in at least one file.

Pairs that meet are confirmed on their whole sets of shingles.  Two counts
keep large groups of near copies from meeting pair by pair.  Shingles that no
other document has limit what a pair can share, so most pairs below the
threshold are ruled out unseen.  And files first compare each member with the
one that has the fewest such shingles.  Members that confirmed links have not
brought into one component are then compared with each other only if they
share rare deviations from a common centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.components import component_roots
from talentflow.llm.shared import ids_and_bytes, settled, word_runs
from talentflow.operators.joins import bounded_broadcast

CHUNKS, CHUNK = 8, 5  # a signature has CHUNKS * CHUNK hashes
# Pairs with up to 2 * CHUNKS - 1 = 15 differences always meet.  Documents with four fifths of their
# shingles in common differ in 8 places on average; more than 21 happen once in a million pairs.
DISTANCE = 21
STAR_ROUNDS = ((0,), range(1, CHUNKS))  # chunks whose files are compared with one member first
MARKS = 8  # 64-bit numbers that sum up a document's deviations from a common centre
SEED = 42
KNOWN_WORDS = 200_000
PART = 8192

_random = np.random.default_rng(SEED)
FACTORS, OFFSETS = _random.integers(0, 1 << 63, (2, CHUNKS * CHUNK), np.uint64) * np.uint64(2) + np.uint64(1)
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Hashes of words, kept while they are few."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word, SEED)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found


def shingle_set(text: bytes, hashes: dict[bytes, int], shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    found, words = [], []
    for words in word_runs(text, shingle - 1):
        width = shingle if len(words) >= shingle else 0 if found else len(words)
        if not width:
            continue
        values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        number = len(words) - width + 1
        mixed = np.full(number, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * STEP + values[i:i + number]
        found.append(np.unique((mixed ^ (mixed >> np.uint64(32))) * MIX))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of each hash function over all shingles, cut to 16 bits."""
    lowest = np.full(len(FACTORS), ~np.uint64(0))
    for i in range(0, len(shingles), PART):
        hashed = shingles[i:i + PART, None] * FACTORS + OFFSETS
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest.astype(np.uint16).view(np.int16)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, n_shingles, code, signature) of every row.

    ``code`` and ``n_shingles`` tell sets of shingles apart; the signature of an empty set is null.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in rows:
            found = []
            for _, text in ids_and_bytes(batch):
                shingles = shingle_set(text, hashes, shingle)
                found.append((len(shingles), int(shingles.sum().view(np.int64)),
                              signature(shingles) if len(shingles) else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2] for x in found], pa.list_(pa.int16()))], ["id", "n_shingles", "code", "signature"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(batches, f"id {id_type}, n_shingles long, code long, signature array<short>"))


def _shingles_of(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(node, shingles) of the documents in ``nodes``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in rows:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                sets = [shingle_set(text, hashes, shingle).view(np.int64) for _, text in ids_and_bytes(part)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["node", "shingles"])

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("binary")).join(nodes, "node", "left_semi")
    return texts.mapInArrow(batches, f"node {nodes.schema['node'].dataType.simpleString()}, shingles array<long>")


def _shared_files(sets: DataFrame) -> DataFrame:
    """(node, file, number, size, signature) of every place where at least two documents are filed.

    File ``number`` takes chunk ``number // CHUNK`` without its place ``number % CHUNK``.
    """
    chunks = [range(at, at + CHUNK) for at in range(0, CHUNKS * CHUNK, CHUNK)]
    kept = [[place for place in chunk if place != left_out] for chunk in chunks for left_out in chunk]
    files = [F.xxhash64(F.lit(n), *[F.col("signature")[i] for i in places]) for n, places in enumerate(kept)]
    filed = sets.select("node", F.posexplode(F.array(*files)).alias("number", "file"))
    met = (filed.groupBy("file").agg(F.min("node").alias("low"), F.max("node").alias("high"))
           .where("low <> high").select("file"))
    return filed.join(met, "file").join(sets.select("node", F.col("n_shingles").alias("size"), "signature"), "node")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(node, own): how many shingles only this document has, where there are any."""
    held = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last"))
    return held.where("node = last").groupBy("node").agg(F.count("*").alias("own"))


MEMBER = ("node", "size", "own", "signature", "component")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Two members of a file are in different components, can share enough, and their signatures are close."""
    common = F.least(*[F.col(f"{side}.size") - F.col(f"{side}.own") for side in (a, b)])
    differing = F.filter(F.zip_with(f"{a}.signature", f"{b}.signature", lambda x, y: x != y), lambda differs: differs)
    return ((F.col(f"{a}.component") != F.col(f"{b}.component"))
            & (common * 100 >= (F.col(f"{a}.size") + F.col(f"{b}.size") - common) * percent)
            & (F.size(differing) <= DISTANCE))


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member of a file with the one that has the fewest shingles of its own."""
    row = F.struct(*MEMBER)
    centres = members.groupBy("file").agg(F.min_by(row, F.struct("own", "node")).alias("b"))
    return (members.select("file", row.alias("a")).join(centres, "file").where(_may_link("a", "b", percent))
            .select("a.node", F.col("b.node").alias("other")))


def _deviations(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(main, centre, component, node, text, need, near, differ) of members of files with several components.

    ``main`` is the most frequent component of such a file and ``centre`` its member with the fewest
    shingles of its own.  ``differ`` holds the shingles that only one of centre and document has.
    Two documents are linked if ``2 * (100 + percent)`` times the number of deviations they share is at
    least the sum of their ``need``.  ``near`` tells documents that are linked with the centre.
    """
    parts = members.groupBy("file", "component").count()
    mixed = parts.groupBy("file").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                      F.count("*").alias("parts")).where("parts > 1").drop("parts")
    met = settled(members.join(mixed, "file").select("main", "component", "node", "own").distinct())
    centres = (met.where("component = main").groupBy("main").agg(F.min_by("node", F.struct("own", "node")).alias("node"))
               .join(sets, "node").groupBy("main", F.col("node").alias("centre")).agg(F.min("shingles").alias("middle")))
    differ = F.array_union(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    found = met.join(sets, "node").join(centres, "main").withColumn("differ", differ).withColumn(
        "need", F.size("differ").cast("long") * (100 + percent) - F.size("shingles") * (100 - percent))
    return settled(found.select("main", "centre", "component", "node", F.xxhash64("shingles").alias("text"), "need",
                                (F.col("need") <= F.size("middle") * (100 - percent)).alias("near"), "differ"))


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link members of a file that are still in different components.

    Edited copies of one text have most shingles in common, but few of their
    deviations from it.  Documents that are linked, though not with the centre,
    share some, and the rarest of these is among the first of either document.
    So only documents that share a rare deviation are compared.
    """
    rows = _deviations(members, sets, percent)
    outside = F.col("component") != F.col("main")
    lowest = rows.groupBy("main").agg(F.min("need").alias("low"),
                                      F.min(F.when(outside, F.col("need"))).alias("low_outside"))
    each = rows.select("main", "component", "node", "text", "need", F.explode("differ").alias("deviation"))
    held = each.groupBy("main", "deviation").agg(F.count("*").alias("times")).where("times > 1")
    one = Window.partitionBy("main", "node", "text")
    rest = F.count("*").over(one) - F.row_number().over(one.orderBy("times", "deviation")) + 1
    # Bit i tells whether the number of deviations that hash to i is odd.  Bits that differ between two
    # documents are deviations that they do not share.
    marks = [F.coalesce(F.bit_xor(F.when(F.pmod("deviation", F.lit(MARKS)) == i, F.expr(
        f"shiftleft(1L, cast(pmod(deviation div {MARKS}, 64) as int))"))).over(one), F.lit(0)) for i in range(MARKS)]
    # What a document can reach if this is the rarest deviation that it shares with another one.
    placed = settled(each.join(held, ["main", "deviation"]).withColumns(
        {"reach": rest * 2 * (100 + percent), "number": F.count("*").over(one), "marks": F.array(*marks)})
                     .join(lowest, "main").where(F.col("reach") >= F.col("need") + F.when(outside, F.col("low"))
                                                 .otherwise(F.col("low_outside"))))
    row = F.struct("node", "component", "need", "reach", "number", "marks")
    a = placed.where(outside).select("main", "deviation", row.alias("a"))
    b = placed.select("main", "deviation", row.alias("b"))
    apart = sum(F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(MARKS))
    shared = (F.col("a.number") + F.col("b.number") - apart) * (100 + percent)
    enough = F.least("a.reach", "b.reach", shared) >= F.col("a.need") + F.col("b.need")
    pairs = a.join(b, ["main", "deviation"]).where((F.col("a.component") != F.col("b.component")) & enough)
    return (pairs.select("a.node", F.col("b.node").alias("other"))
            .union(rows.where(outside & F.col("near")).select("node", F.col("centre").alias("other"))))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets of shingles share at least ``percent`` percent of their union."""
    a, b = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    both = (pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
            .join(a, "a").join(b, "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return settled(both.where(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                      percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked if the distinct shingles they share are at least
    ``percent`` percent of those in either; ``component_id`` is the smallest
    id reachable over links, the document's own included.  Signatures suit
    80 percent or more.  A-Z count as lower case, words are separated by ASCII
    white space, and a text shorter than a shingle is one shingle.  Texts
    without words have none and are linked with nothing.  Rows that repeat an
    id are one document; rows without an id join the documents they equal,
    else their component is null.  An empty table gives no rows.
    """
    rows = settled(signatures(docs, id_col, text_col, shingle))
    sets = settled(rows.where("n_shingles > 0").groupBy("n_shingles", "code")
                   .agg(F.min("id").alias("node"), F.first("signature").alias("signature")))
    shared = settled(_shared_files(sets.where("node is not null")))
    nodes = bounded_broadcast(settled(shared.select("node").distinct()))
    whole = settled(_shingles_of(docs, nodes, id_col, text_col, shingle))
    shared = settled(shared.join(_own_shingles(whole), "node", "left").fillna(0, "own")
                     .where((F.col("size") - F.col("own")) * 100 >= F.col("size") * percent))
    links, roots = [], None
    for chunks in (*STAR_ROUNDS, None):
        members = shared.withColumn("component", F.col("node"))
        if roots is not None:
            members = shared.join(roots, "node", "left").withColumn("component", F.coalesce("root", "node"))
        pairs = (_remaining_pairs(members, whole, percent) if chunks is None
                 else _star_pairs(members.where(F.floor(F.col("number") / CHUNK).isin(*chunks)), percent))
        links.append(_confirmed(pairs, whole, percent))
        roots = component_roots(reduce(DataFrame.union, links), "a", "b")
    labels = settled(sets.join(roots, "node", "left").select(
        "n_shingles", "code", F.coalesce("root", "node").alias("component_id")))
    found = rows.where("n_shingles > 0").join(labels, ["n_shingles", "code"]).select("id", "n_shingles", "component_id")
    return found.union(rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
