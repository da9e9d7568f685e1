"""Near-duplicate documents by 64-bit fingerprints.

Documents that share most word shingles get fingerprints that differ in few
bits.  Finding all pairs within a given distance is done by meeting in the
middle: two fingerprints that differ in at most ``d`` bits differ in at most
``d // 2`` bits in one of their 32-bit halves.  Each fingerprint emits the
variants of both halves within half of that distance, rows meet on equal
variants, and the full distance of each pair that meets is checked.  Copies
are collapsed first, so the work depends on different fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.components import component_roots
from talentflow.llm.shared import ids_and_bytes, settled, word_runs

SEED = 42
HALF = 0xFFFFFFFF
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_OFFSETS = np.arange(8) * 256


def _bit_counts(words: list[bytes], shingle: int) -> tuple[np.ndarray, int]:
    """How often each of the 64 bits is set among the shingles' hashes, and the number of shingles."""
    text, number = b" ".join(words), len(words) - shingle + 1
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[i:j], SEED) for i, j in
                          zip(starts[:number].tolist(), ends[shingle - 1:].tolist())), np.uint64, number)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=2048)
    return (seen.reshape(8, 256) @ BYTE_BITS).ravel(), number


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint as a signed integer; a text without words has fingerprint zero."""
    counts, total, words = np.zeros(64, np.int64), 0, []
    for words in word_runs(text, shingle - 1):
        if len(words) >= shingle:
            found, number = _bit_counts(words, shingle)
            counts, total = counts + found, total + number
    if not total and words:
        counts, total = _bit_counts(words, len(words))
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is a long holding 64 bits.

    A-Z count as lower case; words are separated by ASCII white space; each
    ``shingle`` consecutive words are hashed, repeats included.  A text with
    fewer words is one shingle.  Null and blank texts have fingerprint zero.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(text, shingle) for _, text in ids_and_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(batches, f"id {id_type}, fingerprint long"))


def _masks(bits: int) -> list[int]:
    return [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(32), n)]


def close_pairs(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different ``fingerprint`` values at most ``max_bits`` bits apart.

    One half differs in at most ``r = max_bits // 2`` bits.  Halves with an
    even number of set bits are varied by up to ``r // 2`` bits and the others
    by up to ``(r + 1) // 2``: halves ``r`` bits apart with ``r`` odd never
    have the same parity, so every close pair meets.  The number of pairs per
    fingerprint is bounded by the number of codes within ``max_bits``.
    """
    r = max_bits // 2
    halves = codes.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(F.col("fingerprint").bitwiseAND(HALF),
                                            F.shiftrightunsigned("fingerprint", 32))).alias("side", "half"))
    few, more = (F.array(*[F.lit(m).cast("long") for m in _masks(n)]) for n in (r // 2, (r + 1) // 2))
    variants = (halves.withColumn("mask", F.explode(F.when(F.bit_count("half") % 2 == 0, few).otherwise(more)))
                .select("fingerprint", F.bit_count("mask").cast("byte").alias("flips"),
                        (F.col("half").bitwiseXOR(F.col("mask")) * 2 + F.col("side")).alias("variant")))
    # There are far more variants than Spark expects from the fingerprints, too many to broadcast.
    a, b = (variants.select("variant", F.col("fingerprint").alias(n), F.col("flips").alias(f"{n}_flips"))
            .hint("merge") for n in "ab")
    return (a.join(b, "variant")
            .where((F.col("a") < F.col("b")) & (F.col("a_flips") + F.col("b_flips") <= r)
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Texts without words share fingerprint zero and
    are linked like any others.  Repeated rows stay; an empty table gives none.
    """
    codes = settled(fingerprints(docs, id_col, text_col, shingle))
    groups = settled(codes.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = component_roots(close_pairs(groups, max_bits), "a", "b")
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Settled, so that the join below has a shuffle on both sides and a fingerprint
    # shared by very many documents can be split over tasks.
    labels = settled(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return codes.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id.

    All columns are kept.  Of rows that repeat an id, one stays.  Rows without
    an id have no group and are kept.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    dropped = found.where("id <> component_id").select(F.col("id").alias("_id")).distinct()
    kept = docs.join(dropped, docs[id_col] == dropped["_id"], "left_anti")
    repeated = found.where("id is not null").groupBy(F.col("id").alias("_id")).count().where("count > 1").select("_id")
    if repeated.isEmpty():
        return kept
    twice = kept[id_col] == repeated["_id"]
    return kept.join(repeated, twice, "left_anti").union(
        kept.join(repeated, twice, "left_semi").dropDuplicates([id_col]))
