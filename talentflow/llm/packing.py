"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are dealt into groups and each group is packed best-fit decreasing.
Dual-feasible functions give a lower bound on the number of sequences that
any packing needs.  While more are in use than the bound over all pieces
allows, groups with a gap to their own bound take their incomplete sequences
apart and exchange the pieces: these are pooled into fewer groups and packed
again.  Only ids and lengths move between tasks, never texts.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentflow.llm.shared import ids_and_bytes, settled

CAPACITY = 2048
END_ID = 0
SPECIAL = "<|endoftext|>"
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of one kind of character longer than this goes to the slower tokenizer, which has no limit.
LONG_RUN = 10_000
IDLE_EXCHANGES = 3


class TokenIds:
    """Token ids of the vocabulary ``<folder>/<name>.json``.

    Ordinary texts are encoded with the same vocabulary's rank file, which is
    several times faster and gives the same ids.  Texts that hold the special
    token's string or extremely long unbroken runs use the JSON tokenizer.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        self.path = os.path.join(folder, f"{name}.json")
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def exact(self) -> Tokenizer:
        """The JSON tokenizer, loaded only where a text needs it."""
        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> np.ndarray:
        if SPECIAL in text or (len(text) > LONG_RUN and self._unbroken(text)):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)

    @staticmethod
    def _unbroken(text: str) -> bool:
        """Whether a run without any change between white space and other characters is very long."""
        blank = np.fromiter(map(str.isspace, text), np.bool_, len(text))
        changes = np.flatnonzero(np.diff(blank, prepend=~blank[:1], append=~blank[-1:]))
        return int(np.diff(changes).max()) > LONG_RUN


@lru_cache(maxsize=2)
def _tokenizer(folder: str) -> TokenIds:
    return TokenIds(folder)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece of every document.

    A document is its token ids and a closing id 0; a null text has the
    closing id only.  Documents longer than ``capacity`` are cut into pieces
    of that length, of which the first may be shorter.  ``tokenizer_dir`` must
    be readable by every executor; it defaults to ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(folder)
        for batch in rows:
            at, piece, start, length, crc = [], [], [], [], []
            for row, (_, text) in enumerate(ids_and_bytes(batch)):
                ids = np.append(encode(text.decode("utf-8", "replace")), np.uint32(END_ID)).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for n, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    at.append(row)
                    piece.append(n)
                    start.append(i)
                    length.append(j - i)
                    crc.append(zlib.crc32(ids[i:j].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(batches, f"id {id_type}, piece int, start long, length long, ids_crc32 long"))


def fractional_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> float:
    """A lower bound on the sequences needed for ``counts[i]`` pieces of ``lengths[i]``, before rounding up.

    The largest total over two families of dual-feasible functions: one
    rounds sizes to multiples of 1/k, the other lets very large pieces fill a
    sequence and ignores very small ones.
    """
    if not len(lengths):
        return 0.0
    order = np.argsort(lengths)
    size, count = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    weight = np.append(0, np.cumsum(size * count))
    number = np.append(0, np.cumsum(count))
    small = np.arange(capacity // 2 + 1)
    low, high = np.searchsorted(size, small, "left"), np.searchsorted(size, capacity - small, "right")
    best = ((number[-1] - number[high]) + (weight[high] - weight[low]) / capacity).max()
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)
        best = max(best, float((value * count).sum()))
    return float(best)


def sequences_needed(bound: float) -> int:
    """The bound as a whole number of sequences, safe against rounding errors."""
    return int(np.ceil(bound - 1e-6))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, given in descending length; best fit first.

    A bit mask tells which amounts of free space occur, so the tightest
    sequence that still has room is found without a search.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, opened = 0, 0
    for i, length in enumerate(lengths.tolist()):
        fitting = mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = with_free[free].pop()
            if not with_free[free]:
                mask ^= 1 << free
        else:
            free, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - free
        if free > length:
            if not with_free[free - length]:
                mask |= 1 << (free - length)
            with_free[free - length].append(chosen)
    return sequence, offset


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` hashed groups on its own; adds where each piece lies and the group's gap."""
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True],
                                ignore_index=True)
        place, offset = best_fit(rows["length"].to_numpy(), capacity)
        lengths, counts = np.unique(rows["length"].to_numpy(), return_counts=True)
        used = np.bincount(place, weights=rows["length"])
        return rows.assign(sequence_id=place + (int(group[0]) << 24) + (turn << 57), offset=offset,
                           free=(capacity - used[place]).astype("int64"),
                           gap=len(used) - fractional_bound(lengths, counts, capacity))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), "id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(
        lambda key, rows: pack(key, rows.drop(columns="_group")),
        schema + ",sequence_id:bigint,offset:bigint,free:bigint,gap:double")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_size: int = 4096,
                pool: int = 8) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    ``group_size`` pieces are packed together at first.  In each exchange,
    incomplete sequences of ``pool`` groups with a gap are packed as one, but
    never much more than ``16 * group_size`` pieces in one task.  It ends when
    the number of sequences equals the lower bound over all pieces or three
    exchanges in a row save none.  Repeated rows are pieces of their own.
    """
    pieces = settled(pieces)
    histogram = pieces.groupBy("length").count().toPandas()  # one row per length, at most ``capacity``
    needed = sequences_needed(fractional_bound(histogram["length"].to_numpy(), histogram["count"].to_numpy(),
                                               capacity))
    groups = max(1, -(-int(histogram["count"].sum()) // group_size))
    current, final, turn, idle = settled(_packed(pieces, groups, 0, capacity)), [], 0, 0

    def opened(placed: DataFrame) -> int:
        return placed.where("offset = 0").count()

    total = opened(current)
    while total > needed and idle < IDLE_EXCHANGES:
        turn += 1
        loose = (F.col("free") > 0) & (F.col("gap") > 1e-6)
        released = current.where(loose).drop("sequence_id", "offset", "free", "gap")
        number, before = released.count(), opened(current.where(loose))
        groups = max(1, -(-groups // pool), -(-number // (16 * group_size)))
        again = settled(_packed(released, groups, turn, capacity))
        saved = before - opened(again)
        idle = 0 if saved > 0 else idle + 1
        if saved >= 0:
            final.append(current.where(~loose))
            current, total = again, total - saved
    return reduce(DataFrame.unionByName, [*final, current]).drop("free", "gap")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of all documents, packed.

    The pieces of a sequence follow each other without gaps from offset 0.
    Every row of ``docs`` is packed, also rows with null or empty texts and
    rows that repeat others; an empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, id_col, text_col, capacity, tokenizer_dir), capacity)
