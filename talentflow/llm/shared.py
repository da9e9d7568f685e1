"""Helpers that several operators use."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.sources.workspace import checkpoint_root

SPACE = re.compile(rb"[\x20\x09-\x0D]")
RUN_BYTES = 1 << 20


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the cluster's shared storage.

    Later steps read those rows instead of computing them again, also after
    executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def share_of_rows(key: Column, share: float, seed: int) -> Column:
    """True for about ``share`` of all key values, the same ones in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))


def word_runs(text: bytes, overlap: int = 0, size: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """The words of a whole text with A-Z in lower case, in lists of about ``size`` bytes.

    Words are separated by ASCII white space.  Each list starts with the last
    ``overlap`` words of the one before it, so that runs of ``overlap + 1``
    words appear exactly once.  Long texts never become one huge list.
    """
    start, carried = 0, []
    while start + size < len(text):
        cut = SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        words = carried + text[start:end].lower().split()
        yield words
        carried = words[max(0, len(words) - overlap):]
        start = end
    yield carried + text[start:].lower().split()


def ids_and_bytes(batch: pa.RecordBatch) -> Iterator[tuple[object, bytes]]:
    """(first column, second column as bytes) of each row; null bytes are empty."""
    for key, text in zip(batch.column(0), batch.column(1)):
        yield key.as_py(), text.as_py() or b""
