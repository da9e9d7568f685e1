"""Nearest rows of many queries, found block by block.

Queries and rows that share a block are compared with matrix products, and
each query keeps its best ``k`` rows of the block.  Merging those gives the
best rows over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 1 << 22  # scores computed at a time
CHUNK_ROWS = 20_000
CHUNK_QUERIES = 4_096

# Scores of all pairs, lower is better; and exact scores of one query against a few rows.
Score = Callable[[np.ndarray, np.ndarray], np.ndarray]


def usable(vector: str) -> Column:
    """True for vectors that are neither null nor hold null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def one_per_id(rows: DataFrame) -> DataFrame:
    """(id, vector), one row per id: of several vectors, the smallest by components in order.

    Copies of a row would otherwise take the places of other neighbours.
    """
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def vectors(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def in_blocks(rows: DataFrame, queries: DataFrame, keys: list[str], chunk_rows: int = CHUNK_ROWS,
              chunk_queries: int = CHUNK_QUERIES) -> tuple[DataFrame, DataFrame]:
    """(rows, queries), each as (block, id, vector), so that every row meets every query of its key.

    Keys with many rows or queries are split into chunks of bounded size, and
    every chunk of rows gets a block with every chunk of queries.
    """
    sizes = (rows.groupBy(*keys).agg(F.ceil(F.count("*") / chunk_rows).cast("int").alias("_r"))
             .join(queries.groupBy(*keys).agg(F.ceil(F.count("*") / chunk_queries).cast("int").alias("_q")), keys))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        spread = (side.join(sizes, keys)
                  .withColumn(f"{own}_no", F.pmod(F.xxhash64("id"), own).cast("int"))
                  .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1))))
        return spread.select(F.struct(*keys, "_r_no", "_q_no").alias("block"), "id", "vector")

    return dealt(rows, "_r", "_q"), dealt(queries, "_q", "_r")


def best_in_blocks(rows: DataFrame, queries: DataFrame, k: int, width: int, score: Score,
                   exact: Score | None = None, score_type: str = "double") -> DataFrame:
    """(query_id, vec_id, score): per block and query, the ``k`` rows with the lowest score.

    Within a block, ids of rows are distinct.  A row is no neighbour of the
    query with its own id; ties go to smaller ids.  With ``exact``, rows that are among the best up to rounding errors
    are scored again with it.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    arrow_type = {"double": pa.float64(), "bigint": pa.int64()}[score_type]

    def best(own: object, asked: np.ndarray, values: np.ndarray, ids: np.ndarray, near: np.ndarray):
        at = np.arange(len(values))
        if len(values) > k + 1:  # the own row may take one place
            cut = np.partition(values, k)[k]
            at = np.flatnonzero(values <= cut + (1e-9 * (1 + abs(cut)) if exact else 0))
        at = at[ids[at] != own]
        values = exact(asked[None], near[at])[0] if exact else values[at]
        first = np.argsort(values, kind="stable")[:k]
        return ids[at[first]], values[first]

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, near = np.array(right["id"].to_pylist()), vectors(right["vector"], width)
        order = np.argsort(ids, kind="stable")
        ids, near = ids[order], near[order]
        asked_ids, asked = left["id"].to_pylist(), vectors(left["vector"], width)
        out: list[tuple] = []
        step = max(1, TILE // max(1, len(ids)))
        for i in range(0, len(asked) if len(ids) else 0, step):
            tile = score(asked[i:i + step], near)
            for own, vector, values in zip(asked_ids[i:i + step], asked[i:i + step], tile):
                found, scores = best(own, vector, values, ids, near)
                out.append(([own] * len(found), found, scores))
        parts = [np.concatenate(part) for part in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table([pa.array(parts[0], left.schema.field("id").type),
                         pa.array(parts[1], right.schema.field("id").type), pa.array(parts[2], arrow_type)],
                        ["query_id", "vec_id", "score"])

    return queries.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(
        solve, f"query_id {id_type}, vec_id {id_type}, score {score_type}")


def best_overall(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` lowest scores of each query over all blocks."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
