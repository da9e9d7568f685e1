"""Exact highest inner products by a Voronoi join.

One extra component gives all rows the same length, after which the highest
inner product with a query is the smallest Euclidean distance to it.  Rows
and queries are grouped by their nearest pivot.  From the rows' group
summaries (radius and smallest distances to the pivot) follows an upper bound
on the distance of the ``k``-th neighbour for each group of queries, and only
rows that can lie within it are sent to that group and compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.blocks import best_in_blocks, best_overall, in_blocks, one_per_id, usable, vectors
from talentflow.llm.neighbours import distances, squared_distances
from talentflow.llm.shared import settled, share_of_rows

SCALE = 256
EXACT = 2.0 ** 53  # whole numbers below this are exact as doubles
LONG = 2 ** 63


def quantized(rows: np.ndarray) -> np.ndarray:
    """Each component x as floor(256 x)."""
    return np.floor(SCALE * rows)


def minus_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Negated inner products of quantized vectors, exact; out of range, the nearest long."""
    a, b = quantized(a), quantized(b)
    if np.abs(a).sum(axis=1).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return -(a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = -(whole(a) @ whole(b).T)
    return np.clip(exact, 1 - LONG, LONG - 1).astype(np.int64)


def _nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = squared_distances(points, pivots).argmin(axis=1)
    return near, np.sqrt(((points - pivots[near]) ** 2).sum(axis=1))


def _grouped(rows: DataFrame, pivots: np.ndarray, width: int, length: float | None) -> DataFrame:
    """Add the nearest pivot and the distance to it; ``length`` is that of lifted rows, null for queries."""
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            pivot, far = _nearest_pivot(lifted(vectors(part.column(1), width), length), pivots)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pivot, pa.int64()), pa.array(far)],
                                             ["id", "vector", "pivot", "far"])

    return rows.mapInArrow(batches, f"id {kinds['id']}, vector {kinds['vector']}, pivot long, far double")


def lifted(rows: np.ndarray, length: float | None) -> np.ndarray:
    """Quantized vectors with a component that gives rows the same length; zero for queries."""
    rows = quantized(rows)
    extra = np.zeros(len(rows)) if length is None else np.sqrt(
        np.maximum(0, length ** 2 - (rows * rows).sum(axis=1)))
    return np.column_stack([rows, extra])


def distance_limits(between: np.ndarray, query_radius: np.ndarray, nearest: list[np.ndarray], k: int) -> np.ndarray:
    """Per group of queries, a distance within which each of them has ``k`` rows.

    ``between`` holds distances from query pivots to row pivots and
    ``nearest`` the smallest distances of each group's rows to their pivot.
    """
    limits = []
    for pivot, radius in zip(between, query_radius):
        upper = np.sort(np.concatenate([pivot[j] + near for j, near in enumerate(nearest)] or [np.empty(0)]))
        limits.append(radius + upper[k - 1] if len(upper) >= k else np.inf)
    return np.array(limits)


def highest_inner_products(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                           vector_col: str = "embedding", row_pivots: int = 32, group_queries: int = 512,
                           seed: int = 8) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each query.

    Components x count as floor(256 x), and scores are exact whole numbers.
    Ties go to the smaller id; a query's own row is left out; all rows are
    returned if there are fewer.  There are ``row_pivots`` groups of rows and
    one group for about ``group_queries`` queries.  Vectors that are null or
    hold null or non-finite components take no part; shorter ones count as
    padded with zeros.  Rows that repeat an id count once, with the smallest
    of their vectors by components in order.
    """
    def sound(df: DataFrame) -> DataFrame:
        return settled(one_per_id(df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                                  .where(usable("vector"))))

    rows, queries = sound(rows), sound(queries)
    # At least the squared length of the quantized vector.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * SCALE + 1, F.lit(2)))
    number, width, most = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    asked, wide = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, length = max(width or 1, wide or 1), float(np.sqrt(most or 0))

    def pivots(df: DataFrame, of: int, wanted: int, lift: float | None) -> np.ndarray:
        """A few of the vectors, picked by a hash of their id."""
        some = df.where(share_of_rows(F.col("id"), min(1.0, 2 * wanted / max(1, of) + 1e-6), seed))
        found = some.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toArrow()
        return lifted(vectors(found["vector"], width), lift) if len(found) else np.zeros((1, width + 1))

    near_rows = pivots(rows, number, row_pivots, length)
    near_queries = pivots(queries, asked, max(1, round(asked / group_queries)), None)
    rows = settled(_grouped(rows, near_rows, width, length))
    queries = settled(_grouped(queries, near_queries, width, None))

    # Summaries: one line per pivot.
    radius = np.zeros(len(near_queries))
    for pivot, far in queries.groupBy("pivot").agg(F.max("far")).collect():
        radius[pivot] = far
    # k + 1 rows, as one of them may be the query's own.
    near = [np.empty(0)] * len(near_rows)
    for pivot, found in smallest_distances(rows, k + 1).collect():
        near[pivot] = np.array(found)
    between = distances(near_queries, near_rows)
    limits = distance_limits(between, radius, near, k + 1) * (1 + 1e-9)

    # By the triangle inequality, rows outside these distances to their pivot are too far away.
    needed = rows.sparkSession.createDataFrame(
        [(i, j, float(between[i, j] - radius[i] - limits[i]), float(between[i, j] + radius[i] + limits[i]))
         for i in range(len(near_queries)) for j in range(len(near_rows))],
        "asking long, pivot long, least double, most double")
    sent = (rows.join(F.broadcast(needed), "pivot").where("far between least and most")
            .select("asking", "id", "vector"))
    blocks = in_blocks(sent, queries.select(F.col("pivot").alias("asking"), "id", "vector"), ["asking"])
    found = best_in_blocks(*blocks, k, width, minus_inner_products, score_type="bigint")
    return best_overall(found, k).withColumn("score", -F.col("score"))


def smallest_distances(rows: DataFrame, k: int) -> DataFrame:
    """(pivot, distances): the ``k`` smallest distances to each pivot, pre-aggregated in salted groups."""
    def least(df: DataFrame, keys: list[str], values: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(values)), 1, k).alias("near"))

    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(1024)))
    partial = least(salted, ["pivot", "salt"], "far")
    return least(partial.select("pivot", F.explode("near").alias("far")), ["pivot"], "far")
