"""Approximate nearest neighbours by multiprobe hashing.

Each hash table cuts several random projections into cells of equal width
(p-stable hashing for Euclidean distance); a row lies in one bucket per
table.  For a query, every bucket around its own is rated by the probability
that a neighbour at the usual distance falls into it, and buckets are visited
from the most likely down until the expected success is reached.  Rows found
in any table are ranked by their exact distance.

Where near neighbours are hardly nearer than any other rows, many buckets
must be visited; the more the data clusters, the fewer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.blocks import best_in_blocks, best_overall, in_blocks, one_per_id, usable, vectors
from talentflow.llm.shared import settled, share_of_rows

AROUND = np.arange(-2, 3)  # cells looked at in each direction


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances from component differences, exact to rounding."""
    return np.sqrt(((b[None] - a[:, None]) ** 2).sum(axis=2))


_normal = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)), otypes=[float])


@dataclass
class HashTables:
    """Random projections and cell borders of every table."""

    projections: np.ndarray  # table, component, projection
    shifts: np.ndarray  # table, projection
    cell: float
    reach: float

    @classmethod
    def draw(cls, tables: int, width: int, hashes: int, reach: float, seed: int) -> HashTables:
        """Tables for neighbours at distance ``reach``; cells are half as wide again."""
        random, cell = np.random.default_rng(seed), 1.5 * reach
        return cls(random.standard_normal((tables, width, hashes)), random.uniform(0, cell, (tables, hashes)),
                   cell, reach)

    def places(self, table: int, rows: np.ndarray) -> np.ndarray:
        """Positions along the table's projections, in cells."""
        return (rows @ self.projections[table] + self.shifts[table]) / self.cell

    def probes(self, place: np.ndarray, success: float) -> np.ndarray:
        """Buckets in falling order of the chance to hold a neighbour, until ``success`` is expected."""
        own = np.floor(place)
        edges = (own[:, None] + np.append(AROUND, AROUND[-1] + 1) - place[:, None]) * self.cell / self.reach
        chances = np.diff(_normal(edges), axis=1)
        joint = chances[0]
        for more in chances[1:]:
            joint = np.multiply.outer(joint, more)
        order = np.argsort(-joint, axis=None, kind="stable")
        enough = np.searchsorted(np.cumsum(joint.ravel()[order]), success) + 1
        steps = np.stack(np.unravel_index(order[:enough], joint.shape), axis=1)
        return own + AROUND[steps]


def _hashed(rows: DataFrame, tables: HashTables, width: int, success: float | None = None) -> DataFrame:
    """(bucket, id, vector) of rows: their own bucket in each table, or with ``success`` all to visit."""
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            matrix = vectors(part.column(1), width)
            for table in range(len(tables.shifts)):
                places = tables.places(table, matrix)
                cells = [tables.probes(p, success) if success else np.floor(p)[None] for p in places]
                at = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                names = [f"{table}:" + ",".join(map(str, c)) for own in cells for c in own.astype(np.int64).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
                    c.take(pa.array(at)) for c in part.columns)], ["bucket", "id", "vector"])

    return rows.mapInArrow(batches, f"bucket string, id {kinds['id']}, vector {kinds['vector']}")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = 2, success: float = 0.95,
                       sample_rows: int = 100, seed: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query is not its own neighbour.  The usual distance of a
    neighbour is measured for about ``sample_rows`` queries against all rows;
    everything else covers every row.  Queries for which the tables hold fewer
    than ``k`` rows are answered by comparing them with all rows, so only
    tables with fewer rows give fewer neighbours.

    Vectors that are null, zero or hold null or non-finite components take no
    part.  Shorter vectors count as padded with zeros.  Rows that repeat an id
    count once, with the smallest of their vectors by components in order.
    """
    def sound(df: DataFrame) -> DataFrame:
        return settled(one_per_id(df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                                  .where(usable("vector") & F.exists("vector", lambda x: x != 0))))

    rows, queries = sound(rows), sound(queries)
    number, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = queries.count()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)

    def against_all(some: DataFrame) -> DataFrame:
        blocks = in_blocks(rows.withColumn("part", F.lit(0)), some.withColumn("part", F.lit(0)), ["part"])
        return best_overall(best_in_blocks(*blocks, k, width, squared_distances, distances), k)

    sample = queries.where(share_of_rows(F.col("id"), min(1.0, sample_rows / max(1, asked)), seed))
    usual = against_all(sample).groupBy("query_id").agg(F.max("score").alias("far")).agg(
        F.percentile("far", 0.9)).first()[0]
    if not usual:
        return against_all(queries)
    hashes = max(2, round(math.log2(number) / 5))
    index = HashTables.draw(tables, width, hashes, usual, seed)
    # Success in all tables together, if each finds a neighbour independently.
    each = 1 - (1 - success) ** (1 / tables)
    blocks = in_blocks(_hashed(rows, index, width), _hashed(queries, index, width, each), ["bucket"])
    found = settled(best_overall(best_in_blocks(*blocks, k, width, squared_distances, distances), k))
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = settled(queries.join(complete, "id", "left_anti"))
    if rest.isEmpty():
        return found
    return found.join(complete, found["query_id"] == complete["id"], "left_semi").unionByName(against_all(rest))
