"""Mix document sources to target weights.

Each source's documents are hashed into blocks of similar size.  A source
draws its blocks in random order, again from the start once all are drawn,
until its target is reached.  Of a block that exceeds what is left to the
target it takes the documents that fit, and goes on with the next blocks
until the target is reached or no document fits.
The exact numbers of blocks drawn are then split among output shards by a
tree: each node splits the block counts of its shards in two halves, as if
all drawn blocks had been shuffled together and cut in the middle
(a multivariate hypergeometric draw).  So every shard gets a random mixture,
no block goes to two shards, and nothing is shuffled globally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.shared import settled

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def source_targets(sizes: list[float], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Share the total of ``sizes`` by ``weights``; no target exceeds ``most`` times its size.

    What is above that limit is shared again by weight among the others.
    """
    targets, still, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while still:
        per_weight = left / sum(weights[i] for i in still)
        full = [i for i in sorted(still) if per_weight * weights[i] > most * sizes[i]]
        if not full:
            for i in still:
                targets[i] = per_weight * weights[i]
            break
        for i in full:
            targets[i] = most * float(sizes[i])
            left -= targets[i]
            still.remove(i)
    return targets


class SplittingTree:
    """Deals the blocks that each source draws to shards; any task can follow any path of it."""

    def __init__(self, drawn: list[int], shards: int, seed: int):
        self.drawn, self.shards, self.seed = np.array(drawn, np.int64), shards, seed
        self.left_counts: dict[tuple[int, int], np.ndarray] = {}

    def shard(self, source: int, position: int) -> int:
        """The shard that gets the ``position``-th block drawn by ``source``."""
        low, high, counts = 0, self.shards, self.drawn
        while high - low > 1:
            middle = (low + high) // 2
            left = self.left_counts.get((low, high))
            if left is None:
                size = int(counts.sum()) * (middle - low) // (high - low)
                left = np.random.default_rng([self.seed, low, high]).multivariate_hypergeometric(
                    counts, size, method="marginals")
                self.left_counts[low, high] = left
            if position < left[source]:
                high, counts = middle, left
            else:
                position -= int(left[source])
                low, counts = middle, counts - left
        return low


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block, in random order, as long as they fit in what the source still needs."""
    rows = rows.sort_values(["order", "key", "size"], ignore_index=True)
    room, taken = float(rows["room"].iloc[0]), []
    for size in rows["size"]:
        fits = size <= room
        taken.append(fits)
        room -= size if fits else 0
    return rows[taken]


def _documents_of(blocks: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """What the drawn ``blocks`` take of ``rows``: all documents up to size ``most``, or those that fit in ``room``."""
    copies = (rows.where("size > 0").select("key", "size", "source_no", "block").join(blocks, ["source_no", "block"])
              .where("size <= most").withColumn("order", F.xxhash64(F.lit(seed), "key", "copy")))
    part = (copies.where("words > room").groupBy("source_no", "copy", "block")
            .applyInPandas(_fill, copies.schema))
    return copies.where("words <= room").unionByName(part)


def _drawn_blocks(rows: DataFrame, targets: list[float], most_copies: int, seed: int) -> DataFrame:
    """(source_no, block, copy, turn, words, room, most): the blocks that sources draw, in the order of ``turn``.

    Each round draws blocks until one exceeds the room left to the target, and
    fills the room with documents of that one.  The next round goes on behind
    it with the documents that still fit, so few rounds are needed: a block
    of ordinary documents leaves room for small ones only.
    """
    turn_type = "struct<copy:int,place:bigint,block:bigint>"
    left, rounds = [(i, float(target), None) for i, target in enumerate(targets)], []
    while left or not rounds:
        rooms = rows.sparkSession.createDataFrame(left, f"source_no int, most double, last {turn_type}")
        blocks = (rows.select("source_no", "block", "size").join(F.broadcast(rooms), "source_no")
                  .where("size > 0 and size <= most")
                  .groupBy("source_no", "block", "most", "last").agg(F.sum("size").alias("words"))
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
                  # The order in which a source draws its blocks differs from pass to pass.
                  .withColumn("turn", F.struct("copy", F.xxhash64(F.lit(seed), "copy", "block").alias("place"),
                                               "block").cast(turn_type))
                  .where("last is null or turn > last"))
        in_order = Window.partitionBy("source_no").orderBy("turn")
        drawn = settled(blocks.withColumn("room", F.col("most") - F.sum("words").over(in_order) + F.col("words"))
                        .where("room >= 1").select("source_no", "block", "copy", "turn", "words", "room", "most"))
        rounds.append(drawn)
        last = drawn.where("words > room")
        taken = _documents_of(last, rows, seed).groupBy("source_no").agg(F.sum("size").alias("taken"))
        left = [tuple(r) for r in last.join(taken, "source_no", "left").select(
            "source_no", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("most"), "turn")
            .where("most >= 1").collect()]
    return reduce(DataFrame.unionByName, rounds)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cycle: tuple[float, ...] = CYCLE, most_copies: int = MOST_COPIES,
                block_words: int = 1 << 16, shard_blocks: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(documents, draws): what there is, and what the mix takes.

    ``documents`` has (key, size, source_size, target) per row of ``docs``;
    sizes are numbers of words.  ``draws`` has (key, size, copy, shard, place):
    one row each time the mix takes a document; within a shard, documents
    follow ``place``.  Sources in code point order, null last, weigh as in
    ``cycle``, repeated, and share the total size; none is taken more than
    ``most_copies`` times.  A source misses its target only by less than the
    smallest document it could still take.  Null texts have size 0; documents without words are
    not drawn.  ``key`` is the id; rows that repeat one are drawn on their own.
    The same input and seed give the same mix.

    The driver holds one row per source, nothing per document or block.
    """
    sized = settled(docs.select(F.col(id_col).alias("key"), F.col(source_col).alias("source"),
                                F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
                                .alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    sources = sources.sort_values("source", na_position="last", ignore_index=True)
    weights = [cycle[i % len(cycle)] for i in range(len(sources))]
    sources["target"] = source_targets(sources["source_size"].tolist(), weights, most_copies)
    # Parameters per source, found by its place in the order; a null source is a key like any other.
    per_source = docs.sparkSession.createDataFrame(
        [(None if pd.isna(s.source) else s.source, i, int(s.source_size), float(s.target),
          max(1, -(-int(s.source_size) // block_words))) for i, s in enumerate(sources.itertuples())],
        f"source {docs.schema[source_col].dataType.simpleString()}, source_no int, source_size long, "
        "target double, blocks long")
    rows = (sized.join(per_source, sized["source"].eqNullSafe(per_source["source"]))
            .select("key", "size", "source_no", "source_size", "target",
                    F.pmod(F.xxhash64(F.lit(seed), "key"), "blocks").alias("block")))

    position = Window.partitionBy("source_no").orderBy("turn")
    draws = settled(_drawn_blocks(rows, sources["target"].tolist(), most_copies, seed)
                    .withColumn("position", F.row_number().over(position) - 1).drop("turn"))
    drawn = {r[0]: r[1] for r in draws.groupBy("source_no").count().collect()}
    counts = [drawn.get(i, 0) for i in range(len(sources))]
    shards = max(1, -(-sum(counts) // shard_blocks))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = SplittingTree(counts, shards, seed)
        for part in parts:
            yield part.assign(shard=[tree.shard(s, p) for s, p in zip(part["source_no"], part["position"])])

    dealt = draws.mapInPandas(deal, draws.schema.simpleString()[len("struct<"):-1] + ",shard:bigint").drop("position")
    taken = _documents_of(dealt, rows, seed).select("key", "size", "copy", "shard", F.col("order").alias("place"))
    return rows.select("key", "size", "source_size", "target"), taken


def taken_sizes(documents: DataFrame, draws: DataFrame) -> DataFrame:
    """(key, size, source_size, target, taken) per document; ``taken`` counts repeats.

    Rows that repeat an id count as one document of their total size.
    """
    none = F.lit(None)
    every = documents.select("*", F.lit(0).cast("long").alias("taken")).unionByName(
        draws.select("key", none.cast("long").alias("size"), none.cast("long").alias("source_size"),
                     none.cast("double").alias("target"), F.col("size").alias("taken")))
    return every.groupBy("key").agg(F.sum("size").alias("size"), F.max("source_size").alias("source_size"),
                                    F.max("target").alias("target"), F.sum("taken").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, in random order within their shard.

    Documents without words carry no weight in a mix and are not drawn.  Rows
    that repeat an id are taken together, each at most as often as a source may
    be repeated; rows without an id count as sharing one.
    """
    _, draws = mix_sources(docs, id_col, text_col, source_col, **options)
    drawn = draws.groupBy(F.col("key").alias("_key"), F.col("copy").alias("_copy")).agg(
        F.min("shard").alias("_shard"), F.min("place").alias("_place"))
    return (docs.join(drawn, docs[id_col].eqNullSafe(drawn["_key"]))
            .repartition("_shard").sortWithinPartitions("_shard", "_place")
            .drop("_key", "_copy", "_shard", "_place"))
