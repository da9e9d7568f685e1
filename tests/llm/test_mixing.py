import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentflow.llm import mixing


def test_targets_share_by_weight_below_their_limit():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    # The first stops at 30; the rest is shared 2 : 1.
    assert mixing.source_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.source_targets([0, 0], [5, 2]) == [0, 0] and mixing.source_targets([], []) == []


def test_tree_splits_exact_counts_evenly():
    drawn = [50, 7, 0, 23]
    tree = mixing.SplittingTree(drawn, 8, seed=1)
    places = [(source, tree.shard(source, p)) for source, n in enumerate(drawn) for p in range(n)]
    assert set(Counter(shard for _, shard in places).values()) <= {10}
    again = mixing.SplittingTree(drawn, 8, seed=1)
    assert places == [(source, again.shard(source, p)) for source, n in enumerate(drawn) for p in range(n)]


def test_mix_reaches_targets(spark):
    random = np.random.default_rng(2)
    rows = [(i, "w " * int(random.integers(1, 40)), ["a", "a", "a", "b", None][i % 5]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"block_words": 500, "shard_blocks": 4}
    documents, draws = mixing.mix_sources(docs, **options)
    taken = mixing.taken_sizes(documents, draws).join(docs.withColumnRenamed("doc_id", "key"), "key")
    by_source = taken.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"),
                                            F.first("target").alias("target")).collect()
    total = sum(r["size"] for r in by_source)
    assert sum(r.target for r in by_source) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 40 for r in by_source)
    assert taken.where("taken > 3 * size").count() == 0
    assert draws.select("shard").distinct().count() > 10
    mix = mixing.mixed_documents(docs, **options)
    assert mix.columns == docs.columns and mix.count() == draws.count()
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, mixing.mix_sources(docs, **options)[1].collect()))


def test_long_documents_leave_no_room_unused(spark):
    # In "a", one document holds half the words; in "b", every tenth is longer than a block.
    rows = [(0, "w " * 20_000, "a")] + [(i, "w " * 20, "a") for i in range(1, 1001)]
    rows += [(i, "w " * (900 if i % 10 == 0 else 11), "b") for i in range(2000, 2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        documents, draws = mixing.mix_sources(docs, block_words=500, seed=seed)
        taken = mixing.taken_sizes(documents, draws).join(docs.withColumnRenamed("doc_id", "key"), "key")
        for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
            assert 0 <= r.target - r.taken < 20
        assert taken.where("taken > 3 * size").count() == 0


def test_odd_documents(spark, odd_docs, no_docs):
    found = mixing.taken_sizes(*mixing.mix_sources(odd_docs)).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {r["key"]: r["size"] for r in found} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert mixing.taken_sizes(*mixing.mix_sources(no_docs)).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (1, "c", "t"), (None, "d e f", "t"), (2, "", "s")],
                                 "doc_id long, text string, source string")
    found = {r["key"]: r for r in mixing.taken_sizes(*mixing.mix_sources(docs)).collect()}
    assert {key: r["size"] for key, r in found.items()} == {1: 5, None: 3, 2: 0}
    assert all(r["taken"] <= 3 * r["size"] for r in found.values())
    mix = [tuple(r) for r in mixing.mixed_documents(docs).collect()]
    assert mix and max(mix.count(row) for row in set(mix)) <= 2 * 3 and (2, "", "s") not in mix
    assert (None, "d e f", "t") in mix or found[None]["taken"] == 0
