import hashlib

import pytest
from pyspark.sql import functions as F

from talentflow.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(digests):
    """(root, siblings of each node up to it), level by level."""
    siblings, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for node, place in enumerate(at):
            run = range(place // 3 * 3, min(place // 3 * 3 + 3, len(digests)))
            siblings[node] += [digests[i] for i in run if i != place]
            at[node] = place // 3
        digests = [sha(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], siblings


def slow_proofs(rows):
    """{id: (leaf, subroot, root, proof)} of (id, source, digest) rows."""
    sources = {}
    for key, source, digest in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(source, []).append((key, digest))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: slow_tree([d for _, d in sources[s]]) for s in order}
    root, above = slow_tree([trees[s][0] for s in order])
    return {key: (digest, trees[s][0], root, sha(*trees[s][1][i], *above[n]))
            for n, s in enumerate(order) for i, (key, digest) in enumerate(sources[s])}


def leaves(spark, rows, changed=()):
    frame = spark.createDataFrame(rows, "id long, source string, digest string")
    return frame.withColumn("presented", F.when(F.col("id").isin(*changed), F.sha2("digest", 256))
                            .otherwise(F.col("digest"))).repartition(5)


@pytest.mark.parametrize("sizes", [[1], [3], [4, 1, 1, 1], [2187, 2], [2188, 1, 9], [7000, 5, 30, 1, 700]])
def test_roots_proofs_and_changed_rows(spark, sizes):
    names = [None, "", "a", "B", "é"]
    rows = [(i * 5 + n, names[n], sha(str(n), str(i))) for n, size in enumerate(sizes) for i in range(size)]
    changed = {row[0] for row in rows[::7]}
    found = merkle.build_manifest(leaves(spark, rows, changed)).verify().collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == slow_proofs(rows)
    assert len(found) == len(rows)
    assert {r.id for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_folded_root_is_the_root_of_the_changed_dataset(spark):
    rows = [(i, "ab"[i % 2], sha(str(i))) for i in range(5000)]
    found = {r.id: r for r in merkle.build_manifest(leaves(spark, rows, [4321])).verify().collect()}
    rows[4321] = (4321, "b", sha(rows[4321][2]))
    assert found[4321].folded_root == slow_proofs(rows)[0][2] != found[0].root


def test_leaves_tell_nulls_lengths_and_columns_apart(spark, odd_docs, no_docs):
    row = spark.createDataFrame([(7, None, "ä", "")], "a long, b string, c string, d string")
    assert row.select(merkle.leaf_digest("a", "b", "c", "d")).first()[0] == sha("1:7", "-", "2:ä", "0:")
    # Rows that repeat an id are leaves of their own.
    twice = odd_docs.union(odd_docs).select(F.col("doc_id").alias("id"), "source",
                                            merkle.leaf_digest("doc_id", "text").alias("digest"))
    found = merkle.build_manifest(twice.withColumn("presented", F.col("digest"))).verify()
    assert found.count() == 2 * odd_docs.count() and found.where("not verified").isEmpty()
    none = merkle.build_manifest(leaves(spark, []))
    assert none.root is None and none.verify().count() == 0
