import itertools

import numpy as np
import xxhash
from pyspark.sql import functions as F

from talentflow.llm import simhash
from talentflow.llm.components import component_roots
from talentflow.llm.shared import word_runs


def slow_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(codes, links):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {c: find(c) for c in codes}


def test_fingerprints_match_bit_by_bit_count(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    found = dict(simhash.fingerprints(odd_docs).collect())
    assert found == {r.doc_id: slow_fingerprint(r.text) for r in rows}


def test_word_runs_share_only_the_overlap():
    text = b" ".join(b"w%d" % i for i in range(1000))
    runs = list(word_runs(text, overlap=2, size=100))
    assert len(runs) > 10
    shingles = [tuple(r[i:i + 3]) for r in runs for i in range(len(r) - 2)]
    words = text.split()
    assert shingles == [tuple(words[i:i + 3]) for i in range(998)]


def test_close_pairs_finds_all_pairs_within_the_distance(spark):
    random = np.random.default_rng(1)
    codes = set()
    for centre in random.integers(-2**63, 2**63, 12):
        for flips in range(6):
            bits = random.choice(64, flips, replace=False)
            codes.add(int(centre) ^ int(np.bitwise_xor.reduce(np.int64(1) << bits.astype(np.int64), initial=np.int64(0))))
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    for limit in (0, 1, 3, 4):
        found = {tuple(r) for r in simhash.close_pairs(frame, limit).collect()}
        assert found == {(a, b) for a, b in itertools.combinations(sorted(codes), 2)
                         if bin((a ^ b) & (1 << 64) - 1).count("1") <= limit}


def test_variants_of_fingerprints_are_not_broadcast(spark):
    pairs = simhash.close_pairs(spark.range(5000).select(F.xxhash64("id").alias("fingerprint")))
    pairs.collect()
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_component_roots_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = dict(component_roots(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
    assert component_roots(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_copies_and_near_copies_share_a_component(spark, odd_docs, no_docs):
    base = " ".join(f"term{i % 97}x{i}" for i in range(2000))
    texts = [base, "quite another text about nothing in particular", base.upper(), base + " end", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4}
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4] and kept.columns == docs.columns
    twice = simhash.without_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in twice.collect()) == [0, 1, 4]
    assert simhash.near_duplicates(no_docs).count() == 0
    codes = {r.id: r.fingerprint for r in simhash.near_duplicates(odd_docs).collect()}
    links = [(a, b) for a, b in itertools.combinations(codes, 2)
             if bin((codes[a] ^ codes[b]) & (1 << 64) - 1).count("1") <= 3]
    assert {r.id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()} == components(codes, links)


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f g")], "doc_id long, text string")
    assert simhash.near_duplicates(docs).where(F.col("id") == 1).count() == 2
