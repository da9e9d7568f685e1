import itertools
import random

import numpy as np

from talentflow.llm import minhash


def slow_set(text, shingle=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def slow_components(texts, percent=80):
    """{id: (number of shingles, component)} by comparing all pairs."""
    sets = {key: slow_set(text) for key, text in texts.items()}
    component = {key: key for key in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {k: new if c == old else c for k, c in component.items()}
    return {key: (len(sets[key]), component[key]) for key in texts}


def similar(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.id: (r.n_shingles, r.component_id) for r in minhash.similar_documents(docs).collect()}


def test_families_chains_and_shared_passages_match_all_pairs(spark):
    pick = random.Random(4)
    passage = [f"common{i}" for i in range(60)]
    texts = {}
    for family in range(12):
        base = [f"w{pick.randint(0, 400)}" for _ in range(120)] + passage
        for copy in range(25):
            words = list(base)
            for _ in range(pick.choice([0, 1, 2, 4, 6])):
                words[pick.randrange(120)] = f"new{pick.randint(0, 10_000)}"
            texts[len(texts)] = " ".join(words) if copy % 2 else " ".join(words).upper() + " \n"
            if copy % 5 == 4:
                base = words  # later copies drift away from the first
    expected = slow_components(texts)
    assert 12 <= len({c for _, c in expected.values()}) < 200
    assert similar(spark, texts) == expected


def test_pairs_at_the_threshold(spark):
    words = [f"a{i}" for i in range(93)]  # 90 shingles
    texts = {1: " ".join(words), 2: " ".join(words[:75]), 3: " ".join(words[:74]), 4: "a b c", 5: "a b", 6: "A  b c"}
    # 72 of 90 shingles are exactly 80 percent, 71 are less, but 3 is close to 2.
    assert similar(spark, texts) == {1: (90, 1), 2: (72, 1), 3: (71, 1), 4: (1, 4), 5: (1, 5), 6: (1, 4)}
    del texts[2]
    assert similar(spark, texts)[3] == (71, 3)


def test_borderline_copies_of_one_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    pick, counts, confirmed = random.Random(7), [], minhash._confirmed

    def counted(pairs, *args):
        counts.append(pairs.distinct().count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    words, texts = [f"w{i}" for i in range(150)], {}
    for copy in range(240):
        # Half of the copies are whole; the others lack five words and share less than 80 percent with those.
        left_out = {10 * place + pick.randrange(10) for place in pick.sample(range(1, 14), 5)} if copy % 2 else ()
        texts[copy] = " ".join(word for i, word in enumerate(words) if i not in left_out) + f" end{copy}"
    expected = slow_components(texts)
    assert len({c for _, c in expected.values()}) > 20
    assert similar(spark, texts) == expected
    assert max(counts) < 5 * len(texts)


def test_odd_rows(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    found = minhash.similar_documents(odd_docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == slow_components(texts)
    assert minhash.similar_documents(no_docs).count() == 0
    docs = spark.createDataFrame([(3, "one two three four"), (None, "one two three four"), (None, "alone"), (3, "else"),
                                  (None, None)], "doc_id long, text string")
    found = sorted(minhash.similar_documents(docs).collect(), key=str)
    assert [(r.id, r.n_shingles, r.component_id) for r in found] == [(3, 1, 3), (3, 1, 3), (None, 0, None), (None, 1, 3),
                                                                   (None, 1, None)]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i % 997} v{i % 13}" for i in range(200_000)).encode()
    whole = minhash.shingle_set(text, minhash._WordHashes(), 4)
    assert len(whole) == len(slow_set(text.decode()))
    monkeypatch.setattr(minhash, "PART", 10)
    assert np.array_equal(minhash.signature(whole[:999]), minhash.signature(whole[:999][::-1].copy()))
