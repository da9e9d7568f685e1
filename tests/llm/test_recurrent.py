import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentflow.llm import recurrent


def test_gradients_match_finite_differences():
    net = recurrent.RecurrentNetwork(np.ones(32 + recurrent.GROUPS), 32, hidden=4)
    net.weights = {name: w.astype(np.float64) for name, w in net.weights.items()}
    random = np.random.default_rng(1)
    rows = random.integers(1, 64, (3, 6))

    def run():
        state, kept, states = np.zeros((3, 4)), [], []
        for t in range(5):
            state, memory = net.step(state, rows[:, t])
            kept.append(memory)
            states.append(state)
        return kept, np.concatenate(states), rows[:, 1:].T.ravel()

    kept, states, after = run()
    grads = {name: np.zeros_like(w) for name, w in net.weights.items()}
    back = net._output_gradients(states, after, grads)
    net._backwards(kept, back.reshape(5, 3, 4), 0, grads)
    for name, w in net.weights.items():
        for at in [tuple(random.integers(0, n) for n in w.shape) for _ in range(5)]:
            losses = []
            for step in (1e-5, -2e-5):
                w[at] += step
                _, states, after = run()
                losses.append(-net.log_probabilities(states, after).mean())
            w[at] += 1e-5
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], abs=1e-6)


def test_probabilities_add_up_and_state_is_carried():
    net = recurrent.RecurrentNetwork(np.arange(64 + recurrent.GROUPS), 64, hidden=8)
    symbols = np.arange(64 + recurrent.GROUPS)
    states = np.repeat(np.random.default_rng(0).normal(size=(1, 8)).astype(np.float32), len(symbols), axis=0)
    assert np.exp(net.log_probabilities(states, symbols)).sum() == pytest.approx(1, abs=1e-4)
    text = [np.random.default_rng(i).integers(0, 96, n) for i, n in enumerate((300, 1, 70))]
    assert net.score(text, 0, window=16) == pytest.approx(net.score(text, 0, window=1000), rel=1e-5)
    assert net.score([text[2]], 0)[0] == pytest.approx(net.score(text, 0)[2], rel=1e-5)


def test_rare_words_have_the_place_of_their_group_and_are_not_kept():
    places = recurrent.Places({b" ": 0, b"the": 1})
    assert [places[w] for w in (b"the", b"cat", b"bat", b"dog")] == [1, 2 + (ord("t") & 31), 2 + (ord("t") & 31), 2 + (ord("g") & 31)]
    assert len(places) == 2


def base_scores(rows, held_out):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if not held_out(i) for w in words)
    total, different = sum(counts.values()), len(counts)
    return {i: (len(words), sum(counts[w] > 0 for w in words), total,
                sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words))
            for i, words in tokens.items()}


@pytest.mark.parametrize("common_words", [40, 200_000])
def test_base_scores_match_plain_counts(spark, odd_docs, no_docs, common_words):
    docs = odd_docs.union(odd_docs.limit(0))
    found = recurrent.score_documents(docs, F.col("doc_id") % 3 == 1, common_words=common_words).collect()
    truth = base_scores([(r.doc_id, r.text) for r in odd_docs.collect()], lambda i: i % 3 == 1)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == truth[r.id][:3] and r.held_out == (r.id % 3 == 1)
        assert r.base_score == pytest.approx(truth[r.id][3]) and r.score <= 0
    assert len(found) == len(truth)
    assert recurrent.score_documents(no_docs, F.lit(False)).count() == 0
    assert all(r.n_known == 0 for r in recurrent.score_documents(odd_docs, F.lit(True)).collect())


def test_network_beats_counts_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = recurrent.score_documents(docs, F.col("doc_id") % 5 == 1, common_words=5_000)
    truth = base_scores(docs.select("doc_id", "text").collect(), lambda i: i % 5 == 1)
    assert all(r.base_score == pytest.approx(truth[r.id][3]) and r.n_known == truth[r.id][1] for r in found.collect())
    own, base = found.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert own > base


def test_rows_that_repeat_an_id_are_scored_on_their_own(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (1, None)], "doc_id long, text string")
    found = recurrent.score_documents(docs, F.lit(False), common_words=1).collect()
    assert sorted((r.id or 0, r.n_tokens, r.n_known) for r in found) == [(0, 2, 2), (1, 1, 1), (1, 3, 3), (1, 3, 3)]
