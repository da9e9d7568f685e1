import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentflow.llm import packing


def placed_right(rows, capacity):
    """Each sequence is filled without gaps from 0 and not beyond its capacity."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_all_tokens_in_order(spark, odd_docs, no_docs):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(odd_docs, capacity=100).collect()
    for doc in odd_docs.collect():
        ids = np.array([*exact.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.id == doc.doc_id), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own)))
        assert sum(p.length for p in own) == len(ids)
        assert all(p.length == 100 for p in own[1:])
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert packing.pack_documents(no_docs).count() == 0


def test_special_token_and_long_runs_give_the_tokenizers_ids():
    folder = os.environ["TOKENIZER_DIR"]
    ids, exact = packing.TokenIds(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "it's 12  three\n\n four ", " " * 30_000 + "x", "é日本 don't", "ab" * 9_000):
        assert ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_bound_is_never_above_a_valid_packing(lengths):
    lengths = np.sort(np.array(lengths))[::-1]
    place, offset = packing.best_fit(lengths, 50)
    used = np.bincount(place, weights=lengths)
    assert used.max() <= 50 and (offset + lengths <= 50).all()
    size, count = np.unique(lengths, return_counts=True)
    bound = packing.sequences_needed(packing.fractional_bound(size, count, 50))
    assert -(-lengths.sum() // 50) <= bound <= len(used)


def test_bound_sees_pieces_that_cannot_share():
    assert packing.fractional_bound(np.array([51]), np.array([10]), 100) == 10
    assert packing.sequences_needed(packing.fractional_bound(np.array([34]), np.array([9]), 100)) == 5


def test_exchanges_reach_the_bound(spark):
    random = np.random.default_rng(3)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(random.integers(1, 60, 3000))]
    pieces = spark.createDataFrame(rows, "id long, piece int, start long, length long, ids_crc32 long")
    found = packing.pack_pieces(pieces, capacity=100, group_size=200).collect()
    assert sorted(r.id for r in found) == list(range(3000))
    assert placed_right(found, 100) == -(-sum(r[3] for r in rows) // 100)


def test_every_row_is_packed_once(spark, odd_docs):
    doubled = odd_docs.unionAll(odd_docs)
    found = packing.pack_documents(doubled).collect()
    placed_right(found, 2048)
    assert len(found) == packing.token_pieces(doubled).count()
