import numpy as np
import pytest

from talentflow.llm import inner_product, neighbours

ODD = [(9000, None), (9001, []), (9002, [0.0] * 8), (9003, [None] + [1.0] * 7), (9004, [float("nan")] * 8),
       (9005, [float("inf")] * 8), (9006, [1.0, 2.0])]
SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def table(spark):
    """Clustered vectors, a large group of equal ones and odd rows; returns the frame and the sound vectors."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 8))
    matrix = (centres[random.integers(0, 20, 2000)] + 0.2 * random.normal(size=(2000, 8))).astype(np.float32)
    matrix[500:800] = matrix[500]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)] + [(i, v, "x") for i, v in ODD]
    sound = {i: np.array(v, np.float64) for i, v in enumerate(matrix)}
    sound[9006] = np.array([1.0, 2, 0, 0, 0, 0, 0, 0])
    return spark.createDataFrame(rows, SCHEMA), sound


def brute_force(sound, queries, k, score):
    out = {}
    for q in queries:
        values = sorted((score(sound[q], v), i) for i, v in sound.items() if i != q)[:k]
        out[q] = [(i, s) for s, i in values]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_neighbours_are_found_with_exact_distances(spark, table):
    frame, sound = table
    found = by_query(neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=5))
    queries = [i for i in sound if i % 20 == 0]
    truth = brute_force(sound, queries, 5, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    assert set(found) == set(queries) and all(len(v) == 5 for v in found.values())
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(s == pytest.approx(float(np.linalg.norm(sound[q] - sound[i])), abs=1e-12) for i, s in near)
    right = np.mean([len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 5 for q in queries])
    assert right >= 0.9


def test_recall_on_embeddings(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    sound = {r.vec_id: np.array(r.embedding, np.float64) for r in frame.collect()}
    found = by_query(neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0")))
    truth = brute_force(sound, found, 10, lambda a, b: float(np.linalg.norm(a - b)))
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 10 for q in found]) >= 0.9


def test_highest_inner_products_are_exact(spark, table):
    frame, sound = table
    found = by_query(inner_product.highest_inner_products(frame, frame.where("vec_id % 20 = 0"), group_queries=20))
    whole = {i: np.floor(256 * v).astype(int) for i, v in sound.items()} | {9001: np.zeros(8, int), 9002: np.zeros(8, int)}
    truth = brute_force(whole, [i for i in whole if i % 20 == 0], 5, lambda a, b: -int(a @ b))
    assert found == {q: [(i, -s) for i, s in near] for q, near in truth.items()}


def test_repeated_rows_count_once(spark, table):
    frame, sound = table
    twice = frame.union(frame).union(frame.where("vec_id < 100"))
    asked = twice.where("vec_id % 50 = 0 and vec_id < 2000")
    queries = range(0, 2000, 50)
    whole = {i: np.floor(256 * v).astype(int) for i, v in sound.items()} | {9001: np.zeros(8, int), 9002: np.zeros(8, int)}
    best = by_query(inner_product.highest_inner_products(twice, asked, group_queries=20))
    truth = brute_force(whole, queries, 5, lambda a, b: -int(a @ b))
    assert best == {q: [(i, -s) for i, s in near] for q, near in truth.items()}
    near = by_query(neighbours.nearest_neighbours(twice, asked, k=5))
    truth = brute_force(sound, queries, 5, lambda a, b: float(np.linalg.norm(a - b)))
    assert set(near) == set(queries) and all(len(v) == 5 for v in near.values())
    assert np.mean([len({i for i, _ in near[q]} & {i for i, _ in truth[q]}) / 5 for q in queries]) >= 0.9


def test_different_vectors_of_one_id(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [5.0, 0.0], ""), (1, [2.0, 9.0], ""), (1, None, "")], SCHEMA)
    asked = rows.where("vec_id = 0")
    assert by_query(inner_product.highest_inner_products(rows, asked)) == {0: [(1, 2 * 256 * 256)]}
    assert by_query(neighbours.nearest_neighbours(rows, asked)) == {0: [(1, pytest.approx(82 ** 0.5))]}


def test_small_and_empty_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, [3e38, 3e38], "")], SCHEMA)
    assert {q: [i for i, _ in near] for q, near in by_query(neighbours.nearest_neighbours(few, few)).items()} == {
        0: [1, 2], 1: [0, 2], 2: [0, 1]}
    assert {q: [i for i, _ in near] for q, near in by_query(inner_product.highest_inner_products(few, few)).items()} == {
        0: [2, 1], 1: [2, 0], 2: [0, 1]}  # products with the last vector exceed a long and tie
    none = few.where("false")
    assert neighbours.nearest_neighbours(none, none).count() == 0
    assert inner_product.highest_inner_products(none, none).count() == 0
