"""Vector operators, wavelet matrices and components against brute force, odd rows included."""
from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pricecast.llm import components, embedding_dedup, vector_search
from pricecast.llm.wavelet import WaveletMatrix

VECTORS = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((150, 16))
    near = x[:60] + 0.07 * rng.standard_normal((60, 16))
    crowd = x[0] + 0.02 * rng.standard_normal((200, 16))
    x = np.concatenate([x, near, crowd, x[5:9], x[5:9]]).astype(np.float32)
    return [(k, v.tolist(), k % 3) for k, v in enumerate(x)]


ODD = [(1_000, None, 1), (1_001, [0.0] * 16, 1), (1_002, [float("nan")] * 16, 1), (1_003, [None, *[1.0] * 15], 1),
       (1_004, [float("inf")] * 16, 1), (1_005, [1.0, 2.0], 1), (1_006, [], 1)]


def test_near_vectors_match_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    table = spark.createDataFrame([*vectors, *ODD], VECTORS).selectExpr("*", "1 as row", "2 as component", "3 as copies")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(table).collect()}
    x = np.array([v for _, v, _ in vectors], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    a, b = np.nonzero(near)
    label = components.spanning_labels(a, b, len(x))
    want = {k: (int(near[k].sum()) - 1, int(label[k]), k == label[k]) for k in range(len(x))}
    want |= {k: (0, k, True) for k, _, _ in ODD}
    assert got == want
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [64, 2])
def test_pairs_right_above_the_threshold_are_found(spark, bucket_rows):
    rng = np.random.default_rng(6)
    x, y = rng.standard_normal((2, 3_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.955, (3_000, 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * y])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(both)], "vec_id bigint, embedding array<double>")
    found = embedding_dedup.near_vectors(table, bucket_rows=bucket_rows).where("n_links = 1 and component_id = vec_id % 3000").count()
    assert found >= 0.999 * 6_000


def test_comparisons_grow_far_slower_than_the_table():
    met = []
    for n in (10_000, 100_000, 1_000_000):
        n_tables, n_bits = embedding_dedup.hash_tables(n, 0.95, 64, 1e-4)
        met.append(n_tables * n / 2 ** n_bits)
    assert met[1] < 2 * met[0] and met[2] < 2 * met[1]
    assert embedding_dedup.hash_tables(0, 1.0, 64, 1e-4) == (1, 4)


def test_search_matches_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "SLICE_ROWS", 16)
    large = [(1_007, [3e6, -40_000.0], 1), (1_010, [-9_000.5, 2.0], 1)]
    table = spark.createDataFrame([*vectors, vectors[3], *ODD, *large, (None, [1.0] * 16, 0)], VECTORS).selectExpr("*", "1 as ring", "2 as score")
    points = vector_search.quantized(table)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           vector_search.largest_inner_products(points, points.where("vec_id % 10 = 0"), k=5, n_pivots=8, sample_rows=64).collect()}
    whole = {k: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for k, v, _ in [*vectors, ODD[1], ODD[5], *large]}
    want = {}
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q and len(v) == len(whole[q]))[:5]
            want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert got == want
    few = points.where("vec_id < 3")
    assert Counter(r.query_id for r in vector_search.largest_inner_products(few, few).collect()) == {0: 2, 1: 2, 2: 2}
    assert vector_search.largest_inner_products(few.limit(0), few).count() == 0


def test_search_among_equal_vectors(spark):
    x = np.random.default_rng(5).integers(-9, 10, (300, 8))
    x[::3] = x[0]
    x[1::30] = x[0] + np.eye(8, dtype=int)[0]
    points = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id bigint, vector array<int>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           vector_search.largest_inner_products(points, points.where("vec_id % 10 < 2")).collect()}
    want = {}
    for q in range(300):
        if q % 10 < 2:
            best = sorted((-int(x[q] @ v), k) for k, v in enumerate(x) if k != q)[:5]
            want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert got == want


def test_search_cuts_queries_into_blocks(spark, vectors, monkeypatch):
    search = vector_search._search

    def bounded(points, queries, *rest):
        assert len(queries) <= 100, "too many queries in one task"
        return search(points, queries, *rest)

    points = vector_search.quantized(spark.createDataFrame(vectors, VECTORS))
    whole = vector_search.largest_inner_products(points, points).collect()
    monkeypatch.setattr(vector_search, "_search", bounded)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 60)
    monkeypatch.setattr(vector_search, "VISIT_ROWS", 7)
    assert sorted(vector_search.largest_inner_products(points, points, n_pivots=2).collect()) == sorted(whole)
    parts = list(vector_search._repeated(np.array([3, 1, 6]), 4))
    assert [len(index) for index, _ in parts] == [4, 4, 2]
    assert np.concatenate(parts, axis=1).tolist() == [[0, 0, 0, 1, 2, 2, 2, 2, 2, 2], [0, 1, 2, 0, 0, 1, 2, 3, 4, 5]]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], list(range(40)), [70_000, 1, 70_000]])
def test_wavelet_small(values):
    matrix, about = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(values, dtype=np.uint32)).to_bytes({"x": 1}))
    assert about == {"x": 1} and matrix.values().tolist() == values and [matrix[k] for k in range(len(values))] == values


def test_wavelet_answers_queries():
    values = np.random.default_rng(3).zipf(1.3, 5_000).clip(max=50_000).astype(np.uint32)
    matrix, _ = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes({}))
    assert np.array_equal(matrix.values(), values)
    for at in range(0, 5_000, 37):
        value = int(values[at])
        before = int((values[:at] == value).sum())
        assert matrix[at] == value and matrix.count(value, at) == before and matrix.find(value, before) == at
    assert matrix.count(1 << 40) == matrix.count(60_000) == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 300)] + [(-5, 299), (400, 400), (501, 500), (500, 501)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {k: -5 for k in range(100, 300)} | {501: 500}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
