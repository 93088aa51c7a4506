"""Test pivot index search against a brute-force scan."""

import math

import numpy as np
import pytest

from heftcast.llm import pivot_search
from heftcast.llm.pivot_search import build_index, quantize, search
from heftcast.session import create_local_df
from tests.llm import brute_force
from tests.support import apply_column_function


def table(spark, rows):
    return create_local_df(
        spark, list(rows), "vec_id long, vector array<long>"
    ).repartition(3)


def collect_search_results(index, queries_df, k):
    return sorted(map(tuple, search(index, queries_df, k).collect()))


def test_search_on_clustered_vectors_is_exact_and_prunes_distant_rings(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[np.arange(9_000) % 12] + rng.normal(0, 30, (9_000, 8))
    vectors = dict(enumerate(points.astype(int).tolist()))
    routed_dfs = []
    original_route = pivot_search._route

    def route_spy(*args):
        routed_dfs.append(original_route(*args))
        return routed_dfs[-1]

    monkeypatch.setattr(pivot_search, "_route", route_spy)
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, pivots=12)
    expected = brute_force.top_k_inner_products(vectors, range(0, 9_000, 451), 10)
    assert (
        collect_search_results(index, vectors_df.filter("vec_id % 451 = 0"), 10)
        == expected
    )
    assert (
        sum(df.count() for df in routed_dfs)
        < 20 * len(index.directory.value["ring"]) / 2
    )


def test_unprobed_rings_are_not_shuffled(spark, monkeypatch):
    vectors = {n: [1_000 if n % 2 else -1_000, n] for n in range(100)}
    shuffled_counts = []
    original_scan = pivot_search._scan

    def scan_spy(cells_df, *args):
        shuffled_counts.append(cells_df.filter("distance IS NOT NULL").count())
        return original_scan(cells_df, *args)

    monkeypatch.setattr(pivot_search, "_scan", scan_spy)
    vectors_df = table(spark, vectors.items())
    hits = collect_search_results(
        build_index(vectors_df, pivots=2), vectors_df.filter("vec_id = 7"), 10
    )
    assert (hits, shuffled_counts) == (
        brute_force.top_k_inner_products(vectors, [7], 10),
        [50],
    )


def test_handles_ties_duplicates_mixed_lengths_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {n: (rng.integers(-2, 3, 4) * (1 + n % 5)).tolist() for n in range(150)}
    vectors |= dict.fromkeys(range(200, 300), [9, 9, 9, 9])
    vectors |= {
        400: [],
        401: [7],
        402: [1, 1, 1, 1, 50],
        403: [2**30, 1],
        404: [2**30, 2],
    }
    vectors[405] = [0, 0, 2**58 + 1]
    edge_case_rows = [
        (None, [1]),
        (500, None),
        (501, [1, None]),
        (401, [7]),
        (401, [-7]),
    ]
    vectors_df = table(spark, [*vectors.items(), *edge_case_rows]).selectExpr(
        "*", "1 AS ring", "2 AS score"
    )
    query_ids = [0, 7, 250, 400, 401, 402, 403]
    index = build_index(vectors_df, pivots=5, ring_rows=8)
    queries_df = vectors_df.filter(vectors_df.vec_id.isin(*query_ids, 500, 501))
    assert collect_search_results(
        index, queries_df, 10
    ) == brute_force.top_k_inner_products(vectors, query_ids, 10)


@pytest.mark.parametrize("size", [0, 3])
def test_handles_fewer_than_k_vectors(spark, size):
    vectors = {n: [n - 1, 1] for n in range(size)}
    vectors_df = table(spark, vectors.items())
    assert collect_search_results(
        build_index(vectors_df), vectors_df, 10
    ) == brute_force.top_k_inner_products(vectors, vectors, 10)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    assert (
        apply_column_function(spark, quantize, values, "array<float>")
        == [[512, -1], []] + [None] * 5
    )
