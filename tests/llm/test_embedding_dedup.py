"""Tests for sorted-neighbourhood embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from firmscope.llm import embedding_dedup, jobs
from firmscope.llm.embedding_dedup import (
    SortedNeighbourhoodConfig,
    find_near_duplicate_vectors,
)
from firmscope.llm.tables import read_corpus_table
from tests.llm.support import add_conflicting_columns, reference_components
from tests.support import collect_tuples


def make_vectors_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def brute_force_dedup(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)
    components = reference_components(len(matrix), np.argwhere(adjacency))
    return [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(len(matrix))
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.standard_normal((1500, 48, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(1500) % 2, 0.9501, 0.9499)[:, None]
    matrix = np.vstack(
        [base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    actual = collect_tuples(
        find_near_duplicate_vectors(make_vectors_df(spark, list(matrix)))
    )
    expected = brute_force_dedup(matrix)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected)


@pytest.mark.parametrize("noise", [0.2, 0.12])
def test_clusters_larger_than_window_match_brute_force(large_plans, noise):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((40, 32))
    cluster_ids = np.repeat(np.arange(40), [300, 60, 17, 16, 15] + [3] * 35)
    matrix = centroids[cluster_ids] + noise * rng.standard_normal(
        (len(cluster_ids), 32)
    )
    matrix = np.vstack([matrix, matrix[::7], np.tile(matrix[0], (200, 1))])
    config = SortedNeighbourhoodConfig(
        recall=1 - 1e-7, window=16, passes_at_once=16, tile_rows=70
    )
    assert collect_tuples(
        find_near_duplicate_vectors(make_vectors_df(large_plans, list(matrix)), config)
    ) == brute_force_dedup(matrix)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    matrix = 1 + 0.02 * np.random.default_rng(3).standard_normal((20_000, 16))
    tiles = []
    original_in_tiles = embedding_dedup.in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "in_tiles",
        lambda *args, **kwargs: tiles.append(original_in_tiles(*args, **kwargs))
        or tiles[0],
    )
    result_df = find_near_duplicate_vectors(make_vectors_df(spark, list(matrix)))
    assert set(collect_tuples(result_df, "n_links", "component_id")) == {(19_999, 0)}
    assert tiles[0].count() < len(matrix)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    vectors_df = make_vectors_df(
        spark, invalid_vectors + valid_vectors, [*range(12), 20, 20, None, 21, 22, 23]
    )
    assert collect_tuples(
        find_near_duplicate_vectors(add_conflicting_columns(vectors_df))
    ) == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]
    assert collect_tuples(find_near_duplicate_vectors(make_vectors_df(spark, []))) == []


@pytest.mark.parametrize("n_vectors", [0, 10**3, 10**6, 10**11])
def test_layout_meets_target_recall_at_any_scale(n_vectors):
    run_bits, n_passes = SortedNeighbourhoodConfig().layout(n_vectors)
    assert n_vectors / 2**run_bits <= 16
    assert 1 - (1 - 0.8989**run_bits) ** n_passes >= 0.989


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    assert collect_tuples(
        jobs.embedding_duplicates(spark, sample_dir)
    ) == brute_force_dedup(np.array([row[1] for row in rows]))
