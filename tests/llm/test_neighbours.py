"""Test nearest-neighbour graph construction and search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import neighbours, queries
from tests.support import rows_of

COLUMNS = "vec_id long, embedding array<double>"


def create_embeddings_df(spark, vectors):
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(table)


def validate_and_compute_recall(results, vectors, k):
    """Validate scores and ranking, and return recall@k against the exact nearest neighbours."""
    by_query = {}
    for query_id, rank, vec_id, score in sorted(results):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
        by_query.setdefault(query_id, []).append((-score, vec_id))
        assert rank == len(by_query[query_id])
    hits = []
    for query_id, nearest in by_query.items():
        assert nearest == sorted(set(nearest)) and len(nearest) == k
        ground_truth = [
            i
            for i in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if i != query_id
        ]
        hits += [vec_id in ground_truth[:k] for _, vec_id in nearest]
    return np.mean(hits)


def test_recall_on_embeddings_table(spark, large_data):
    table = pq.read_table(f"{large_data}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, large_data).collect()
    assert {row.query_id for row in results} == set(range(0, len(vectors), 20))
    assert validate_and_compute_recall(results, vectors, 20) >= 0.95


def test_recall_across_shards_with_varying_norms_and_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 24)) * rng.uniform(0.5, 1.5, (4500, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(1500, 24)) / 100
    embeddings_df = create_embeddings_df(spark, vectors)
    index = neighbours.build_index(embeddings_df, shard_rows=1500)
    assert index.shards == 3 and index.nodes.count() == len(vectors)
    results = neighbours.search(
        index, embeddings_df.filter("vec_id % 20 = 0"), 10
    ).collect()
    assert validate_and_compute_recall(results, vectors, 10) >= 0.9


def test_measured_recall_matches_brute_force_reference(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 32))
    embeddings_df = create_embeddings_df(spark, vectors)
    sparse_index = neighbours.build_index(
        embeddings_df, degree=3, shard_rows=600, max_iterations=1
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = validate_and_compute_recall(
        neighbours.search(sparse_index, queries_df, 10, beam_width=11).collect(),
        vectors,
        10,
    )
    assert expected < 0.9
    assert neighbours.measure_recall(
        sparse_index, queries_df, 10, beam_width=11
    ) == pytest.approx(expected)


def test_nn_descent_approximates_exact_neighbour_graph(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-vectors @ vectors.T)[:, 1:11]
    nodes = rows_of(
        neighbours.build_index(create_embeddings_df(spark, vectors), 10).nodes,
        "vec_id",
        "links",
    )
    assert (
        np.mean([np.isin(links[:10], ground_truth[node]) for node, links in nodes])
        > 0.95
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, -7.0]),
        (5, [-1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 1.0])], COLUMNS
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'extra' AS shard", "'extra' AS node", "'extra' AS score"
    )
    results_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id IN (0, 20, 24)"),
        20,
    )
    assert rows_of(results_df) == [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1e30)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = spark.createDataFrame(rows, COLUMNS)
    assert (
        neighbours.search(
            neighbours.build_index(embeddings_df), embeddings_df, 20
        ).collect()
        == []
    )
