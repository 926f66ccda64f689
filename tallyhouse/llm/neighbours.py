"""Approximate nearest neighbour search by inner product over a k-NN graph built with NN-descent.

NN-descent (Dong, Charikar and Li, WWW 2011) starts from a random graph. Each iteration self-joins
the graph to list every node's two-hop neighbours and keeps the nearest candidates.

Vectors are hash-partitioned by id into shards of bounded size, and edges never cross shards. As a
result, the joins shuffle only node indices, each greedy search runs within a single task, and
recall is independent of the number of vectors. Every query searches every shard.

Rows are dropped if the id is null, or if the vector is null, all zeros or contains a null or
non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
Shorter vectors are zero-padded. Only ``vec_id`` and ``embedding`` are read, and empty input
produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import build_list_array, list_lengths
from tallyhouse.llm.graph_search import (
    beam_search,
    select_nearest_candidates,
    scale_to_float32,
    add_reverse_edges,
)
from tallyhouse.sources.scratch import materialize

# Queries per task for a single shard, and queries per search batch within that task.
QUERY_BLOCK_ROWS = 20_000
SEARCH_BATCH_SIZE = 256

BEAM_WIDTH = 256

# Maps a shard's points and links and a batch of queries to one row of candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class GraphIndex(NamedTuple):
    """Sharded k-NN graph index.

    ``nodes`` holds each vector's ``shard``, ``node``, ``vec_id``, ``embedding`` and ``links``.
    """

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    degree: int = 20,
    shard_rows: int = 10_000,
    tolerance: float = 0.1,
    max_iterations: int = 10,
) -> GraphIndex:
    """Build a graph linking each vector to its ``degree`` approximate nearest neighbours.

    Each node also gets up to ``degree`` reverse edges. NN-descent stops once the fraction of edges
    changed in an iteration is at most ``tolerance``.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors = valid_vectors.count()
    num_shards = max(1, math.ceil(num_vectors / shard_rows))
    shard_window = Window.partitionBy("shard")
    points = materialize(
        valid_vectors.withColumn("shard", _hash_bucket(num_shards)).withColumns(
            {
                "node": F.row_number().over(shard_window.orderBy("vec_id")) - 1,
                "shard_size": F.count("*").over(shard_window),
            }
        ),
        "points",
    )
    graph = points.selectExpr(
        "shard",
        "node",
        f"transform(sequence(1, {degree}), i -> int(pmod(xxhash64(node, i), shard_size))) AS links",
    )
    for iteration in range(max_iterations):
        graph = materialize(
            _run_nn_descent_step(graph, points, degree, iteration), "graph"
        )
        if (
            graph.agg(F.sum("changes")).first()[0] or 0
        ) <= tolerance * degree * num_vectors:
            break
    nodes = points.join(graph, ["shard", "node"]).drop("shard_size", "changes")
    return GraphIndex(nodes, num_shards)


def search(
    index: GraphIndex, queries: DataFrame, count: int, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest neighbours.

    Each query returns ``count`` neighbours, or all if there are fewer, excluding the vector with
    its own id. Scores are exact in double precision, and ties are broken by the smaller id. A wider
    beam improves recall but takes longer; use :func:`measure_recall` to evaluate it.
    """
    return _search_top_k(
        index, queries, count, partial(beam_search, width=max(beam_width, count + 1))
    )


def measure_recall(
    index: GraphIndex, queries: DataFrame, count: int, beam_width: int = BEAM_WIDTH
) -> float:
    """Return the fraction of true nearest neighbours found by :func:`search`, or 1 if none exist.

    The ground truth is computed by brute force, one query block at a time. A few hundred queries
    are enough to tune the beam width for a new kind of embedding.
    """
    hits = search(index, queries, count, beam_width).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    ground_truth = _search_top_k(index, queries, count, _brute_force_candidates).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        F.expr("coalesce(try_divide(count(hit), count(*)), 1)")
    ).first()[0]


def _brute_force_candidates(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.tile(np.arange(len(points)), (len(queries), 1))


def _search_top_k(
    index: GraphIndex,
    queries: DataFrame,
    count: int,
    generate_candidates: CandidateGenerator,
) -> DataFrame:
    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if query_block.num_rows and shard.num_rows:
            results = _search_shard(
                query_block, shard.sort_by("node"), count, generate_candidates
            )
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table(results, pa.schema(types))

    valid_queries = _filter_valid_vectors(queries)
    num_blocks = max(1, math.ceil(valid_queries.count() / QUERY_BLOCK_ROWS))
    replicated_queries = valid_queries.withColumn(
        "block", _hash_bucket(num_blocks)
    ).withColumn("shard", _explode_buckets(index.shards))
    replicated_nodes = index.nodes.withColumn("block", _explode_buckets(num_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_queries.groupBy("shard", "block")
        .cogroup(replicated_nodes.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .filter("vec_id != query_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= count)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('Infinity'))")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _run_nn_descent_step(
    graph: DataFrame, points: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Update each node's edges to point to the nearest of its one-hop and two-hop neighbours."""

    def update_links(hops: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        indices_by_node = np.lexsort([hops["slot"], hops["node"]]).reshape(
            shard.num_rows, -1
        )
        neighbours = hops["via"].to_numpy()[indices_by_node]
        two_hop_neighbours = _to_adjacency_array(hops)[indices_by_node].reshape(
            shard.num_rows, -1
        )
        vectors = scale_to_float32(*_to_padded_matrices(shard))
        nearest = select_nearest_candidates(
            vectors, np.hstack([neighbours, two_hop_neighbours]), degree
        )
        is_unchanged = (
            nearest[:, :, np.newaxis] == neighbours[:, np.newaxis, :degree]
        ).any(axis=2)
        links = build_list_array(
            add_reverse_edges(nearest, seed).ravel(), [2 * degree] * shard.num_rows
        )
        columns = [shard["shard"], shard["node"], links, (~is_unchanged).sum(axis=1)]
        return pa.table(columns, ["shard", "node", "links", "changes"])

    first_hops = graph.select(
        "shard", "node", F.posexplode("links").alias("slot", "via")
    )
    second_hops = graph.select("shard", F.col("node").alias("via"), "links")
    return (
        first_hops.join(second_hops, ["shard", "via"])
        .groupBy("shard")
        .cogroup(
            points.selectExpr("shard AS shard", "node AS node", "embedding").groupBy(
                "shard"
            )
        )
        .applyInArrow(
            update_links, "shard int, node int, links array<int>, changes long"
        )
    )


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    count: int,
    generate_candidates: CandidateGenerator,
) -> dict:
    """Return the top ``count + 1`` matches per query, since one may be the query itself."""
    queries, points = _to_padded_matrices(query_block, shard)
    scaled_points = scale_to_float32(points)
    links = _to_adjacency_array(shard)
    nodes, scores = [], []
    for query_batch in np.array_split(
        queries, math.ceil(len(queries) / SEARCH_BATCH_SIZE)
    ):
        beams = generate_candidates(
            scaled_points, links, scale_to_float32(query_batch, axis=1)
        )
        exact_scores = np.array(
            [(points[beam] * query).sum(1) for query, beam in zip(query_batch, beams)]
        )
        top_indices = np.lexsort([beams, -exact_scores])[:, : count + 1]
        nodes.append(np.take_along_axis(beams, top_indices, axis=1))
        scores.append(np.take_along_axis(exact_scores, top_indices, axis=1))
    return {
        "query_id": np.repeat(query_block["vec_id"].to_numpy(), nodes[0].shape[1]),
        "vec_id": shard["vec_id"].to_numpy()[np.vstack(nodes).ravel()],
        "score": np.vstack(scores).ravel(),
    }


def _to_adjacency_array(rows: pa.Table) -> np.ndarray:
    links = [chunk.flatten().to_numpy() for chunk in rows["links"].chunks]
    return np.concatenate(links).reshape(rows.num_rows, -1)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Return each table's embeddings as a matrix, zero-padded to a common width."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    width = max(list_lengths(column).max() for column in columns)
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column in zip(matrices, columns, strict=True):
        matrix[np.arange(width) < list_lengths(column)[:, np.newaxis]] = (
            column.flatten().to_numpy()
        )
    return matrices
