"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. On
average this removes a constant fraction of the nodes regardless of topology, so even a long chain
converges in a logarithmic number of iterations over shrinking data. High-degree nodes are only
aggregated and joined; their edges are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# Arrow batches buffered per task: one million edges at Spark's default batch size.
BATCHES_AT_ONCE = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative node of its ``component``.

    ``input_edges`` must have two non-null columns holding the endpoints of each edge.
    """
    edges = materialize(
        _shortcut_local_edges(input_edges.toDF("a", "b"), seed=0), "edges"
    )
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_compute_merge_targets(edges, seed=len(mappings)), "merges")
        )
        edges = materialize(
            _shortcut_local_edges(
                _contract_edges(edges, mappings[-1]), seed=len(mappings)
            ),
            "edges",
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = split_join(mapping, final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_sql = ", ".join(
        f"struct(xxhash64({seed}, {col}), {col} AS id)" for col in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({endpoints_sql}) AS target"
        )
        .groupBy("node")
        .agg(F.expr("min(target).id AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.transform(split_join, mapping.toDF("a", "new_a"), "a")
        .transform(split_join, mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _shortcut_local_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Connect each node directly to the lowest-hash node reachable within its partition.

    This preserves connectivity and lets the next iteration merge each local component in one step,
    avoiding a long tail of iterations once the graph is small.
    """

    def find_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
        """Run union-find over the edges, always attaching the higher root to the lower one."""
        parent = np.arange(node_count)
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        return parent

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_AT_ONCE)):
            endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
            hash_order = np.argsort(np.concatenate([table["hash_a"], table["hash_b"]]))
            nodes = endpoints.take(hash_order).unique()
            a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            roots = nodes.take(find_roots(a, b, len(nodes)))
            yield pa.record_batch([nodes, roots], ["a", "b"])

    hashed_df = edges.selectExpr(
        "*", *[f"xxhash64({seed}, {col}) AS hash_{col}" for col in "ab"]
    )
    return hashed_df.mapInArrow(link_to_roots, edges.schema)
