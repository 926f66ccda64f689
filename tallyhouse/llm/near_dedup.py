"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Two documents are candidates if their signatures match in any band, and are linked if the Jaccard
similarity of their full shingle sets meets the threshold. Buckets are neither capped nor expanded
into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against one pivot, the most frequent minimum node across its buckets. This
   resolves a near-duplicate cluster of any size in linear time. Where many nodes remain unmerged,
   random pivots are tried for as long as they keep merging clusters.
3. Buckets that still span several clusters are split into tiles of bounded size. A task verifies a
   tile's candidates, uses union-find to skip connected pairs, and returns only a spanning forest.
4. The forests are merged into connected components.

Documents with no words or a null id are never linked. Rows that share an id are treated as one
document, linked through any of its texts. Texts are never truncated, and null texts have no words.
Extra columns may have any name and do not affect grouping. Empty input produces empty output.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    indices_within_groups,
    list_lengths,
)
from tallyhouse.llm.bitsets import split_by_keys
from tallyhouse.llm.superminhash import (
    compute_band_hashes,
    compute_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.texts import map_texts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

MAX_BAND_ROWS = 16

# A tile pairs two blocks of about BLOCK_SHINGLES shingles. Each node adds a fixed overhead of
# NODE_SHINGLES, which also bounds the number of nodes per block.
BLOCK_SHINGLES = 500_000
NODE_SHINGLES = 250

# Random pivots per pool in each round, and the fraction of clusters a round must merge to continue.
PIVOTS_PER_POOL = 8
MIN_PROGRESS = 0.2

EDGES_PER_TASK = 1_000_000


class SimilarityConfig(NamedTuple):
    """Near duplicates meet a Jaccard ``threshold`` on shingles of ``shingle_words`` words.

    Each of the ``bands`` uses as many rows as possible while keeping the false negative rate at the
    threshold within ``max_miss``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    max_miss: float = 1e-5

    def band_rows(self) -> int:
        """Return the number of signature values in a band."""
        if 0 < self.threshold <= 1:
            for rows in range(MAX_BAND_ROWS, 0, -1):
                if (1 - self.threshold**rows) ** self.bands <= self.max_miss:
                    return rows
        raise ValueError(
            f"{self.bands} bands can't find pairs at the threshold {self.threshold}"
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each component is identified by its smallest ``doc_id``, and that document is marked ``kept``.
    """
    sketches = materialize(
        documents.select("doc_id", _compute_lsh_sketch(config).alias("own")).select(
            "doc_id", "own.*"
        ),
        "sketches",
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = valid_sketches.groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").cast("long").alias("node"), F.first("buckets").alias("buckets")
    )
    duplicates = split_join(
        valid_sketches, nodes.select("set_id", "node"), "set_id"
    ).filter("doc_id != node")
    bucket_members = _find_candidate_buckets(nodes)
    shingle_sets = _compute_candidate_shingles(
        documents, bucket_members, config.shingle_words
    )
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    cluster_edges, unresolved_nodes = _link_to_pivots(
        bucket_members, shingle_sets, threshold
    )
    forest_edges = _links_in_tiles(
        _assign_tiles(unresolved_nodes, shingle_sets), threshold
    )
    edges = materialize(
        cluster_edges.union(forest_edges).union(duplicates.select("doc_id", "node")),
        "links",
    )
    components = _find_connected_components(edges).toDF("doc_id", "smallest")
    return (
        split_join(sketches, components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_copies(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Only likely duplicates are shuffled."""
    groups = find_near_duplicate_groups(documents, config)
    duplicate_ids = materialize(
        groups.filter("NOT kept").select("doc_id").distinct(), "dropped-ids"
    )
    candidate_docs, unmatched_docs = split_by_keys(documents, "doc_id", duplicate_ids)
    is_duplicate = candidate_docs["doc_id"] == duplicate_ids["doc_id"]
    return unmatched_docs.union(
        candidate_docs.join(duplicate_ids, is_duplicate, "left_anti")
    )


def _compute_lsh_sketch(config: SimilarityConfig) -> Column:
    width = config.shingle_words
    num_bands = config.bands
    signature_size = num_bands * config.band_rows()

    def compute_sketches(texts: pa.StringArray) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            "set_id": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "buckets": build_list_array(
                compute_band_hashes(
                    compute_signatures(shingle_sets, signature_size), num_bands
                ).ravel(),
                [num_bands] * len(shingle_sets),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        compute_sketches, "n_shingles long, set_id binary, buckets array<long>"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, along with the bucket's ``pivot``."""
    bucket_members = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.expr("min(node) AS pivot"), F.expr("count(*) AS n")
    )
    pivots = materialize(bucket_stats.filter("n > 1").drop("n"), "pivots")
    candidate_members, _ = split_by_keys(bucket_members, "bucket", pivots)
    return materialize(
        split_join(candidate_members, pivots, "bucket"), "shared-buckets"
    )


def _compute_candidate_shingles(
    documents: DataFrame, bucket_members: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing every document's."""

    def compute_shingles(texts: pa.StringArray) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        return build_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        )

    candidate_ids = bucket_members.select(F.col("node").alias("doc_id"))
    candidate_docs, _ = split_by_keys(
        documents.select("doc_id", "text"), "doc_id", candidate_ids
    )
    texts = candidate_docs.join(
        candidate_ids.distinct(), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = texts.select(
        F.col("doc_id").cast("long").alias("node"),
        map_texts(compute_shingles, "array<long>").alias("shingles"),
    )
    return materialize(shingle_sets, "shingle-sets")


def _meets_jaccard_threshold(
    threshold: Fraction,
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
) -> Column | np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        intersection_size * threshold.denominator
        >= (size_sum - intersection_size) * threshold.numerator
    )


def _link_to_pivots(
    bucket_members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return edges from nodes to their cluster representatives, and the nodes still unresolved."""
    most_common_pivot = F.mode("pivot", deterministic=True).alias("pivot")
    pairs = (
        bucket_members.filter("node != pivot").groupBy("node").agg(most_common_pivot)
    )
    cluster_edges = materialize(
        _verify_candidate_pairs(pairs, shingle_sets, threshold), "stars"
    )
    num_clusters = math.inf
    for seed in itertools.count():
        unresolved_nodes = _find_unresolved_nodes(bucket_members, cluster_edges)
        oversized_pools = materialize(
            _count_pool_blocks(unresolved_nodes).filter("open_blocks > 1"),
            "crowded-pools",
        )
        if oversized_pools.isEmpty():
            break
        pool_nodes = split_join(unresolved_nodes, oversized_pools, "core")
        prev_num_clusters = num_clusters
        num_clusters = pool_nodes.select("star").distinct().count()
        if num_clusters > (1 - MIN_PROGRESS) * prev_num_clusters:
            break
        new_edges = materialize(
            _verify_candidate_pairs(
                _assign_random_pivots(pool_nodes, seed), shingle_sets, threshold
            ),
            "pivot-links",
        )
        cluster_edges = materialize(
            _find_connected_components(cluster_edges.union(new_edges)), "stars"
        )
    return cluster_edges, unresolved_nodes


def _assign_random_pivots(pool_nodes: DataFrame, seed: int) -> DataFrame:
    node_hash = F.xxhash64("node", F.lit(seed))
    salted_nodes = pool_nodes.select(
        "core", "node", F.pmod(node_hash, F.lit(PIVOTS_PER_POOL)).alias("team")
    )
    pivots = salted_nodes.groupBy("core", "team").agg(
        F.min_by("node", node_hash).alias("pivot")
    )
    return split_join(salted_nodes, pivots, ["core", "team"]).filter("node != pivot")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    return (
        pairs.join(shingle_sets, "node")
        .transform(split_join, shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .filter(
            _meets_jaccard_threshold(
                threshold,
                intersection_size,
                F.size("shingles") + F.size("pivot_shingles"),
            )
        )
        .select("node", "pivot")
    )


def _find_unresolved_nodes(
    bucket_members: DataFrame, cluster_edges: DataFrame
) -> DataFrame:
    """Return the nodes in buckets that span more than one cluster (``star``).

    Buckets are pooled by their largest cluster (``core``), so a group of near duplicates is
    shuffled for verification once rather than once per band.
    """
    clustered_members = bucket_members.join(
        cluster_edges.toDF("node", "star"), "node", "left"
    ).withColumn("star", F.coalesce("star", "node"))
    largest_clusters = (
        clustered_members.groupBy("bucket", "star")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("min_by(star, struct(-count, star)) AS core"),
            F.count("*").alias("stars"),
        )
        .filter("stars > 1")
    )
    return materialize(
        split_join(clustered_members, largest_clusters, "bucket")
        .groupBy("core", "star", "node", "n_shingles")
        .agg(F.collect_set("bucket").alias("buckets")),
        "unsettled",
    )


def _count_pool_blocks(unresolved_nodes: DataFrame) -> DataFrame:
    """Count each pool's total ``blocks``, and the ``open_blocks`` needed for its non-core nodes."""
    node_cost_sql = f"(n_shingles + {NODE_SHINGLES})"
    return unresolved_nodes.groupBy("core").agg(
        F.expr(
            f"ceil(sum(if(star = core, 0, {node_cost_sql})) / {BLOCK_SHINGLES}) AS open_blocks"
        ),
        F.expr(f"ceil(sum({node_cost_sql}) / {BLOCK_SHINGLES}) AS blocks"),
    )


def _assign_tiles(unresolved_nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Hash-partition each pool into blocks, and replicate each node to its block's tiles.

    Non-core nodes are assigned to the first blocks. The remaining blocks contain only core nodes,
    which are already connected, so no tile pairs two of those blocks.
    """
    partner_blocks = F.expr(
        "sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)"
    )
    return (
        split_join(unresolved_nodes, _count_pool_blocks(unresolved_nodes), "core")
        .withColumn(
            "block",
            F.expr("pmod(xxhash64(node), if(star = core, blocks, open_blocks))"),
        )
        .join(shingle_sets, "node")
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            "core",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            *["block", "star", "buckets", "shingles"],
        )
    )


class _EncodedShingleSets:
    """A tile's sets, dictionary-encoded for vectorised one-to-many intersections."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.sizes = list_lengths(lists).astype(np.int64)
        self._starts = sizes_to_offsets(self.sizes)
        self._codes = encoded.indices.to_numpy()
        self._holder = np.full(len(encoded.dictionary), -1, np.int32)

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each set in ``other_indices``."""
        self._holder[self._codes[self._starts[index] : self._starts[index + 1]]] = index
        sizes = self.sizes[other_indices]
        codes = self._codes[
            np.repeat(self._starts[other_indices], sizes) + indices_within_groups(sizes)
        ]
        return np.add.reduceat(
            self._holder[codes] == index, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )


def _links_in_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        shingles = _EncodedShingleSets(tile["shingles"])
        buckets = _EncodedShingleSets(tile["buckets"])
        roots = tile["star"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        partner_blocks = (
            tile["low_block"].to_numpy() + tile["high_block"].to_numpy() - blocks
        )
        is_unvisited = np.ones(tile.num_rows, bool)
        edges = []
        for node in np.flatnonzero(roots != tile["core"].to_numpy()):
            is_unvisited[node] = False
            size_sums = shingles.sizes + shingles.sizes[node]
            passes_size_filter = _meets_jaccard_threshold(
                threshold, shingles.sizes.clip(max=shingles.sizes[node]), size_sums
            )
            needs_comparison = (roots != roots[node]) & (blocks == partner_blocks[node])
            candidates = np.flatnonzero(
                is_unvisited & needs_comparison & passes_size_filter
            )
            candidates = candidates[buckets.shared(node, candidates) > 0]
            matches = candidates[
                _meets_jaccard_threshold(
                    threshold, shingles.shared(node, candidates), size_sums[candidates]
                )
            ]
            for root in set(roots[matches]):
                edges.append((root, roots[node]))
                roots[roots == root] = roots[node]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    by_tile = tiles.groupBy("core", "low_block", "high_block")
    return by_tile.applyInArrow(build_spanning_forest, "a long, b long")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, sizing partitions to fit a task's union-find."""
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    components = connected_components(edges.repartition(num_partitions))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return split_join(components, min_nodes, "component").select("node", "smallest")
