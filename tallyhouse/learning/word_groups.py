"""Cluster the full vocabulary by word co-occurrence.

Clustering is agglomerative: every word starts in its own cluster. In each iteration, a cluster
merges with the one it co-occurs with most significantly above chance, provided the lift between
them is comparable to the lift within each. This finds rare topics as well as common ones, and
leaves generic words unclustered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# Pair each word with this many following words, in shuffled order, so cost is linear in text length.
COOCCURRENCE_WINDOW = 12

# Minimum co-occurrence count and lift (observed / expected) for two clusters to merge.
MIN_COOCCURRENCES = 5
MIN_LIFT = 1.2

# The lift between two clusters must be at least this fraction of the lift within each.
MIN_COHESION = 0.5


def cluster_words(documents: DataFrame) -> DataFrame:
    """Return each clustered ``word`` with its label, ``theme``, which is a word from the cluster.

    ``documents`` holds each document's distinct ``words``. The number of clusters is determined by
    the data.
    """
    cooccurrences = materialize(_count_cooccurrences(documents), "word-meetings")
    assignments = cooccurrences.selectExpr("one AS word", "one AS theme").distinct()
    while not (
        merge_edges := materialize(_find_merge_targets(cooccurrences), "word-links")
    ).isEmpty():
        components = materialize(connected_components(merge_edges), "joined-groups")
        assignments = _relabel_clusters(assignments, components, "theme")
        relabelled = _relabel_clusters(
            _relabel_clusters(cooccurrences, components, "one"), components, "other"
        )
        cooccurrences = materialize(
            relabelled.groupBy("one", "other").agg(F.sum("met").alias("met")),
            "group-meetings",
        )
    multiword_clusters = cooccurrences.filter("one = other").selectExpr("one AS theme")
    return split_join(assignments, multiword_clusters, "theme").select("word", "theme")


def _count_cooccurrences(documents: DataFrame) -> DataFrame:
    """Count the co-occurrences of each word pair, emitting a row for each direction."""
    shuffled_words_sql = (
        "sort_array(transform(words, w -> struct(xxhash64(w, seed), w AS word))).word"
    )
    return (
        documents.withColumn("seed", F.xxhash64("words"))
        .selectExpr(f"explode(array({shuffled_words_sql})) AS words")
        .selectExpr(
            f"inline(transform(words, (a, i) -> struct(a, slice(words, i + 2, {COOCCURRENCE_WINDOW}))))"
        )
        .toDF("a", "following")
        .select("a", F.explode("following").alias("b"))
        .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(F.count("*").alias("met"))
        .selectExpr("stack(2, low, high, high, low) AS (one, other)", "met")
    )


def _find_merge_targets(cooccurrences: DataFrame) -> DataFrame:
    """Return an edge from each cluster to its best merge target, if it has one."""
    cluster_totals = materialize(
        cooccurrences.groupBy("one").agg(
            F.expr("double(sum(met)) AS usage"),
            F.expr("sum(if(one = other, met, 0)) AS within"),
        ),
        "group-usage",
    )
    num_clusters, total = cluster_totals.agg(F.count("*"), F.sum("usage")).first()
    cluster_lifts = cluster_totals.select(
        "one", "usage", F.expr("within / usage / usage") * (total or 0)
    )
    # Correct for multiple comparisons, so that even one chance merge across all pairs is unlikely.
    significance_threshold = math.log(max(1, math.comb(num_clusters, 2)))
    return (
        cooccurrences.filter(f"one != other AND met >= {MIN_COOCCURRENCES}")
        .transform(split_join, cluster_lifts.toDF("one", "usage", "own_lift"), "one")
        .transform(
            split_join,
            cluster_lifts.toDF("other", "other_usage", "other_lift"),
            "other",
        )
        .withColumn("lift", F.expr("met / usage / other_usage") * (total or 0))
        .withColumn("evidence", F.expr("met * (ln(lift) - 1 + 1 / lift)"))
        .filter(
            f"lift >= {MIN_LIFT} AND lift >= {MIN_COHESION} * greatest(own_lift, other_lift)"
        )
        .filter(F.col("evidence") > significance_threshold)
        .groupBy("one")
        .agg(F.expr("max(struct(evidence, other)).other AS other"))
    )


def _relabel_clusters(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    with_new_labels = split_join(
        df, components.toDF(column, "new_name"), column, "left"
    )
    return with_new_labels.withColumn(column, F.coalesce("new_name", column)).drop(
        "new_name"
    )
