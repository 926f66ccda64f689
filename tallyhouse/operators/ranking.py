"""Distributed row numbering and ranking.

An unpartitioned window sorts all rows in one task, and a partitioned window does the same for its
largest group. These operators use a range-partitioned sort across all tasks instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.session import create_summary_df
from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in its low 33 bits, below the partition ID.
ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a zero-based ``position`` column, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Add a global ``position`` column ordered by ``order_by``. Only identical rows may tie.

    Rows are numbered per partition, and only partition counts are collected to compute offsets.
    The sorted rows are materialized first, since re-sorting could pick different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("_task", F.shiftright("_slot", ROW_BITS))

    offsets, total = [], 0
    for partition_id, row_count in sorted(sorted_df.groupBy("_task").count().collect()):
        offsets.append((partition_id, total - (partition_id << ROW_BITS)))
        total += row_count

    offsets_df = create_summary_df(
        df.sparkSession, offsets, "_task bigint, _shift bigint"
    )
    numbered_df = sorted_df.join(offsets_df, "_task").withColumn(
        "position", F.expr("_slot + _shift")
    )
    return NumberedRows(numbered_df.drop("_task", "_slot", "_shift"), total)


def with_ranks(df: DataFrame, ranks: Mapping[str, str], unique_key: str) -> DataFrame:
    """Add a one-based descending rank column for each ``{rank name: column}`` entry.

    Ties share a rank and leave gaps; null values get a null rank. All rankings are stacked into one
    sort, with ``unique_key`` as a tiebreaker to spread long runs of ties across partitions.
    """
    replicated_df = df.withColumn("_ranking", F.explode(F.lit(list(range(len(ranks))))))
    sort_exprs = [
        F.expr(f"if(_ranking = {i}, {c}, NULL)").desc()
        for i, c in enumerate(ranks.values())
    ]
    numbered_df, total = number_rows(
        replicated_df, ["_ranking", *sort_exprs, unique_key]
    )

    ranked_df = numbered_df.filter("_ranking = 0").select(*df.columns)
    for i, (name, column) in enumerate(ranks.items()):
        rank = F.min("position") - i * (total // len(ranks)) + 1
        rank_by_value = (
            numbered_df.filter(f"_ranking = {i}").groupBy(column).agg(rank.alias(name))
        )
        ranked_df = split_join(ranked_df, rank_by_value, column, "left")
    return ranked_df.select(*df.columns, *ranks)


def number_in_groups(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based row number, ``place``, per non-null ``group_key``, for groups of any size."""
    numbered_df = number_rows(df, [group_key, *order_by]).rows
    group_offsets = numbered_df.groupBy(group_key).agg(
        F.min("position").alias("_start")
    )
    joined_df = split_join(numbered_df, group_offsets, group_key)
    return joined_df.select(*df.columns, F.expr("position - _start + 1 AS place"))
