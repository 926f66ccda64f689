"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.scratch import materialize

# A task may buffer over a hundred groups at once, so each must stay well below its memory limit.
MAX_IN_MEMORY_ROWS = 100_000


def exact_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_in_memory_rows: int = MAX_IN_MEMORY_ROWS,
) -> DataFrame:
    """Return each non-null key's ``row_count`` and the exact median of each column, ignoring nulls.

    Spark's ``median`` buffers all of a group's values in one task, so it is only used for groups
    with at most ``max_in_memory_rows`` rows. Larger groups use a distributed sort.
    """
    values_df = materialize(
        df.select(key, *columns).dropna(subset=key), "grouped-values"
    )
    row_count = F.expr("count(*) AS row_count")
    agg_exprs = [row_count, *[F.median(column).alias(column) for column in columns]]

    large_groups = (
        values_df.groupBy(key)
        .agg(row_count)
        .filter(F.col("row_count") > max_in_memory_rows)
    )
    if large_groups.isEmpty():
        return values_df.groupBy(key).agg(*agg_exprs)

    large_groups = materialize(large_groups, "large-groups")
    small_group_medians = (
        split_join(values_df, large_groups, key, "left_anti")
        .groupBy(key)
        .agg(*agg_exprs)
    )
    large_group_medians = _sort_based_medians(
        split_join(values_df, large_groups, key, "left_semi"), key, columns
    )
    return small_group_medians.unionByName(
        large_groups.join(large_group_medians, key, "left")
    )


def _sort_based_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Number all values in one global sort, then average the middle values per group and column."""
    # Use the row hash as a tiebreaker to spread long runs of equal values across partitions.
    hashed_df = df.withColumn("_row_hash", F.xxhash64(*columns))
    unpivoted_df = hashed_df.unpivot(
        [key, "_row_hash"], list(columns), "_column", "_value"
    ).dropna()
    numbered_df = number_rows(
        unpivoted_df, [key, "_column", "_value", "_row_hash"]
    ).rows

    boundary_sums = numbered_df.groupBy(key, "_column").agg(
        F.expr("min(position) + max(position) AS _ends")
    )
    return (
        split_join(numbered_df, boundary_sums, [key, "_column"])
        .filter("abs(2 * position - _ends) <= 1")
        .groupBy(key)
        .pivot("_column", list(columns))
        .avg("_value")
    )
