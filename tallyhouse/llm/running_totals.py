"""Global or per-group running totals that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``: the sum of ``amount`` over preceding rows in the same ``within`` group.

    Group keys must be non-null. Rows are range-partitioned and summed per partition, so only the
    partition totals are combined. The partitioned rows are materialized first, because recomputing
    them could produce different range boundaries.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_amount").over(preceding_rows), F.lit(0))

    partitioned_df = df.repartitionByRange(*within, *order_by)
    materialized_df = materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_amount": amount}
        ),
        "ranges",
    )
    partition_keys = [*within, "_range"]
    offsets_df = (
        materialized_df.groupBy(partition_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *partition_keys,
            sum_preceding(Window.partitionBy(*within).orderBy("_range")).alias(
                "_start"
            ),
        )
    )
    local_total = sum_preceding(Window.partitionBy(partition_keys).orderBy(*order_by))
    return materialized_df.join(offsets_df, partition_keys).select(
        *df.columns, (F.col("_start") + local_total).alias("total_before")
    )
