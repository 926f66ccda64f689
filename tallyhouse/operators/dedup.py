"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS_PER_PARTITION = 4


def first_row(
    columns: Sequence[str], order_by: Sequence[str], nullable: bool = True
) -> Column:
    """Aggregate a group to a struct of its first row by ``order_by``, ascending, nulls last.

    The struct contains ``columns`` and ``order_by``. Ties are broken by ``columns``, so the result
    is independent of input order. ``nullable=False`` omits the null flags for a smaller struct.
    """
    sort_exprs = [f"{c} IS NULL AS _no_{c}, {c}" if nullable else c for c in order_by]
    tiebreakers = [column for column in columns if column not in order_by]
    return F.expr(f"min(struct({', '.join(sort_exprs + tiebreakers)}))")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Null keys are grouped like any other value.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    deduped_df = df.groupBy(*keys).agg(
        first_row(value_columns, order_by).alias("_first")
    )
    return deduped_df.selectExpr(
        *[c if c in keys else f"_first.{c} AS {c}" for c in df.columns]
    )


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is non-null and occurs exactly once."""
    value_exprs = [
        f"any_value({column}) AS {column}" for column in df.columns if column != key
    ]
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr("count(*) AS _rows"), *map(F.expr, value_exprs))
        .filter("_rows = 1")
        .select(*df.columns)
    )


def deduplicate_arrow_batches(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch, without a shuffle.

    Duplicates across batches remain. Streaming deduplication has no map-side step and sends all
    rows for a key to one task, so running this first shrinks a hot key by a factor of thousands.
    """
    deduplicate = _make_arrow_deduplicator(key, order_by)
    return df.mapInArrow(lambda batches: map(deduplicate, batches), df.schema)


def first_per_micro_batch(
    stream_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per ``key`` in each micro-batch by ``order_by``, nulls first.

    Streams can't be sorted, and an aggregate would keep the selected rows in state indefinitely.
    Instead, keys are hashed into a few buckets per shuffle partition and deduplicated per bucket.
    """
    num_partitions = int(
        stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        deduplicate_arrow_batches(stream_df, key, order_by)
        .groupBy(F.pmod(F.xxhash64(key), F.lit(num_partitions * GROUPS_PER_PARTITION)))
        .applyInArrow(_make_arrow_deduplicator(key, order_by), stream_df.schema)
    )


def _make_arrow_deduplicator(
    key: str, order_by: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    def deduplicate(table: pa.Table) -> pa.Table:
        if order_by:
            sort_keys = [(column, "ascending") for column in order_by]
            table = table.sort_by(sort_keys, null_placement="at_start")
        return table.take(pc.index_in(table[key].unique(), table[key]))

    return deduplicate
