"""Union multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls.

    Builds a balanced tree, because Spark re-analyses a linear chain of unions at every step.
    """
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )
