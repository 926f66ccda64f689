"""Profile string columns to surface missing, duplicate and frequent values that no check covers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.unions import union_all
from tallyhouse.session import create_summary_df

COUNT_COLUMNS = ("row_count", "null_rows", "empty_rows", "distinct_values", "top_rows")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each table, including empty tables.

    Values are compared exactly, and ties for ``top_value`` go to the lowest value. Each table is
    scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    unpivoted_df = union_all(
        df.selectExpr("posexplode(array(*)) AS (place, value)").select(
            (F.col("place") + columns.index((name, df.columns[0]))).alias("number"),
            "value",
        )
        for name, df in tables.items()
    )
    stats_df = (
        unpivoted_df.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("sum(count) FILTER (WHERE value = '') AS empty_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min_by(value, struct(value IS NULL, -count, value)) AS top_value"),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_rows"),
        )
    )
    columns_df = create_summary_df(
        unpivoted_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    return (
        columns_df.join(stats_df, "number", "left")
        .drop("number")
        .fillna(0, list(COUNT_COLUMNS))
    )
