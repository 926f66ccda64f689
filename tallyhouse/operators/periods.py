"""Trailing windows over daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_trailing_days(
    daily_df: DataFrame, date_column: str, window_days: int
) -> GroupedData:
    """Group rows into windows covering each date and the preceding ``window_days - 1`` days.

    ``days_ago`` is a row's offset from the window's end date. Unlike a SQL window frame, this also
    produces groups for dates that have no rows of their own.
    """
    return (
        daily_df.withColumn(
            "days_ago", F.expr(f"explode(sequence(0, {window_days - 1}))")
        )
        .withColumn(date_column, F.date_add(date_column, "days_ago"))
        .groupBy(date_column)
    )
