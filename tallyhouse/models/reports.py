"""Materialized reports built from the orders mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_label

# Minimum sample size for a meaningful monthly cancellation rate.
MIN_ORDERS_PER_MONTH = 100


def rpt_cancel_rate(
    mart_orders: DataFrame, min_orders: int = MIN_ORDERS_PER_MONTH
) -> DataFrame:
    """Return the percentage of orders canceled per month, in chronological order."""
    return (
        mart_orders.groupBy(month_label("date_day").alias("month_date"))
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("count_if(order_status = 'canceled') AS canceled_orders"),
        )
        .filter(F.col("total_orders") >= min_orders)
        .withColumn(
            "cancel_rate_pct",
            F.expr("CAST(100BD * canceled_orders / total_orders AS DECIMAL(10,2))"),
        )
        .orderBy("month_date")
    )


def rpt_delivery_by_state(mart_orders: DataFrame) -> DataFrame:
    """Return the average delivery time in days per customer state."""
    return mart_orders.groupBy("customer_state").agg(
        F.avg("delivery_days").alias("avg_delivery_days")
    )


def rpt_order_status(mart_orders: DataFrame) -> DataFrame:
    """Return the distinct order count per status."""
    return mart_orders.groupBy("order_status").agg(
        F.count_distinct("order_sk").alias("count")
    )
