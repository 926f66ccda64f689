"""Order analytics: fulfillment funnel and sales trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import amount_or_zero, sum_money, safe_divide
from tallyhouse.functions.times import month_label
from tallyhouse.operators.periods import group_by_trailing_days

# Funnel steps in sequence, each mapped to the timestamp column that marks it as reached.
FUNNEL_STEPS = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def order_funnel_by_month(stg_orders: DataFrame) -> DataFrame:
    """Count orders reaching each funnel step by purchase month. A step implies all earlier ones."""
    step_exprs = [
        f"if({ts_column} IS NULL, 0, {i})"
        for i, ts_column in enumerate(FUNNEL_STEPS.values())
    ]
    counts = [
        F.expr(f"count_if(furthest >= {i}) AS {step}")
        for i, step in enumerate(FUNNEL_STEPS)
    ]
    return (
        stg_orders.filter(
            "order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"
        )
        .groupBy(
            month_label("order_purchase_timestamp").alias("month_date"), "order_id"
        )
        .agg(F.expr(f"max(greatest({', '.join(step_exprs)})) AS furthest"))
        .groupBy("month_date")
        .agg(*counts)
        .withColumn("delivered_rate", safe_divide("delivered", "purchased"))
    )


def daily_sales_trend(mart_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return orders and payments per calendar day, with trailing 7-day and YTD payment totals."""
    daily = mart_orders.groupBy("date_day").agg(
        F.expr("count(*) AS orders"), F.expr("sum(payment_value) AS paid")
    )
    trailing_7d = group_by_trailing_days(daily, "date_day", 7).agg(
        F.expr("sum(orders) FILTER (WHERE days_ago = 0) AS orders"),
        F.expr("sum(paid) FILTER (WHERE days_ago = 0) AS paid"),
        F.expr("sum(paid) AS paid_in_week"),
    )
    ytd_window = Window.partitionBy("year").orderBy("date_day")
    return dim_date.join(trailing_7d, "date_day", "left").select(
        "date_day",
        "is_weekend",
        F.expr("coalesce(orders, 0) AS total_orders"),
        amount_or_zero("paid").alias("payment_value"),
        amount_or_zero("paid_in_week").alias("payment_value_7d"),
        amount_or_zero(F.sum("paid").over(ytd_window)).alias("payment_value_ytd"),
    )


def sales_by_weekday(fct_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate orders and payments by quarter and day of week, including days with no orders."""
    daily = fct_orders.groupBy("date_sk").agg(
        F.expr("count(*) AS orders"), F.expr("sum(payment_value) AS paid")
    )
    return (
        dim_date.join(daily, "date_sk", "left")
        .groupBy("year", "quarter", "day_of_week", "is_weekend")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("coalesce(sum(orders), 0) AS total_orders"),
            sum_money("paid").alias("payment_value"),
        )
        .withColumn("orders_per_day", safe_divide("total_orders", "days"))
    )
