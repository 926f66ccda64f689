"""Reconcile row counts and amounts across tables, and classify the discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.models.dimensions import Calendar
from tallyhouse.operators.joins import split_join
from tallyhouse.operators.unions import union_all


def order_row_reconciliation(
    stg_orders: DataFrame, stg_customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count the staged orders that the order mart drops, retains or duplicates by join fan-out.

    The mart itself isn't read: an order that reaches it appears once per matching customer row
    with a non-null ``customer_unique_id``.
    """
    customer_counts_df = stg_customers.groupBy("customer_id").agg(
        F.count("customer_unique_id").alias("persons")
    )
    outcome = (
        F.when(F.col("persons").isNull(), "no_customer")
        .when(F.col("persons") == 0, "no_person")
        .when(F.col("order_purchase_timestamp").isNull(), "no_purchase_time")
        .when(~calendar.covers("order_purchase_timestamp"), "outside_calendar")
        .when(F.col("persons") > 1, "multiplied")
        .otherwise("kept")
    )
    return (
        split_join(stg_orders, customer_counts_df, "customer_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr(
                "sum(if(outcome IN ('multiplied', 'kept'), persons, 0)) AS mart_rows"
            ),
        )
    )


def payment_item_reconciliation(
    stg_order_items: DataFrame, stg_order_payments: DataFrame
) -> DataFrame:
    """Return orders with no items, no payments, or payments not equal to prices plus freight."""
    combined_df = union_all(
        [
            stg_order_items.selectExpr(
                "order_id", "true AS is_item", "price", "freight_value"
            ),
            stg_order_payments.selectExpr(
                "order_id", "false AS is_item", "payment_value"
            ),
        ]
    )
    order_totals_df = (
        combined_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            (sum_money("price") + sum_money("freight_value"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("billed"),
            sum_money("payment_value").alias("paid"),
            F.expr("bool_or(is_item) AS has_items"),
            F.expr("bool_or(NOT is_item) AS has_payments"),
        )
    )
    return order_totals_df.selectExpr(
        "order_id",
        "billed",
        "paid",
        f"CAST(paid - billed AS {MONEY_TOTAL_TYPE}) AS difference",
        """CASE WHEN NOT has_items THEN 'no_items'
                WHEN NOT has_payments THEN 'no_payment'
                WHEN paid > billed THEN 'overpaid'
                WHEN paid < billed THEN 'underpaid' END AS finding""",
    ).filter("finding IS NOT NULL")
