"""Intermediate order models with business logic shared by facts and analyses.

Each model is a SQL template whose placeholders are bound to DataFrames or catalog names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.times import days_between_sql

# Approval after delivery is invalid: a data quality check reports it, and the metric is null.
DELIVERY_DAYS_SQL = f"""
CASE WHEN order_approved_at <= order_delivered_customer_date
     THEN {days_between_sql("order_approved_at", "order_delivered_customer_date")} END
"""

INTERMEDIATE_MODELS = {
    "int_orders": """
        SELECT order_id, customer_id, customer_unique_id, order_status,
               order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date
        FROM {stg_orders} JOIN {stg_customers} USING (customer_id)
    """,
    "int_orders_metrics": f"SELECT *, {DELIVERY_DAYS_SQL} AS delivery_days FROM {{stg_orders}}",
}


def int_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` to each order, dropping orders with no matching customer."""
    return stg_orders.sparkSession.sql(
        INTERMEDIATE_MODELS["int_orders"],
        stg_orders=stg_orders,
        stg_customers=stg_customers,
    )


def int_orders_metrics(stg_orders: DataFrame) -> DataFrame:
    """Add ``delivery_days``, the fractional days from approval to delivery, to staged orders."""
    return stg_orders.selectExpr("*", f"{DELIVERY_DAYS_SQL} AS delivery_days")
