"""Denormalised tables that dashboards can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import split_join


def dated_orders(fct_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Inner join orders that have a ``customer_sk`` to ``dim_date``, as the order mart's base."""
    return split_join(fct_orders.filter("customer_sk IS NOT NULL"), dim_date, "date_sk")


def mart_orders(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Enrich :func:`dated_orders` with each customer's unique id and state."""
    # Every key matches a customer, so a left join returns the same rows as an inner join. Unlike an
    # inner join, Spark can eliminate it from queries that use no customer columns.
    return split_join(orders, dim_customers, "customer_sk", "left").select(
        "order_sk",
        "customer_unique_id",
        "date_day",
        "customer_state",
        "order_status",
        "payment_value",
        "delivery_days",
    )


def mart_sales_performance(
    fct_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return order items for known products, with their product category."""
    return split_join(fct_order_items, dim_products, "product_sk").select(
        "order_sk", "product_category_name", "price", "freight_value", "delivery_days"
    )
