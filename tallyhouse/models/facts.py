"""Fact tables for orders, order items and payments.

The customer and date dimensions have exactly one row per unique customer and per day, so their keys
are computed directly instead of being looked up. Product and seller ids may be unknown or
duplicated, which the facts must reflect, so those two dimensions are joined. A small dimension is
joined in full; a large one is reduced with :func:`find_unknown_or_duplicate_ids`, whose result is
usually small enough to broadcast.

``flooded`` lists the hot keys: ids that are heavily duplicated in a table where they should be
unique. It affects only how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TYPE
from tallyhouse.functions.keys import foreign_key, surrogate_key
from tallyhouse.models.dimensions import Calendar
from tallyhouse.operators.joins import lookup_join, split_join, join_aggregate


def order_headers(
    int_orders_metrics: DataFrame, stg_customers: DataFrame, flooded: Sequence[str]
) -> DataFrame:
    """Return the order columns shared by the facts, one row per order and matching customer row.

    Orders without a customer are kept with a null ``has_customer``, because the item fact needs
    their delivery time.
    """
    customers = stg_customers.select(
        "customer_id", "customer_unique_id", F.lit(True).alias("has_customer")
    )
    return lookup_join(int_orders_metrics, customers, "customer_id", flooded).select(
        "order_id",
        "has_customer",
        foreign_key("customer_unique_id").alias("customer_sk"),
        "order_status",
        "order_purchase_timestamp",
        "delivery_days",
    )


def aggregate_order_payments(stg_order_payments: DataFrame) -> DataFrame:
    """Sum payments per order; the total is null if all payment values are null."""
    return stg_order_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY_TYPE).alias("payment_value")
    )


def fct_orders(
    headers: DataFrame,
    stg_order_payments: DataFrame,
    calendar: Calendar,
    flooded: Sequence[str],
) -> DataFrame:
    """Return the keys, status, payment total and delivery time of each order with a customer."""
    orders = headers.filter("has_customer")
    payment_totals = aggregate_order_payments(stg_order_payments)
    return join_aggregate(
        orders, payment_totals, "order_id", flooded, "order_purchase_timestamp"
    ).select(
        surrogate_key("order_id").alias("order_sk"),
        "customer_sk",
        calendar.date_key("order_purchase_timestamp").alias("date_sk"),
        "order_id",
        "order_status",
        "payment_value",
        "delivery_days",
    )


def find_unknown_or_duplicate_ids(
    stg_order_items: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the ids that are missing from or duplicated in ``dimension``.

    Each missing id referenced by an order item has one row, with ``is_unknown`` set to true. Each
    duplicated id has one row per occurrence in the dimension.
    """
    dimension_ids = dimension.select(key).dropna()
    referenced_ids = (
        stg_order_items.select(key)
        .dropna()
        .distinct()
        .withColumn("is_unknown", F.lit(True))
    )
    counts = dimension_ids.groupBy(key).count()
    duplicates = split_join(dimension_ids, counts.filter("count > 1"), key).select(
        key, F.lit(False)
    )
    return (
        referenced_ids.join(counts, key, "left")
        .filter("count IS NULL")
        .drop("count")
        .union(duplicates)
    )


def _with_surrogate_key(
    items: DataFrame, lookup: DataFrame, party: str, flooded: Sequence[str]
) -> DataFrame:
    joined = lookup_join(items, lookup, f"{party}_id", flooded)
    if "is_unknown" not in lookup.columns:
        return joined
    known_key = F.when(F.expr("is_unknown IS NOT TRUE"), foreign_key(f"{party}_id"))
    return joined.withColumn(f"{party}_sk", known_key).drop("is_unknown")


def fct_order_items(
    stg_order_items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    calendar: Calendar,
    flooded: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Build the order item fact table, with one row per unit sold.

    An unknown order or customer gives a null ``customer_sk``; an unknown product or seller gives a
    null ``product_sk`` or ``seller_sk``. ``products`` and ``sellers`` are each either the full
    dimension or the result of :func:`find_unknown_or_duplicate_ids`.
    """
    # Join orders last to keep rows narrow in the earlier joins and to co-locate each order's items.
    # This improves compression and lets later order counts mostly aggregate before the shuffle.
    items = (
        stg_order_items.transform(
            _with_surrogate_key, sellers, "seller", flooded["seller_id"]
        )
        .transform(_with_surrogate_key, products, "product", flooded["product_id"])
        .transform(lookup_join, headers, "order_id", flooded["order_id"])
    )
    return items.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"),
        surrogate_key("order_id").alias("order_sk"),
        "customer_sk",
        "product_sk",
        "seller_sk",
        calendar.date_key("shipping_limit_date").alias("date_sk"),
        "order_id",
        "order_item_id",
        "price",
        "freight_value",
        "delivery_days",
    )


def fct_order_payments(stg_order_payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the payment fact table, with one row per payment linked to a known customer."""
    customer_orders = headers.filter("customer_sk IS NOT NULL")
    return split_join(stg_order_payments, customer_orders, "order_id").select(
        surrogate_key("order_id", "payment_sequential").alias("order_payment_sk"),
        surrogate_key("order_id").alias("order_sk"),
        "customer_sk",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
