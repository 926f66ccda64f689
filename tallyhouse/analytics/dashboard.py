"""Sales KPIs, pre-aggregated for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money, safe_divide
from tallyhouse.functions.times import month_label
from tallyhouse.operators.joins import split_join

# Dimension columns, keyed by their one-letter code in ``grouped_by``.
DIMENSIONS = {"m": "month_date", "s": "customer_state", "c": "product_category_name"}

# For each grouping set, the condition that selects one row per order in each group.
GROUPING_SET_CONDITIONS = {
    "all": "opens_order AND is_first_category",
    "m": "opens_month AND is_first_category",
    "s": "opens_state AND is_first_category",
    "ms": "is_first_category",
    "c": "opens_order",
    "mc": "opens_month",
    "sc": "opens_state",
    "msc": "true",
}

AMOUNT_COLUMNS = ("price", "freight_value")


def sales_dashboard_cube(
    stg_order_items: DataFrame,
    int_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Build a cube of order count, GMV, freight and average ticket by month, state and category.

    ``cube`` with a distinct count would shuffle eight copies of each line. Instead, one row per
    order is flagged in each group. The flags are additive like the amounts, so lines can be
    pre-aggregated to a few cells before they are expanded into grouping sets.

    Items and orders are each aggregated and flagged before the join. The join then needs no extra
    shuffle, and a skewed order with many items or duplicates contributes only a few rows.
    """
    dimension_cols = list(DIMENSIONS.values())
    weighted_sums = [
        sum_money(F.col(name) * F.col("copies")).alias(name) for name in AMOUNT_COLUMNS
    ]
    counts_sql = ", ".join(
        f"'{grouping_set}', count_if({condition})"
        for grouping_set, condition in GROUPING_SET_CONDITIONS.items()
    )
    base_cells = (
        _sales_by_category(stg_order_items, dim_products)
        .join(_count_orders_by_month_and_state(int_orders, dim_customers), "order_id")
        .groupBy(*dimension_cols)
        .agg(*weighted_sums, F.expr(f"map({counts_sql}) AS orders"))
    )
    masked_dimensions = {
        column: F.expr(f"if(contains(grouped_by, '{code}'), {column}, NULL)")
        for code, column in DIMENSIONS.items()
    }
    return (
        base_cells.selectExpr("*", "explode(orders) AS (grouped_by, total_orders)")
        .withColumns(masked_dimensions)
        .groupBy("grouped_by", *dimension_cols)
        .agg(F.sum("total_orders").alias("total_orders"), *_sum_amounts())
        .withColumnsRenamed({"price": "gmv", "freight_value": "total_freight_revenue"})
        .withColumn("avg_ticket", safe_divide("gmv", "total_orders"))
    )


def _sales_by_category(
    stg_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    return (
        split_join(stg_order_items, dim_products, "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(*_sum_amounts())
        .withColumn(
            "is_first_category",
            F.row_number().over(_order_window("product_category_name")) == 1,
        )
    )


def _count_orders_by_month_and_state(
    int_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Count rows (``copies``) per order, month and state.

    A duplicated order ID may span multiple months and states.
    """
    month_window = _order_window("month_date", "customer_state")
    state_window = _order_window("customer_state", "month_date")

    def is_first_occurrence(column: str, window: WindowSpec) -> Column:
        has_changed = ~F.col(column).eqNullSafe(F.lag(column).over(window))
        return (F.row_number().over(window) == 1) | has_changed

    return (
        split_join(int_orders, dim_customers, "customer_unique_id", "left")
        .withColumn("month_date", month_label("order_purchase_timestamp"))
        .groupBy("order_id", "month_date", "customer_state")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "opens_order": F.row_number().over(month_window) == 1,
                "opens_month": is_first_occurrence("month_date", month_window),
                "opens_state": is_first_occurrence("customer_state", state_window),
            }
        )
    )


def _order_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("order_id").orderBy(*columns)


def _sum_amounts() -> list[Column]:
    return [sum_money(name).alias(name) for name in AMOUNT_COLUMNS]
