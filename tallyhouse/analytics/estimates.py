"""Approximate dashboard metrics that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money, safe_divide
from tallyhouse.functions.sketches import estimate_distinct_count, build_hll_sketch
from tallyhouse.operators.periods import group_by_trailing_days

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# With this many counters, the error in a product's unit count is below 0.04% of total units.
MAX_TRACKED_PRODUCTS = 10_000

# A large scan produces too many sketches for one task, so pre-merge them in this many groups.
SKETCH_MERGE_GROUPS = 512


def approx_sales_kpis(mart_sales_performance: DataFrame) -> DataFrame:
    """Compute sales KPIs by category and overall.

    Units and GMV are exact; order count and average ticket are approximate.
    """
    category_totals = mart_sales_performance.groupBy("product_category_name").agg(
        F.expr("false AS is_total"),
        F.expr("count(*) AS units"),
        sum_money("price").alias("gmv"),
        build_hll_sketch("order_sk").alias("orders"),
    )
    grand_total = category_totals.agg(
        F.expr("true AS is_total"),
        F.expr("coalesce(sum(units), 0) AS units"),
        sum_money("gmv").alias("gmv"),
        F.hll_union_agg("orders").alias("orders"),
    )
    return (
        category_totals.unionByName(grand_total, allowMissingColumns=True)
        .withColumn("approx_orders", estimate_distinct_count("orders"))
        .select("is_total", "product_category_name", "units", "gmv", "approx_orders")
        .withColumn("approx_avg_ticket", safe_divide("gmv", "approx_orders"))
    )


def approx_delivery_percentiles(mart_orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time for each state."""
    percentiles = F.percentile_approx(
        "delivery_days", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        mart_orders.groupBy("customer_state")
        .agg(F.count("delivery_days").alias("deliveries"), percentiles.alias("days"))
        .filter("deliveries > 0")
        .selectExpr(
            "customer_state",
            "deliveries",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_active_customers(dated_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute trailing 30-day orders and approximate distinct customers for each calendar day."""
    daily = dated_orders.groupBy("date_day").agg(
        F.expr("count(*) AS orders"), build_hll_sketch("customer_sk").alias("buyers")
    )
    trailing_30d = group_by_trailing_days(daily, "date_day", 30).agg(
        F.sum("orders").alias("orders_30d"),
        estimate_distinct_count(F.hll_union_agg("buyers")).alias(
            "approx_customers_30d"
        ),
    )
    return dim_date.select("date_day").join(trailing_30d, "date_day", "left").fillna(0)


def approx_top_products(
    stg_order_items: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find products estimated to have at least ``min_share`` of total units, in a single pass."""
    top_k = math.ceil(1 / min_share)
    max_tracked = max(MAX_TRACKED_PRODUCTS, 10 * top_k)
    return (
        stg_order_items.filter("product_id IS NOT NULL")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_tracked}) AS sketch"),
            F.expr("count(*) AS units"),
        )
        # Group by a constant: on empty input, a global aggregate would fail combining zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(units) AS all_units"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, approx_units)",
            "all_units",
        )
        .filter(F.col("approx_units") >= min_share * F.col("all_units"))
    )
