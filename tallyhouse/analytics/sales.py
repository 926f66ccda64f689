"""Sales KPIs and seller and product category rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.reviews import aggregate_scores_by_order
from tallyhouse.functions.amounts import sum_money, safe_divide
from tallyhouse.operators.joins import find_hot_keys, split_join
from tallyhouse.operators.ranking import with_ranks
from tallyhouse.sources.scratch import materialize


def sales_kpis(fct_order_items: DataFrame) -> DataFrame:
    """Return one row with order count, GMV, freight revenue and average order value."""
    return fct_order_items.agg(
        F.count_distinct("order_sk").alias("total_orders"),
        F.sum("price").alias("gmv"),
        F.sum("freight_value").alias("total_freight_revenue"),
    ).withColumn("avg_ticket", safe_divide("gmv", "total_orders"))


def seller_ranking(
    fct_order_items: DataFrame, dim_sellers: DataFrame, stg_reviews: DataFrame
) -> DataFrame:
    """Rank every known seller by sales and by the mean review score of their orders.

    Reviews are aggregated per order and counted once per seller to avoid join fan-out. Items and
    scores are combined in a single shuffle. Items with a hot or null ``order_id`` would skew that
    shuffle, so they are pre-aggregated by seller and joined separately.
    """
    # Materialize so that hot key detection doesn't recompute the fact table's joins.
    seller_items = fct_order_items.filter("seller_sk IS NOT NULL").select(
        "seller_sk", "order_id", "price"
    )
    items = materialize(seller_items, "seller-items")
    scores = aggregate_scores_by_order(stg_reviews)
    is_hot_key = F.col("order_id").isin(*find_hot_keys(items, "order_id"))
    is_regular_key = F.isnotnull("order_id") & ~is_hot_key
    skewed_totals = (
        items.filter(~is_regular_key)
        .groupBy("seller_sk", "order_id")
        .agg(F.sum("price").alias("gmv"))
    )
    totals = (
        split_join(skewed_totals, scores.filter(is_hot_key), "order_id", "left")
        .unionByName(
            _scored_once_per_seller(
                items.filter(is_regular_key), scores.filter(is_regular_key)
            )
        )
        .groupBy("seller_sk")
        .agg(
            sum_money("gmv").alias("gmv"),
            F.expr("count(order_id) AS total_orders"),
            F.expr("coalesce(sum(reviews), 0) AS reviews"),
            F.expr("sum(score_total) / sum(reviews) AS avg_review_score"),
        )
    )
    seller_ids = dim_sellers.groupBy("seller_sk").agg(
        F.min("seller_id").alias("seller_id")
    )
    # Materialize because range partitioning reads its input twice, first to sample the boundaries.
    sellers = materialize(
        seller_ids.join(totals, "seller_sk").drop("seller_sk"), "seller-totals"
    )
    return with_ranks(
        sellers, {"gmv_rank": "gmv", "score_rank": "avg_review_score"}, "seller_id"
    )


def _scored_once_per_seller(items: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each item's seller and ``gmv``, with order ID and scores once per order and seller.

    An order's score row has a null seller, so it sorts before the order's items. The union and
    window need one sort per task, whereas a sort-merge join would hold two.
    """
    order_window = Window.partitionBy("order_id").orderBy(
        F.asc_nulls_first("seller_sk")
    )
    running_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = ~F.lag("seller_sk").over(order_window).eqNullSafe(F.col("seller_sk"))
    return (
        items.unionByName(scores, allowMissingColumns=True)
        .select(
            "seller_sk",
            F.col("price").alias("gmv"),
            F.when(is_first, F.col("order_id")).alias("order_id"),
            F.when(is_first, F.first("reviews").over(running_window)).alias("reviews"),
            F.when(is_first, F.first("score_total").over(running_window)).alias(
                "score_total"
            ),
        )
        .filter("seller_sk IS NOT NULL")
    )


def category_leaders(mart_sales_performance: DataFrame) -> DataFrame:
    """Rank the product categories by revenue and by units sold."""
    categories = mart_sales_performance.groupBy("product_category_name").agg(
        F.expr("count(*) AS units"),
        sum_money("price").alias("revenue"),
        F.count_distinct("order_sk").alias("total_orders"),
    )
    return categories.selectExpr(
        "*",
        "bigint(rank() OVER (ORDER BY revenue DESC)) AS revenue_rank",
        "bigint(rank() OVER (ORDER BY units DESC)) AS units_rank",
    )


def top_sellers_by_category(
    stg_order_items: DataFrame, stg_products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sellers by revenue per category and their share of category revenue."""
    category_col = "product_category_name"
    categories = stg_products.select("product_id", category_col).distinct()
    sales = (
        split_join(
            stg_order_items.filter("seller_id IS NOT NULL"), categories, "product_id"
        )
        .groupBy(category_col, "seller_id")
        .agg(sum_money("price").alias("gmv"))
    )
    # Spark applies the limit in every task before the shuffle, so no task gets a whole category.
    revenue_window = Window.partitionBy(category_col).orderBy(
        F.desc("gmv"), "seller_id"
    )
    top_sellers = sales.withColumn(
        "seller_rank", F.row_number().over(revenue_window)
    ).filter(F.col("seller_rank") <= top_n)
    totals = sales.groupBy(category_col).agg(F.sum("gmv").alias("category_gmv"))
    return top_sellers.join(totals, category_col).select(
        category_col,
        "seller_rank",
        "seller_id",
        "gmv",
        safe_divide("gmv", "category_gmv").alias("gmv_share"),
    )
