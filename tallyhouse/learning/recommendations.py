"""Recommend the best-selling products in each customer's most purchased category.

The model is a set of popularity rankings, keyed by ``shelf``: one per category, plus a global
fallback for customers whose category has too few products left. Repeat purchases in a category are
a much stronger signal than basket co-occurrence: adding co-purchased pairs made the results worse
in a :func:`backtest`. Matrix factorisation was rejected as it scores every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.operators.ranking import number_in_groups
from tallyhouse.operators.unions import union_all
from tallyhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5
FIRST_PAGE_SIZE = 8

CUSTOMER_KEY = "customer_unique_id"
CATEGORY_RANKING_KEY = "'category:' || category"
GLOBAL_RANKING_KEY = "'shop'"


def build_purchase_history(
    stg_order_items: DataFrame, int_orders: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Return the distinct catalogue products each customer has purchased, with their category."""
    catalogue = stg_products.groupBy("product_id").agg(
        F.expr("min(product_category_name) AS category")
    )
    customer_orders = int_orders.filter(f"{CUSTOMER_KEY} IS NOT NULL")
    purchases = split_join(stg_order_items, customer_orders, "order_id").select(
        CUSTOMER_KEY, "product_id"
    )
    return split_join(purchases.distinct(), catalogue, "product_id")


def build_product_rankings(history: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and globally, and materialize the result."""
    buyer_counts = history.groupBy("category", "product_id").agg(
        F.expr("count(*) AS buyers")
    )
    ranking_entries = buyer_counts.selectExpr(
        f"explode(array({CATEGORY_RANKING_KEY}, {GLOBAL_RANKING_KEY})) AS shelf",
        "product_id",
        "buyers",
    )
    rankings = number_in_groups(
        ranking_entries, "shelf", [F.desc("buyers"), "product_id"]
    )
    return materialize(rankings, "shelves")


def recommend(
    history: DataFrame, rankings: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, with the source ranking as ``reason``."""
    purchases = history.selectExpr(CUSTOMER_KEY, "product_id", "true AS is_owned")
    rank_window = Window.partitionBy(CUSTOMER_KEY).orderBy(
        "is_filler", F.desc("buyers"), "product_id"
    )
    return (
        union_all([_generate_candidates(history, rankings, top_k), purchases])
        .groupBy(CUSTOMER_KEY, "product_id")
        .agg(
            F.expr("max(buyers) AS buyers"),
            F.expr("every(is_filler) AS is_filler"),
            F.expr("count(is_owned) = 0 AS is_new"),
        )
        .filter("is_new")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_k)
        .selectExpr(
            CUSTOMER_KEY,
            "rank",
            "product_id",
            "buyers",
            "if(is_filler, 'best_seller', 'favourite_category') AS reason",
        )
    )


def backtest(past: DataFrame, future: DataFrame) -> DataFrame:
    """Evaluate recommendations built from ``past`` purchases against ``future`` purchases.

    Returns the hit rate of the model and of a best-seller baseline: the share of returning
    customers who bought at least one recommended product. Both inputs are read several times, so
    they should be materialized.
    """
    rankings = build_product_rankings(past)
    returning_history = split_join(
        past, future.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY
    )
    rankings_by_method = {
        "favourite_category": rankings,
        "best_sellers": rankings.filter(f"shelf = {GLOBAL_RANKING_KEY}"),
    }
    recommendations = union_all(
        recommend(returning_history, method_rankings).withColumn(
            "method", F.lit(method)
        )
        for method, method_rankings in rankings_by_method.items()
    )
    future_purchases = future.selectExpr(
        CUSTOMER_KEY, "product_id", "true AS is_bought"
    )
    return (
        recommendations.join(future_purchases, [CUSTOMER_KEY, "product_id"], "left")
        .groupBy("method", CUSTOMER_KEY)
        .agg(F.expr("count(is_bought) > 0 AS is_hit"))
        .groupBy("method")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count_if(is_hit) AS hits"),
            F.expr("count_if(is_hit) / count(*) AS hit_rate"),
        )
    )


def _generate_candidates(
    history: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the candidate products for each customer's recommendations.

    For a customer who has purchased n products, only the first ``top_k + n`` entries of a ranking
    can qualify, so truncating there is exact. Rankings are joined in pages that double in size.
    """
    customers = history.groupBy(CUSTOMER_KEY).agg(
        F.expr(f"mode({CATEGORY_RANKING_KEY}, true) AS shelf"),
        F.expr(f"count(*) + {top_k} AS depth"),
    )
    ranking_sizes = rankings.groupBy("shelf").agg(F.expr("max(place) AS length"))
    customer_pages = (
        split_join(customers, ranking_sizes, "shelf", "left")
        .withColumn(
            "shelves",
            F.expr(f"array(shelf, if(length >= depth, NULL, {GLOBAL_RANKING_KEY}))"),
        )
        .withColumn("shelf", F.explode("shelves"))
        .withColumn(
            "page", F.expr(f"explode(sequence(0, {_rank_to_page_sql('depth')}))")
        )
    )
    return (
        split_join(
            customer_pages,
            rankings.withColumn("page", F.expr(_rank_to_page_sql("place"))),
            ["shelf", "page"],
        )
        .filter("place <= depth")
        .selectExpr(
            CUSTOMER_KEY,
            "product_id",
            "buyers",
            f"shelf = {GLOBAL_RANKING_KEY} AS is_filler",
        )
    )


def _rank_to_page_sql(rank_col: str) -> str:
    return f"int(log2(({rank_col} - 1) DIV {FIRST_PAGE_SIZE} + 1))"
