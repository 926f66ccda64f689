"""Review analytics: review scores by delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join

HAS_VALID_SCORE = "review_score BETWEEN 1 AND 5"
HAS_LOW_SCORE = "review_score <= 2"


def aggregate_scores_by_order(stg_reviews: DataFrame) -> DataFrame:
    """Return the count (``reviews``) and sum (``score_total``) of valid review scores per order."""
    return (
        stg_reviews.filter(HAS_VALID_SCORE)
        .groupBy("order_id")
        .agg(F.expr("count(*) AS reviews"), F.expr("sum(review_score) AS score_total"))
    )


def late_delivery_reviews(
    int_orders: DataFrame, dim_customers: DataFrame, stg_reviews: DataFrame
) -> DataFrame:
    """Compute the average review score for late and on-time deliveries by state.

    A delivery is late if it arrives after the estimated delivery date.
    """
    deliveries = int_orders.selectExpr(
        "order_id",
        "customer_unique_id",
        "date(order_delivered_customer_date) > date(order_estimated_delivery_date) AS is_late",
    ).filter("is_late IS NOT NULL")
    return (
        deliveries.transform(split_join, dim_customers, "customer_unique_id")
        .transform(
            split_join, aggregate_scores_by_order(stg_reviews), "order_id", "left"
        )
        .groupBy("customer_state", "is_late")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("coalesce(sum(reviews), 0) AS reviews"),
            F.expr("sum(score_total) / sum(reviews) AS avg_review_score"),
        )
    )
