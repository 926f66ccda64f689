"""Predict delivery time in days from features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.logistics import shipping_distance_km, with_coordinates
from tallyhouse.functions.times import days_between
from tallyhouse.learning.common import (
    DEFAULT_CUTOFF,
    is_before_cutoff,
    fit_and_save,
    build_feature_vector,
)
from tallyhouse.operators.dedup import first_per_key, filter_unique_keys
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

FEATURES = (
    "sqrt(farthest_km)",
    "log1p(farthest_km)",
    "log1p(if(promised_days >= 0, promised_days, NULL))",
    "log1p(if(mean_freight >= 0, mean_freight, NULL))",
    "log1p(units)",
)

# Exponents much larger than this overflow a double to infinity.
MAX_EXPONENT = 709


def order_examples(
    int_orders_metrics: DataFrame,
    stg_customers: DataFrame,
    stg_order_items: DataFrame,
    stg_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Return shipment features and promised and actual delivery days per order with a unique ID."""
    promised_days = days_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    labeled_orders = int_orders_metrics.select(
        "order_id",
        "customer_id",
        promised_days.alias("promised_days"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("delivery_days").alias("actual_days"),
    )
    customers = _get_unique_coordinates(stg_customers, centroids, "customer")
    # Materialize because orders are joined twice: to items for the destination, then to shipments.
    orders = materialize(
        filter_unique_keys(labeled_orders, "order_id")
        .filter("purchased_at IS NOT NULL")
        .transform(split_join, customers, "customer_id", "left")
        .drop("customer_id"),
        "located-orders",
    )
    sellers = _get_unique_coordinates(stg_sellers, centroids, "seller")
    shipments = (
        stg_order_items.transform(split_join, sellers, "seller_id", "left")
        .transform(split_join, orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.max(shipping_distance_km()).alias("farthest_km"),
            F.expr("avg(double(freight_value)) AS mean_freight"),
            F.expr("count(*) AS units"),
        )
    )
    return orders.join(shipments, "order_id", "left").drop(
        "customer_lat", "customer_lng"
    )


def train(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train the model in a single pass on orders delivered before ``cutoff`` and save it.

    Delivery times are long-tailed, so the label is log-transformed to target the median rather
    than the mean.
    """
    delivered_orders = examples.filter(
        is_before_cutoff("purchased_at", cutoff)
        & is_before_cutoff("delivered_at", cutoff)
    )
    train_df = delivered_orders.filter("actual_days IS NOT NULL").select(
        build_feature_vector(*FEATURES).alias("features"),
        F.log1p("actual_days").alias("label"),
    )
    fit_and_save(
        LinearRegression(solver="normal", regParam=0.001), train_df, model_folder
    )


def score(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict delivery days for orders placed on or after ``cutoff``."""
    scoring_df = examples.filter(~is_before_cutoff("purchased_at", cutoff))
    model = LinearRegressionModel.load(model_folder)
    return model.transform(
        scoring_df.withColumn("features", build_feature_vector(*FEATURES))
    ).selectExpr(
        "order_id",
        "actual_days",
        f"expm1(least(greatest(prediction, 0), {MAX_EXPONENT})) AS predicted_days",
    )


def _get_unique_coordinates(
    addresses: DataFrame, centroids: DataFrame, entity: str
) -> DataFrame:
    """Return customer or seller coordinates, deduplicated by ID to avoid join fan-out."""
    key_col = f"{entity}_id"
    zip_col = f"{entity}_zip_code_prefix"
    deduplicated = first_per_key(
        addresses.select(key_col, zip_col), [key_col], [zip_col]
    )
    return with_coordinates(deduplicated, centroids, entity).drop(zip_col)
