"""Predict the cancellation probability of new orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.common import (
    DEFAULT_CUTOFF,
    is_before_cutoff,
    fit_and_save,
    build_feature_vector,
    positive_probability,
)
from tallyhouse.operators.dedup import filter_unique_keys

# Bank slips (boletos) are paid days after ordering, if at all, and high-value orders are more prone
# to buyer's remorse. Cancellations are rare, so a small feature set performs better.
FEATURES = (
    "by_bank_slip",
    "log1p(abs(coalesce(goods_value, paid)))",
    "log1p(abs(double(installments)))",
)


def build_order_examples(
    stg_orders: DataFrame, stg_order_payments: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Return value and payment features and a cancellation label per order with a unique ID."""
    labels = stg_orders.selectExpr(
        "order_id",
        "order_purchase_timestamp AS purchased_at",
        "order_status <=> 'canceled' AS is_canceled",
    )
    payments = stg_order_payments.groupBy("order_id").agg(
        F.expr("bool_or(payment_type <=> 'boleto') AS by_bank_slip"),
        F.expr("max(payment_installments) AS installments"),
        F.expr("sum(payment_value) AS paid"),
    )
    item_totals = stg_order_items.groupBy("order_id").agg(
        F.expr("sum(price) AS goods_value")
    )
    return (
        filter_unique_keys(labels, "order_id")
        .filter("purchased_at IS NOT NULL")
        .join(payments, "order_id", "left")
        .join(item_totals, "order_id", "left")
    )


def train(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train the model on orders placed before ``cutoff`` and save it."""
    train_df = examples.filter(is_before_cutoff("purchased_at", cutoff)).select(
        build_feature_vector(*FEATURES).alias("features"),
        F.expr("double(is_canceled) AS label"),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    fit_and_save(estimator, train_df, model_folder)


def score(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability for orders placed on or after ``cutoff``."""
    scoring_df = examples.filter(~is_before_cutoff("purchased_at", cutoff))
    model = LogisticRegressionModel.load(model_folder)
    return model.transform(
        scoring_df.withColumn("features", build_feature_vector(*FEATURES))
    ).select("order_id", "is_canceled", positive_probability().alias("cancel_risk"))
