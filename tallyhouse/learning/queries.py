"""Train each model on a data folder, save it to scratch space, and score with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.logistics import zip_centroids
from tallyhouse.learning import delivery_zones as zones
from tallyhouse.learning import recommendations
from tallyhouse.learning import review_topics as topics
from tallyhouse.learning.common import DEFAULT_CUTOFF, is_before_cutoff
from tallyhouse.learning.learners import build_learners
from tallyhouse.models.graph import Models
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize, scratch_folder


def _train_and_score(name: str, models: Models) -> DataFrame:
    learner = build_learners()[name]
    examples = learner.stored_examples(models)
    model_folder = scratch_folder(examples.sparkSession, "model")
    learner.train(examples, model_folder)
    return learner.score(examples, model_folder)


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery days for orders placed since the training cutoff."""
    return _train_and_score("delivery_time", Models.from_folder(spark, data_dir))


def cancel_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation risk and outcome of orders placed since the training cutoff."""
    return _train_and_score("cancel_risk", Models.from_folder(spark, data_dir))


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text of each review since the training cutoff for negative sentiment."""
    return _train_and_score("low_review", Models.from_folder(spark, data_dir))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled or held-out product."""
    return _train_and_score("product_category", Models.from_folder(spark, data_dir))


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zip prefix that has customers to one of twelve delivery zones."""
    models = Models.from_folder(spark, data_dir)
    return zones.delivery_zones(
        zip_centroids(models.stg_geolocations), models.stg_customers
    )


def _materialize_purchase_history(models: Models, orders: DataFrame) -> DataFrame:
    history = recommendations.build_purchase_history(
        models.stg_order_items, orders, models.stg_products
    )
    return materialize(history, "history")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product recommendations per customer, each with a reason."""
    models = Models.from_folder(spark, data_dir)
    history = _materialize_purchase_history(models, models.int_orders)
    return recommendations.recommend(
        history, recommendations.build_product_rankings(history)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rate of recommendations generated as of the training cutoff."""
    models = Models.from_folder(spark, data_dir)
    in_training = is_before_cutoff("order_purchase_timestamp", DEFAULT_CUTOFF)
    return recommendations.backtest(
        past=_materialize_purchase_history(
            models, models.int_orders.filter(in_training)
        ),
        future=_materialize_purchase_history(
            models, models.int_orders.filter(~in_training)
        ),
    )


def _review_topics(models: Models) -> DataFrame:
    return _train_and_score("review_topic", models)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review topic's top terms, review count and score metrics."""
    return topics.summarize(_review_topics(Models.from_folder(spark, data_dir)))


def review_topics_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review topics by seller."""
    models = Models.from_folder(spark, data_dir)
    return topics.summarize_by(
        _review_topics(models), models.stg_order_items, "seller_id"
    )


def review_topics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review topics by product category."""
    models = Models.from_folder(spark, data_dir)
    order_lines = split_join(models.stg_order_items, models.stg_products, "product_id")
    return topics.summarize_by(
        _review_topics(models), order_lines, "product_category_name"
    )
