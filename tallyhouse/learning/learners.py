"""Registry of the ML models available for training and scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.analytics.logistics import zip_centroids
from tallyhouse.learning import (
    cancel_risk,
    delivery_time,
    low_review,
    product_category,
    review_topics,
)
from tallyhouse.learning.common import DEFAULT_CUTOFF
from tallyhouse.models.graph import Models
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Learner:
    """A model's data preparation, training and scoring steps.

    ``train`` fits the model to the ``examples`` and saves it to a new folder. ``score`` loads it
    from that folder and applies it, so training and scoring can run as separate jobs.
    """

    examples: Callable[[Models], DataFrame]
    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]

    def stored_examples(self, models: Models) -> DataFrame:
        """Materialize the examples to avoid recomputing them on each training pass."""
        return materialize(self.examples(models), "examples")


def build_learners(cutoff: date = DEFAULT_CUTOFF) -> dict[str, Learner]:
    """Return learners by name. The first three split training and scoring data at ``cutoff``."""
    return {
        "delivery_time": Learner(
            _build_delivery_examples,
            partial(delivery_time.train, cutoff=cutoff),
            partial(delivery_time.score, cutoff=cutoff),
        ),
        "cancel_risk": Learner(
            _build_cancellation_examples,
            partial(cancel_risk.train, cutoff=cutoff),
            partial(cancel_risk.score, cutoff=cutoff),
        ),
        "low_review": Learner(
            lambda models: low_review.build_review_examples(models.stg_reviews),
            partial(low_review.train, cutoff=cutoff),
            partial(low_review.score, cutoff=cutoff),
        ),
        "product_category": Learner(
            lambda models: product_category.build_product_examples(models.stg_products),
            product_category.train,
            product_category.score,
        ),
        "review_topic": Learner(
            lambda models: review_topics.build_review_documents(models.stg_reviews),
            review_topics.train,
            review_topics.score,
        ),
    }


def _build_delivery_examples(models: Models) -> DataFrame:
    return delivery_time.order_examples(
        models.int_orders_metrics,
        models.stg_customers,
        models.stg_order_items,
        models.stg_sellers,
        materialize(zip_centroids(models.stg_geolocations), "zip-centroids"),
    )


def _build_cancellation_examples(models: Models) -> DataFrame:
    return cancel_risk.build_order_examples(
        models.stg_orders, models.stg_order_payments, models.stg_order_items
    )
