"""Predict low review scores from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.reviews import HAS_LOW_SCORE, HAS_VALID_SCORE
from tallyhouse.functions.text import tokenize_words
from tallyhouse.learning.common import (
    DEFAULT_CUTOFF,
    is_before_cutoff,
    fit_and_save,
    positive_probability,
)
from tallyhouse.operators.dedup import filter_unique_keys

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16


def build_review_examples(stg_reviews: DataFrame) -> DataFrame:
    """Return tokens and a label for each review with a unique ID, valid score, date and message."""
    return (
        filter_unique_keys(stg_reviews, "review_id")
        .filter(HAS_VALID_SCORE)
        .filter(
            "review_creation_date IS NOT NULL AND review_comment_message IS NOT NULL"
        )
        .select(
            "review_id",
            F.expr("review_creation_date AS created_at"),
            F.expr(f"{HAS_LOW_SCORE} AS is_low"),
            tokenize_words("review_comment_title", "review_comment_message").alias(
                "words"
            ),
        )
    )


def train(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train the model on reviews created before ``cutoff`` and save it."""
    train_df = _with_features(examples.filter(is_before_cutoff("created_at", cutoff)))
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    fit_and_save(
        estimator, train_df.withColumn("label", F.expr("double(is_low)")), model_folder
    )


def score(
    examples: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score for reviews created on or after ``cutoff``."""
    scoring_df = _with_features(
        examples.filter(~is_before_cutoff("created_at", cutoff))
    )
    return (
        LogisticRegressionModel.load(model_folder)
        .transform(scoring_df)
        .select("review_id", "is_low", positive_probability().alias("low_probability"))
    )


def _with_features(examples: DataFrame) -> DataFrame:
    # Use binary term frequencies so that very long reviews don't dominate.
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(examples)
