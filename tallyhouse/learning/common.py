"""Shared utilities for model training and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Train/test split date: models train on earlier data and are tested on the rest.
DEFAULT_CUTOFF = date(2018, 6, 1)

SEED = 1


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def is_before_cutoff(ts_col: str, cutoff: date) -> Column:
    """Test whether a ``TIMESTAMP_NTZ`` column is before the ``cutoff`` date."""
    return F.expr(f"{ts_col} < TIMESTAMP_NTZ '{cutoff}'")


def build_feature_vector(*expressions: str) -> Column:
    """Build a feature vector from nullable SQL expressions.

    Nulls are imputed with zero. Each feature also gets a missing-value indicator so that a linear
    model can learn a separate weight for missing values.
    """
    feature_exprs = (
        f"coalesce(double({expr}), 0), double(({expr}) IS NULL)" for expr in expressions
    )
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))


def positive_probability() -> Column:
    """Return a binary classifier's probability for the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def fit_and_save(estimator: Estimator, train_df: DataFrame, model_folder: str) -> None:
    """Fit a model and save it in ``model_folder``, which must not exist yet."""
    if train_df.isEmpty():
        raise NoTrainingDataError(
            f"nothing to learn from for the model in {model_folder}"
        )
    estimator.fit(train_df).save(model_folder)
