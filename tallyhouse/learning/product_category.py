"""Predict missing product categories from product dimensions and listing attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.common import fit_and_save
from tallyhouse.models.staging import UNNAMED_CATEGORY
from tallyhouse.operators.dedup import filter_unique_keys

MEASURE_COLUMNS = [
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

# Deterministically hold out 3/16 of the labelled products as a test set.
IS_HELD_OUT = "md5(product_id) < '3'"


def build_product_examples(stg_products: DataFrame) -> DataFrame:
    """Return the category, if any, and log-scaled features of each product with a unique ID."""
    return filter_unique_keys(stg_products, "product_id").selectExpr(
        "product_id",
        f"nullif(nullif(product_category_name, '{UNNAMED_CATEGORY}'), '') AS actual_category",
        f"actual_category IS NOT NULL AND NOT {IS_HELD_OUT} AS is_training",
        *[f"{_log_transform_sql(column)} AS {column}" for column in MEASURE_COLUMNS],
    )


def _log_transform_sql(column: str) -> str:
    """Return SQL to log-transform a feature. Zero is treated as missing, except for photo counts."""
    return f"log1p({column})" if column == "product_photos_qty" else f"ln({column})"


def train(examples: DataFrame, model_folder: str) -> None:
    """Fit and save a Gaussian naive Bayes category classifier.

    Constant and all-null features are dropped. If no features remain, the model always predicts
    the most frequent category.
    """
    train_df = examples.filter("is_training")
    has_variance = train_df.agg(
        *[(F.min(name) < F.max(name)).alias(name) for name in MEASURE_COLUMNS]
    ).first()
    if feature_cols := [column for column in MEASURE_COLUMNS if has_variance[column]]:
        stages = [
            Imputer(inputCols=feature_cols, outputCols=feature_cols),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            NaiveBayes(modelType="gaussian"),
        ]
    else:
        stages = [
            SQLTransformer(statement="SELECT *, 1 AS constant FROM __THIS__"),
            VectorAssembler(inputCols=["constant"], outputCol="features"),
            NaiveBayes(modelType="multinomial"),
        ]
    indexer = StringIndexer(inputCol="actual_category", outputCol="label")
    fit_and_save(Pipeline(stages=[indexer, *stages]), train_df, model_folder)


def score(examples: DataFrame, model_folder: str) -> DataFrame:
    """Predict the most likely category of each unlabelled or held-out product."""
    indexer, *stages = PipelineModel.load(model_folder).stages
    predictions = PipelineModel(stages).transform(examples.filter("NOT is_training"))
    category = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return predictions.select(
        "product_id", "actual_category", category.alias("predicted_category")
    )
