"""Extract recurring topics from review text to explain high and low scores.

A topic is a cluster of words that tend to co-occur in reviews. Topics are learned from the text
alone, without the scores. On texts this short, latent Dirichlet allocation needs many passes over
the data, misses rare topics and conflates complaints about delays with those about defects.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.reviews import HAS_LOW_SCORE, HAS_VALID_SCORE
from tallyhouse.functions.text import plain_word, to_sql_literals, tokenize_words
from tallyhouse.learning.word_groups import cluster_words
from tallyhouse.operators.joins import split_join
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.scratch import materialize

# Fallback topic for reviews that contain no topic words.
BACKGROUND_TOPIC_ID = 0

TERMS_PER_TOPIC = 8

MODEL_SCHEMA = "word string, topic_id int, weight double, top_terms string"


def build_review_documents(stg_reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a title or message, each with its distinct ``words``."""
    text_cols = ["review_comment_title", "review_comment_message"]
    return stg_reviews.filter(F.concat_ws("", *text_cols).rlike(r"\p{L}")).select(
        "review_id",
        "order_id",
        F.expr(f"if({HAS_VALID_SCORE}, review_score, NULL) AS review_score"),
        F.array_distinct(tokenize_words(*text_cols)).alias("words"),
    )


def train(documents: DataFrame, model_folder: str) -> None:
    """Build and save the word-to-topic table, numbering topics from 1 by descending frequency.

    Words in rarer topics get a higher ``weight``.
    """
    stop_words = to_sql_literals(
        map(plain_word, StopWordsRemover.loadDefaultStopWords("portuguese"))
    )
    filtered_docs = documents.selectExpr(
        f"filter(words, word -> word NOT IN ({stop_words})) AS words"
    )
    word_counts = (
        filtered_docs.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    topic_words = materialize(
        cluster_words(filtered_docs).join(word_counts, "word"), "topic-words"
    )

    frequency_window = Window.partitionBy("theme").orderBy(F.desc("count"), "word")
    top_terms = (
        topic_words.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= TERMS_PER_TOPIC)
        .groupBy("theme")
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS terms"))
    )
    topic_stats = (
        topic_words.groupBy("theme")
        .agg(F.sum("count").alias("uses"))
        .join(top_terms, "theme")
    )
    (total_word_count,) = word_counts.agg(F.sum("count")).first()
    topics = number_rows(topic_stats, [F.desc("uses"), "terms"]).rows.selectExpr(
        "theme",
        "int(position + 1) AS topic_id",
        f"log1p({total_word_count or 0} / uses) AS weight",
        "array_join(terms, ', ') AS top_terms",
    )
    write_parquet(
        split_join(topic_words, topics, "theme").drop("theme", "count"), model_folder
    )


def score(documents: DataFrame, model_folder: str) -> DataFrame:
    """Assign each review the topic with the highest total word weight; ties go to the lowest ID."""
    model = documents.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_folder)
    hashed_docs = documents.withColumn("wording", F.md5(F.array_join("words", " ")))
    best_topics = (
        hashed_docs.dropDuplicates(["wording"])
        .select("wording", F.explode("words").alias("word"))
        .transform(split_join, model, "word")
        .groupBy("wording", "topic_id", "top_terms")
        .agg(F.expr("-count(*) * max(weight) AS misfit"))
        .groupBy("wording")
        .agg(F.expr("min(struct(misfit, topic_id, top_terms)) AS best"))
    )
    return split_join(hashed_docs, best_topics, "wording", "left").selectExpr(
        "review_id",
        "order_id",
        "review_score",
        f"coalesce(best.topic_id, {BACKGROUND_TOPIC_ID}) AS topic_id",
        "coalesce(best.top_terms, '') AS top_terms",
    )


def summarize(scored_reviews: DataFrame) -> DataFrame:
    """Return the review count, average score and low-score share for each topic."""
    return _compute_topic_metrics(_aggregate_topic_totals(scored_reviews))


def summarize_by(
    scored_reviews: DataFrame, order_lines: DataFrame, group_col: str
) -> DataFrame:
    """Summarize topics by a column of ``order_lines``, such as the seller.

    Reviews are pre-aggregated by order and topic to limit join fan-out on multi-seller orders.
    """
    order_groups = order_lines.select("order_id", group_col).distinct()
    return _compute_topic_metrics(
        split_join(
            _aggregate_topic_totals(scored_reviews, "order_id"),
            order_groups,
            "order_id",
        ),
        group_col,
    )


def _aggregate_topic_totals(scored_reviews: DataFrame, *group_cols: str) -> DataFrame:
    return scored_reviews.groupBy(*group_cols, "topic_id", "top_terms").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count(review_score) AS scores"),
        F.expr("sum(review_score) AS score_total"),
        F.expr(f"count_if({HAS_LOW_SCORE}) AS low_scores"),
    )


def _compute_topic_metrics(topic_totals: DataFrame, *group_cols: str) -> DataFrame:
    return topic_totals.groupBy(*group_cols, "topic_id", "top_terms").agg(
        F.expr("sum(reviews) AS reviews"),
        F.expr("try_divide(sum(score_total), sum(scores)) AS avg_review_score"),
        F.expr("try_divide(sum(low_scores), sum(scores)) AS low_score_share"),
    )
