"""Models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.logistics import zip_centroids
from tallyhouse.learning import (
    cancel_risk,
    delivery_time,
    low_review,
    product_category,
    queries,
    review_topics,
)
from tallyhouse.learning import delivery_zones as zoning
from tallyhouse.learning.common import (
    DEFAULT_CUTOFF,
    NoTrainingDataError,
    is_before_cutoff,
)
from tallyhouse.learning.recommendations import (
    backtest,
    build_product_rankings,
    recommend,
)
from tallyhouse.learning.review_topics import BACKGROUND_TOPIC_ID
from tallyhouse.learning.word_groups import cluster_words
from tallyhouse.models.graph import Models
from tallyhouse.session import create_summary_df
from tests.support import assert_same_rows, rows_of, settings, write_sources

TRAIN_SPLIT_ARGS = "order_purchase_timestamp", DEFAULT_CUTOFF
HISTORY_COLUMNS = "customer_unique_id string, product_id string, category string"


def area_under_roc(df, label_col, score_col):
    scored_pdf = df.select(label_col, score_col).toPandas()
    assert scored_pdf[score_col].between(0, 1).all()
    positives = scored_pdf[label_col].sum()
    u_statistic = (
        scored_pdf[score_col].rank()[scored_pdf[label_col]].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(scored_pdf) - positives)


def build_staged_reviews(spark, data_dir, reviews):
    return Models.from_folder(
        spark, write_sources(data_dir, raw_order_reviews=reviews)
    ).stg_reviews


def get_holdout_order_ids(models):
    orders = rows_of(models.stg_orders, "order_id", "order_purchase_timestamp")
    id_counts = Counter(order_id for order_id, _ in orders)
    return sorted(
        (order_id,)
        for order_id, timestamp in orders
        if order_id
        and id_counts[order_id] == 1
        and timestamp
        and timestamp.date() >= DEFAULT_CUTOFF
    )


def test_delivery_time_model_beats_training_median_baseline(spark, medium_data):
    models = Models.from_folder(spark, medium_data)
    train_df = models.int_orders_metrics.where(
        is_before_cutoff(*TRAIN_SPLIT_ARGS)
    ).where(is_before_cutoff("order_delivered_customer_date", DEFAULT_CUTOFF))
    (median,) = train_df.agg(F.median("delivery_days")).first()

    predictions_df = queries.delivery_time_model(spark, medium_data)

    assert rows_of(predictions_df, "order_id") == get_holdout_order_ids(models)
    scored_pdf = predictions_df.toPandas()
    assert scored_pdf.predicted_days.between(0, 365).all()
    mae = (scored_pdf.predicted_days - scored_pdf.actual_days).abs().mean()
    assert mae <= 0.8 * (median - scored_pdf.actual_days).abs().mean()


def test_cancel_risk_ranks_canceled_orders_higher(spark, large_data):
    risks_df = queries.cancel_risk_model(spark, large_data)
    assert rows_of(risks_df, "order_id") == get_holdout_order_ids(
        Models.from_folder(spark, large_data)
    )
    assert area_under_roc(risks_df, "is_canceled", "cancel_risk") >= 0.75


def test_order_predictions_have_no_post_purchase_data_leakage(
    spark, small_data, tmp_path
):
    def build_examples(models):
        address_tables = (
            models.stg_customers,
            models.stg_order_items,
            models.stg_sellers,
        )
        centroids_df = zip_centroids(models.stg_geolocations)
        return {
            delivery_time: delivery_time.order_examples(
                models.int_orders_metrics, *address_tables, centroids_df
            ),
            cancel_risk: cancel_risk.build_order_examples(
                models.stg_orders, models.stg_order_payments, models.stg_order_items
            ),
        }

    def nullify_columns(df, *columns):
        return df.withColumns(
            {name: F.when(F.lit(False), F.col(name)) for name in columns}
        )

    original, masked = (Models.from_folder(spark, small_data) for _ in range(2))
    post_purchase_columns = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    masked.use(
        "stg_orders", nullify_columns(original.stg_orders, *post_purchase_columns)
    )
    masked.use(
        "stg_order_items",
        nullify_columns(original.stg_order_items, "shipping_limit_date"),
    )

    original_examples = build_examples(original)
    masked_examples = build_examples(masked)
    for model, prediction_col in [
        (delivery_time, "predicted_days"),
        (cancel_risk, "cancel_risk"),
    ]:
        model_dir = str(tmp_path / prediction_col)
        model.train(original_examples[model], model_dir)
        assert_same_rows(
            rows_of(
                model.score(masked_examples[model], model_dir),
                "order_id",
                prediction_col,
            ),
            rows_of(
                model.score(original_examples[model], model_dir),
                "order_id",
                prediction_col,
            ),
        )


def test_low_review_model_meets_auc_threshold(spark, medium_data):
    scored_df = queries.low_review_model(spark, medium_data)
    assert area_under_roc(scored_df, "is_low", "low_probability") >= 0.88


def test_review_scoring_is_case_insensitive_and_does_not_truncate_text(spark, tmp_path):
    # The review texts are synthetic.
    train_rows = [("1", "péssimo produto"), ("5", "ótimo produto")] * 10
    reviews = [
        (str(i), "o", score, None, text, "2018-01-01")
        for i, (score, text) in enumerate(train_rows)
    ]
    long_text = "? " * 30_000 + "pessimo"
    holdout = {"lower": "péssimo", "upper": "PÉSSIMO", "long": long_text, "empty": ""}
    reviews += [
        (name, "o", "3", None, text, "2018-06-01") for name, text in holdout.items()
    ]
    reviews += [("silent", "o", "3", "title only", None, "2018-06-01")]
    reviews += [("twice", "o", "3", None, "ótimo", "2018-06-01")] * 2
    staged_df = build_staged_reviews(spark, tmp_path, reviews)
    examples_df = low_review.build_review_examples(staged_df)
    model_dir = str(tmp_path / "model")

    low_review.train(examples_df, model_dir)

    predictions = dict(
        rows_of(
            low_review.score(examples_df, model_dir), "review_id", "low_probability"
        )
    )
    assert set(predictions) == set(holdout)
    assert (
        predictions["lower"]
        == predictions["upper"]
        == predictions["long"]
        > predictions["empty"]
    )


def test_category_model_beats_majority_class_baseline(spark, medium_data):
    predictions_pdf = queries.product_category_model(spark, medium_data).toPandas()
    holdout_pdf = predictions_pdf.dropna(subset="actual_category")
    assert predictions_pdf.predicted_category.notna().all()
    assert 80 <= len(holdout_pdf) < len(predictions_pdf)
    baseline = holdout_pdf.actual_category.value_counts(normalize=True).max()
    assert (
        holdout_pdf.actual_category == holdout_pdf.predicted_category
    ).mean() >= baseline + 0.25


def test_product_without_features_gets_known_category(spark, awkward_data):
    predictions_df = queries.product_category_model(spark, awkward_data)
    predictions = dict(rows_of(predictions_df, "product_id", "predicted_category"))
    assert {"p3", "p4"} <= set(predictions) and "p2" not in predictions
    assert set(predictions.values()) <= {"redes", " redes"}


@pytest.mark.parametrize(
    ("categories", "weights", "expected"),
    [
        ("aab", (10, 11, 900), "b"),
        ("aab", (None, None, None), "a"),
        ("bbb", (10, 11, 900), "b"),
    ],
    ids=["one telling measure", "no telling measure", "one category"],
)
def test_category_model_handles_all_null_and_all_zero_features(
    spark, tmp_path, categories, weights, expected
):
    products = [
        (f"p{n}", categories[n % 3], None, "0", "0", str(weights[n % 3]))
        for n in range(60)
    ]
    products += [("new", None, "7", "7", "7", "900")]
    predictions_df = queries.product_category_model(
        spark, write_sources(tmp_path, raw_products=products)
    )
    assert (
        dict(rows_of(predictions_df, "product_id", "predicted_category"))["new"]
        == expected
    )


def test_training_on_empty_input_raises_no_training_data_error(
    spark, empty_data, tmp_path
):
    examples_df = product_category.build_product_examples(
        Models.from_folder(spark, empty_data).stg_products
    )
    with pytest.raises(NoTrainingDataError):
        product_category.train(examples_df, str(tmp_path / "model"))


def assert_valid_zone_clusters(zones_df, centroids_df, zone_count):
    zones_pdf = zones_df.join(centroids_df, "zip_code_prefix").toPandas()
    points = zones_pdf[["lat", "lng"]].to_numpy()
    weights = zones_pdf.customers.to_numpy()
    centres = (
        zones_pdf[["zone_id", "zone_lat", "zone_lng"]]
        .drop_duplicates()
        .sort_values("zone_id")
    )
    assert list(centres.zone_id) == list(range(zone_count))
    centres = centres.to_numpy()[:, 1:]

    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert list(distances.argmin(axis=1)) == list(zones_pdf.zone_id)
    for zone, centre in enumerate(centres):
        in_zone = zones_pdf.zone_id == zone
        assert (
            math.dist(centre, np.average(points[in_zone], 0, weights[in_zone])) <= 0.01
        )
    distances_to_mean = np.linalg.norm(points - np.average(points, 0, weights), axis=1)
    assert weights @ distances.min(axis=1) ** 2 <= weights @ distances_to_mean**2 / 4


def test_zones_are_compact_and_independent_of_partitioning(spark, medium_data):
    zones_df = queries.delivery_zones(spark, medium_data)
    centroids_df = zip_centroids(
        Models.from_folder(spark, medium_data).stg_geolocations
    )
    assert_valid_zone_clusters(zones_df, centroids_df, 12)
    partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, partition_conf):
        assert rows_of(queries.delivery_zones(spark, medium_data)) == rows_of(zones_df)


@pytest.mark.parametrize("positions", [3, 14])
def test_clustering_leaves_no_empty_zones(spark, monkeypatch, positions):
    monkeypatch.setattr(
        zoning, "_cluster", lambda zips_df, zone_count: [(0.0, 0.0), (80.0, 80.0)]
    )
    centroid_rows = [
        (str(n), float(n % positions), float(n % positions % 3))
        for n in range(2 * positions)
    ]
    centroids_df = create_summary_df(
        spark, centroid_rows, "zip_code_prefix string, lat double, lng double"
    )
    zips = (
        [(row[0],) for row in centroid_rows] + [("0",)] * 50 + [("unknown",), (None,)]
    )
    customers_df = create_summary_df(spark, zips, "customer_zip_code_prefix string")
    assert_valid_zone_clusters(
        zoning.delivery_zones(centroids_df, customers_df),
        centroids_df,
        min(positions, 12),
    )


def test_recommendations_match_brute_force_ranking(spark):
    rng = np.random.default_rng(6)
    purchases = {f"u{n}": {f"p{p}" for p in rng.zipf(1.3, 4) % 60} for n in range(60)}
    purchases["reseller"] = {f"p{p}" for p in range(55)}
    purchases["loner"] = {"rarity"}
    category = {f"p{p}": f"c{p % 3}" for p in range(60)} | {"rarity": ""}
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )

    def get_expected_recommendations(products):
        favourite = statistics.mode(sorted(map(category.get, products)))
        candidates = set(buyer_counts) - products
        return sorted(
            candidates, key=lambda p: (category[p] != favourite, -buyer_counts[p], p)
        )[:5]

    history_df = create_summary_df(
        spark,
        [
            (customer, product, category[product])
            for customer in purchases
            for product in purchases[customer]
        ],
        HISTORY_COLUMNS,
    )
    recommendations_df = recommend(history_df, build_product_rankings(history_df))
    assert rows_of(recommendations_df.drop("reason")) == sorted(
        (customer, rank, product, buyer_counts[product])
        for customer, products in purchases.items()
        for rank, product in enumerate(get_expected_recommendations(products), start=1)
    )
    fallback_rows = rows_of(
        recommendations_df.where("reason = 'best_seller'"), "customer_unique_id"
    )
    assert set(fallback_rows) == {("loner",), ("reseller",)}


def test_backtest_counts_each_returning_customer_once(spark):
    def build_history(*purchases):
        rows = [(*purchase.split(), "c") for purchase in purchases]
        return create_summary_df(spark, rows, HISTORY_COLUMNS)

    train_df = build_history("hit a", "miss a", "gone b", "gone c")
    holdout_df = build_history(
        "hit b", "hit c", "miss a", "miss unheard-of", "newcomer a"
    )
    assert rows_of(backtest(train_df, holdout_df)) == [
        ("best_sellers", 2, 1, 0.5),
        ("favourite_category", 2, 1, 0.5),
    ]


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, medium_data):
    rates = dict(
        rows_of(
            queries.recommendation_backtest(spark, medium_data), "method", "hit_rate"
        )
    )
    assert rates["favourite_category"] > 1.5 * rates["best_sellers"] > 0


def test_topic_model_separates_complaints_from_positive_reviews(spark, tmp_path):
    # The review texts are synthetic.
    texts = {
        "late": ("1", "O atraso, demorou e sumiu"),
        "fine": ("5", "ÓTIMO e lindo, adorei"),
    }
    reviews = [
        (None, order, score, None, text) for order, (score, text) in texts.items()
    ] * 40
    reviews += [(None, "mute", "3", None, text) for text in (None, "", "e o", "😀")]
    staged_df = build_staged_reviews(spark, tmp_path, reviews)
    documents_df = review_topics.build_review_documents(staged_df)
    model_dir = str(tmp_path / "model")

    review_topics.train(documents_df, model_dir)

    item_rows = [("late", "s1")] * 3 + [("fine", "s2")]
    items_df = create_summary_df(spark, item_rows, "order_id string, seller string")
    summary_df = review_topics.summarize_by(
        review_topics.score(documents_df, model_dir), items_df, "seller"
    )
    assert {
        (
            row.seller,
            frozenset(row.top_terms.split(", ")[:3]),
            row.reviews,
            row.low_score_share,
        )
        for row in summary_df.collect()
    } == {
        ("s1", frozenset(["atraso", "demorou", "sumiu"]), 40, 1.0),
        ("s2", frozenset(["otimo", "lindo", "adorei"]), 40, 0.0),
    }


@pytest.mark.parametrize("themes", [0, 2, 5])
def test_cluster_words_recovers_exactly_the_ground_truth_topics(spark, themes):
    rng = np.random.default_rng(7)
    expected = np.repeat(np.arange(themes + 1), [40] + [8] * themes)
    document_topics = rng.integers(1, max(themes, 1) + 1, size=(20_000, 1))
    is_eligible = (expected == BACKGROUND_TOPIC_ID) | (expected == document_topics)
    frequency = rng.uniform(0.1, 0.3, len(expected))
    doc_term_matrix = is_eligible & (rng.random(is_eligible.shape) < frequency)

    words = [(np.flatnonzero(row).astype(str).tolist(),) for row in doc_term_matrix]
    predicted = np.full(len(expected), BACKGROUND_TOPIC_ID)
    for word, topic in cluster_words(
        create_summary_df(spark, words, "words array<string>")
    ).collect():
        predicted[int(word)] = 1 + int(topic)

    assert list(predicted == BACKGROUND_TOPIC_ID) == list(
        expected == BACKGROUND_TOPIC_ID
    )
    assert (
        len(set(zip(expected, predicted, strict=True)))
        == len(set(predicted))
        == themes + 1
    )


def test_rare_topic_is_detected_in_large_vocabulary(spark, tmp_path):
    # The review texts are synthetic.
    vocabulary = [
        "".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=3)
    ]
    rng = np.random.default_rng(8)
    texts = [("5", " ".join(words)) for words in rng.choice(vocabulary, (40_000, 5))]
    texts += [("1", "falsificado pirata golpe fraude")] * 12
    reviews = [(None, None, score, None, text) for score, text in texts]
    topics_df = queries.review_topics(
        spark, write_sources(tmp_path, raw_order_reviews=reviews)
    )
    assert len(vocabulary) > 5_000
    assert rows_of(topics_df) == [
        (BACKGROUND_TOPIC_ID, "", 40_000, 5.0, 0.0),
        (1, "falsificado, fraude, golpe, pirata", 12, 1.0, 1.0),
    ]


def test_reviews_without_recurring_words_get_background_topic(
    spark, awkward_data, empty_data
):
    assert rows_of(queries.review_topics(spark, awkward_data)) == [
        (BACKGROUND_TOPIC_ID, "", 2, 3.0, 0.5)
    ]
    assert queries.review_topics(spark, empty_data).isEmpty()


def test_delays_and_defects_are_different_topics(spark, medium_data):
    topics_df = queries.review_topics(spark, medium_data)
    topics = [row.top_terms.split(", ") for row in topics_df.collect()]
    (delay_terms,) = (terms for terms in topics if "atrasado" in terms)
    (defect_terms,) = (terms for terms in topics if "quebrado" in terms)
    assert (
        "demorou" in delay_terms
        and "rasgado" in defect_terms
        and delay_terms != defect_terms
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.review_topics,
        queries.review_topics_by_seller,
        queries.review_topics_by_category,
    ],
)
def test_unsupervised_topics_separate_low_and_high_scores(spark, medium_data, query):
    by_topic = query(spark, medium_data).groupBy("topic_id")
    shares = [share for _, share in by_topic.agg(F.avg("low_score_share")).collect()]
    assert min(shares) < 0.15 and max(shares) > 0.5
