"""Results stay correct and work stays balanced when one hot key holds a third of a table's rows."""

import re
from hashlib import md5

import pytest

from tallyhouse.analytics import allocation, sales
from tallyhouse.analytics.dashboard import sales_dashboard_cube
from tallyhouse.learning.review_topics import summarize_by
from tallyhouse.models.graph import Models
from tallyhouse.operators import joins
from tallyhouse.operators.joins import find_hot_keys, lookup_join, split_join
from tallyhouse.registry import QUERIES
from tallyhouse.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_definition,
    get_executed_plan,
    rows_of,
    settings,
    write_sources,
)

ORDER_COUNT = 900


def name(prefix, number):
    return md5(f"{prefix}{number}".encode()).hexdigest()


def generate_skewed_sources(hot):
    """Generate source tables in which ``hot(n, remainder)`` picks the foreign key of row n."""
    indices = range(ORDER_COUNT)
    return {
        "raw_customers": [
            (name("c", n), name("u", hot(n, 0)), "01000", "city", f"S{n % 4}")
            for n in indices
        ],
        "raw_orders": [
            (name("o", n), name("c", hot(n, 1)), "delivered", f"2017-0{1 + n % 9}-01")
            for n in indices
        ],
        "raw_order_items": [
            (name("o", hot(n, 0) // 2), str(n), name("p", hot(n, 1) % 401))
            + (name("s", hot(n, 2) % 91), "2017-01-01", f"{n}.25", "1.00")
            for n in range(2 * ORDER_COUNT + 10)
        ],
        "raw_order_reviews": [
            (name("r", n), name("o", hot(n, 0)), str(n % 6)) for n in indices
        ],
        "raw_products": [
            (name("p", n), f"category {hot(n, 0) % 7}") for n in range(400)
        ],
        "raw_sellers": [(name("s", n),) for n in range(90)],
    }


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    tables = generate_skewed_sources(
        hot=lambda n, remainder: 0 if n % 3 == remainder else n
    )
    return write_sources(tmp_path_factory.mktemp("hot"), **tables)


@pytest.fixture
def small_floods(monkeypatch):
    monkeypatch.setattr(joins, "FLOOD_ROWS", joins.HOT_KEY_MIN_OCCURRENCES)
    monkeypatch.setattr("tallyhouse.models.graph.SMALL_SOURCE_BYTES", 0)


@pytest.mark.parametrize(
    "query",
    [
        "seller_ranking",
        "sales_dashboard_cube",
        "customer_value_deciles",
        "products_bought_together",
    ],
)
def test_skewed_results_match_definition_with_large_data_settings(
    spark, hot_data, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_definition(QUERIES[query](spark, hot_data), query, hot_data)


@pytest.mark.usefixtures("small_floods")
def test_lookup_join_splits_right_side_skew_in_left_join(spark):
    left = spark.range(0, 70_000, 7).selectExpr("nullif(string(id), '7') AS key")
    right = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS text"
    )
    hot_keys = find_hot_keys(right, "key")
    assert hot_keys == ["0"]

    with settings(spark, LARGE_DATA_SETTINGS):
        split_join_df = split_join(left, right, "key", "left")
        lookup_join_df = lookup_join(left, right, "key", hot_keys)
        assert "skew=true" not in get_executed_plan(split_join_df)
        assert "skew=true" in get_executed_plan(lookup_join_df)
        assert rows_of(lookup_join_df) == rows_of(split_join_df)


@pytest.mark.usefixtures("small_floods")
@pytest.mark.parametrize(
    "table", ["raw_customers", "raw_orders", "raw_products", "raw_sellers"]
)
def test_item_fact_preserves_join_fanout_for_duplicate_hot_keys(spark, tmp_path, table):
    tables = generate_skewed_sources(hot=lambda n, remainder: n)
    tables[table] += tables[table][:1] * 200
    data_dir = write_sources(tmp_path, **tables)
    fact_df = Models.from_folder(spark, data_dir).fct_order_items
    assert "Union" in get_executed_plan(fact_df)
    assert_matches_definition(fact_df, "fct_order_items", data_dir)


@pytest.mark.usefixtures("small_floods")
def test_order_fact_joins_payments_correctly_for_hot_and_null_order_ids(
    spark, tmp_path
):
    timestamp = "2017-01-01 00:00:00"
    data_dir = write_sources(
        tmp_path,
        raw_customers=[("c", "ana")],
        raw_orders=[
            (order, "c", "created", timestamp)
            for order in ["flood"] * 200 + ["single", None]
        ],
        raw_order_payments=[
            (order, "1", "card", "1", "5") for order in ("flood", "single", timestamp)
        ],
    )
    fact_df = Models.from_folder(spark, data_dir).fct_orders
    assert "Union" in get_executed_plan(fact_df)
    assert_matches_definition(fact_df, "fct_orders", data_dir)


def get_shuffle_keys(df):
    plan = get_executed_plan(df)
    return sorted(re.findall(r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", plan))


def test_order_fact_shuffles_payments_once(spark, small_data):
    with settings(spark, LARGE_DATA_SETTINGS):
        keys = get_shuffle_keys(Models.from_folder(spark, small_data).fct_orders)
    assert keys == ["customer_id"] * 2 + ["order_id"] * 2


@pytest.mark.usefixtures("small_floods")
def test_item_fact_shuffles_items_once_when_products_exceed_broadcast_threshold(
    spark, medium_data
):
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "6k"}
    ):
        fact_df = Models.from_folder(spark, medium_data).fct_order_items
        assert get_shuffle_keys(fact_df) == ["customer_id"] * 2 + ["order_id"] * 2
        assert_matches_definition(fact_df, "fct_order_items", medium_data)


@pytest.fixture
def stored_by_allocation(monkeypatch):
    materialized = {}

    def recording_materialize(df, purpose):
        materialized[purpose] = df
        return materialize(df, purpose)

    monkeypatch.setattr(allocation, "materialize", recording_materialize)
    return materialized


def test_allocation_shuffles_items_once(spark, medium_data, stored_by_allocation):
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "6k"}
    ):
        allocation_df = QUERIES["item_payment_allocation"](spark, medium_data)
        steps = [*stored_by_allocation.values(), allocation_df]
        # The other shuffles are for the order counts and for aggregating and joining payments.
        keys = [key for step in steps for key in get_shuffle_keys(step)]
    assert keys == ["order_hash"] + ["order_id"] * 3


def test_allocation_preaggregates_hot_orders(
    spark, tmp_path, monkeypatch, stored_by_allocation
):
    monkeypatch.setattr(allocation, "MAX_LINES_PER_TASK", 10)
    order_ids = ["busy"] * 50 + ["calm"] * 10
    data_dir = write_sources(
        tmp_path,
        raw_order_items=[
            (o, "1", f"p{n % 2}", "s", None, "1") for n, o in enumerate(order_ids)
        ],
        raw_order_payments=[(o, "1", "card", "1", "0.03") for o in set(order_ids)],
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        allocation_df = QUERIES["item_payment_allocation"](spark, data_dir)
        assert_matches_definition(allocation_df, "item_payment_allocation", data_dir)
    aggregated_df = stored_by_allocation["order-lines"]
    assert rows_of(aggregated_df, "order_id", "weight") == [("busy", 2500)] * 2


def capture_seller_ranking_input(spark, monkeypatch, order_id_expr):
    """Return the seller totals before ranking, using ``order_id_expr`` as each item's order ID."""
    monkeypatch.setattr(sales, "with_ranks", lambda sellers_df, *_: sellers_df)
    df = spark.range(1500).selectExpr(
        f"string({order_id_expr}) AS order_id", "string(id % 7) AS seller_sk"
    )
    return sales.seller_ranking(
        df.selectExpr("*", "1.50 AS price"),
        df.selectExpr("seller_sk", "seller_sk AS seller_id"),
        df.selectExpr("order_id", "4 AS review_score"),
    )


def test_seller_ranking_shuffles_items_once(spark, monkeypatch):
    monkeypatch.setattr(sales, "materialize", lambda df, _: df, raising=False)
    with settings(spark, LARGE_DATA_SETTINGS):
        keys = get_shuffle_keys(
            capture_seller_ranking_input(spark, monkeypatch, "id DIV 10")
        )
    # The only other shuffles are for review aggregates, seller totals and the seller ID lookup.
    assert keys == ["order_id"] * 2 + ["seller_sk"] * 2


def test_seller_ranking_sort_does_not_recompute_aggregates(spark, monkeypatch):
    sellers_df = capture_seller_ranking_input(spark, monkeypatch, "id DIV 10")
    assert "Aggregate" not in get_executed_plan(sellers_df)


@pytest.mark.usefixtures("small_floods")
def test_seller_ranking_excludes_hot_and_null_order_ids_from_single_task_path(
    spark, monkeypatch
):
    original_scorer = sales._scored_once_per_seller
    single_task_orders = set()

    def recording_scorer(items_df, scores_df):
        single_task_orders.update(rows_of(items_df, "order_id"))
        return original_scorer(items_df, scores_df)

    monkeypatch.setattr(sales, "_scored_once_per_seller", recording_scorer)
    capture_seller_ranking_input(
        spark, monkeypatch, "if(id < 10, 'calm', if(id % 2 = 0, 'flood', NULL))"
    )
    assert single_task_orders == {("calm",)}


@pytest.mark.usefixtures("small_floods")
@pytest.mark.parametrize("copies", [2, 200])
def test_seller_ranking_handles_duplicate_and_missing_ids_regardless_of_skew(
    spark, tmp_path, copies
):
    items = [
        *[("copied", seller, "1") for seller in ("a", "b", "a", "unknown", None)],
        *[(order, "b", "2") for order in ("", "unreviewed", "unreviewed", None)],
        ("", "", None),
        (None, "c", "5"),
    ]
    reviews = [("copied", "5"), ("copied", "5"), ("copied", "9"), ("", "1"), ("", None)]
    reviews += [(None, "3"), ("no items", "2")]
    data_dir = write_sources(
        tmp_path,
        raw_orders=[("copied",)] * copies,
        raw_sellers=[(seller,) for seller in ("a", "a", "b", "c", "", "idle", None)],
        raw_order_items=[
            (order, "1", None, seller, None, price) for order, seller, price in items
        ],
        raw_order_reviews=[("r", order, score) for order, score in reviews],
    )
    ranking_df = QUERIES["seller_ranking"](spark, data_dir)
    assert rows_of(ranking_df, "seller_id", "gmv", "total_orders", "reviews") == [
        ("", 0, 1, 1),
        ("a", 4 * copies, 1, 2),
        ("b", 8 + copies, 3, 3),
        ("c", 5, 0, 0),
    ]
    assert_matches_definition(ranking_df, "seller_ranking", data_dir)


def test_cube_aggregates_hot_order_before_join_without_extra_shuffle(spark):
    # Joining every item to every duplicate of its order would produce ten billion rows.
    df = spark.range(100_000).selectExpr(
        "string(id DIV 100000) AS order_id", "id % 2 AS kind"
    )
    items_df = df.selectExpr(
        "order_id", "kind AS product_id", "2 AS price", "1 AS freight_value"
    )
    orders_df = df.selectExpr(
        "order_id",
        "kind AS customer_unique_id",
        "TIMESTAMP_NTZ '2017-01-01 00:00:00' AS order_purchase_timestamp",
    )
    customers_df = spark.range(2).selectExpr(
        "id AS customer_unique_id", "string(id) AS customer_state"
    )
    products_df = spark.range(2).selectExpr(
        "id AS product_id", "string(id) AS product_category_name"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        cube_df = sales_dashboard_cube(items_df, orders_df, customers_df, products_df)
        # Each side is shuffled once for aggregation and once to flag its rows.
        assert get_shuffle_keys(cube_df).count("order_id") == 4
        metrics = set(rows_of(cube_df, "grouped_by", "total_orders", "gmv"))
    group_counts = {
        "all": 1,
        "m": 1,
        "s": 2,
        "ms": 2,
        "c": 2,
        "mc": 2,
        "sc": 4,
        "msc": 4,
    }
    assert metrics == {
        (grouping, 1, 2 * 10**10 // count) for grouping, count in group_counts.items()
    }


def test_topic_summary_avoids_review_seller_join_explosion(spark):
    # Joining every review to every seller would produce ten billion rows.
    scored_df = spark.range(200_000).selectExpr(
        "'busy' AS order_id",
        "1 AS topic_id",
        "'late' AS top_terms",
        "1 + id % 4 AS review_score",
    )
    items_df = spark.range(50_000).selectExpr("'busy' AS order_id", "id AS seller")
    metrics_df = summarize_by(scored_df, items_df, "seller").drop("seller")
    assert rows_of(metrics_df.groupBy(*metrics_df.columns).count()) == [
        (1, "late", 200_000, 2.5, 0.5, 50_000)
    ]
