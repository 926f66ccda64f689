"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyhouse.analytics import estimates, queries
from tallyhouse.sql_definitions import build_sql_definition
from tallyhouse.streaming.queries import stream_approx_daily_customers
from tests.support import run_sql


@pytest.fixture(params=["awkward_data", "large_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, columns, name, clauses=""):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({build_sql_definition(name)}) {clauses}"
    )[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_sales_kpis_by_category_and_in_total(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        "product_category_name, count(*), coalesce(sum(price), 0), count(DISTINCT order_sk)",
        "mart_sales_performance",
        "GROUP BY ROLLUP (product_category_name)",
    )
    actual = queries.approx_sales_kpis(spark, data_dir).collect()
    assert {
        row[1]: (row.is_total, row.units, row.gmv, row.approx_orders) for row in actual
    } == {
        name: (name is None, units, gmv, approx_count(orders))
        for name, units, gmv, orders in expected
    }
    for row in actual:
        ticket = (
            pytest.approx(float(row.gmv) / row.approx_orders)
            if row.approx_orders
            else None
        )
        assert row.approx_avg_ticket == ticket


def test_approx_delivery_percentiles_are_within_rank_error(spark, data_dir):
    days_by_state = dict(
        query_exact_rows(
            data_dir,
            "customer_state, list(delivery_days ORDER BY delivery_days)",
            "mart_orders",
            "WHERE delivery_days IS NOT NULL GROUP BY ALL",
        )
    )
    actual = queries.approx_delivery_percentiles(spark, data_dir).collect()
    assert {row[0]: row.deliveries for row in actual} == {
        s: len(v) for s, v in days_by_state.items()
    }
    for state, count, *percentiles in actual:
        for quantile, days in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            assert bisect_left(days_by_state[state], days) / count <= quantile + 0.005
            assert bisect_right(days_by_state[state], days) / count >= quantile - 0.005


def test_approx_active_customers_over_rolling_30_day_window(spark, data_dir):
    customers_by_day = defaultdict(list)
    for day, customer in query_exact_rows(
        data_dir, "date_day, customer_unique_id", "mart_orders"
    ):
        customers_by_day[day].append(customer)
    actual = queries.approx_active_customers(spark, data_dir).collect()
    assert len(actual) == 1096
    for day, orders, estimate in actual:
        window = [
            customer
            for i in range(30)
            for customer in customers_by_day[day - timedelta(i)]
        ]
        assert (orders, estimate) == (len(window), approx_count(len(set(window))))


def test_stream_approx_daily_customers(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        "event_timestamp::DATE AS day, count(*), count(DISTINCT customer_id)",
        "decoded_messages",
        "WHERE reason IS NULL AND customer_id IS NOT NULL AND day IS NOT NULL GROUP BY day",
    )
    actual = stream_approx_daily_customers(spark, data_dir).collect()
    assert {day: (messages, estimate) for day, messages, estimate in actual} == {
        day: (messages, approx_count(customers))
        for day, messages, customers in expected
    }


def assert_top_products(actual, units):
    total = units.total()
    reported = {row.product_id: row for row in actual}
    assert {
        product for product, count in units.items() if count >= 0.002 * total
    } <= set(reported)
    for product, row in reported.items():
        assert units[product] >= 0.001 * total
        assert abs(row.approx_units - units[product]) <= 0.001 * total
        assert row.all_units == total


def test_approx_top_products(spark, data_dir):
    items = query_exact_rows(
        data_dir, "product_id", "stg_order_items", "WHERE product_id IS NOT NULL"
    )
    actual = queries.approx_top_products(spark, data_dir).collect()
    assert_top_products(actual, Counter(product for (product,) in items))


def test_approx_top_products_when_cardinality_exceeds_tracking_limit(spark):
    items_df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "string(if(id % 5 = 0, floor(sqrt(id % 20000)), id)) AS product_id"
    )
    units = Counter(items_df.toArrow()["product_id"].to_pylist())
    assert_top_products(estimates.approx_top_products(items_df).collect(), units)
