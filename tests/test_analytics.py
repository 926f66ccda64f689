"""Tests for analytics business rules, using synthetic rows and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.analytics import allocation, queries
from tests.support import assert_matches_definition, rows_of, write_sources


def test_address_history_adds_version_only_when_address_changes(spark, tmp_path):
    order_cities = [
        ("2017-01-01", "home"),
        ("2017-02-01", "home"),
        ("2017-03-01 08:00:00", "hotel"),
        ("2017-03-01 20:00:00", None),
        ("2017-04-01", None),
        ("2017-05-01", "home"),
        ("unreadable", "nowhere"),
    ]
    folder = write_sources(
        tmp_path,
        raw_orders=[
            (f"o{i}", f"c{i}", "delivered", ts)
            for i, (ts, _) in enumerate(order_cities)
        ],
        raw_customers=[
            (f"c{i}", "ana", None, city) for i, (_, city) in enumerate(order_cities)
        ],
    )
    history_df = queries.customer_address_history(spark, folder)
    assert rows_of(history_df, "valid_from", "valid_to", "customer_city") == [
        (date(2017, 1, 1), date(2017, 3, 1), "home"),
        (date(2017, 3, 1), date(2017, 5, 1), None),
        (date(2017, 5, 1), None, "home"),
    ]
    assert_matches_definition(history_df, "customer_address_history", folder)


def test_installment_receivables_preserve_totals_and_report_unscheduled_payments(
    spark, tmp_path
):
    payments = [
        ("o1", "3", "100.00"),
        ("o1", "2", "-0.03"),
        ("o1", "3x", "5.00"),
        ("o1", "2147483647", "7.00"),
        ("o1", "2", "n/a"),
        ("unknown", "2", "1.00"),
    ]
    folder = write_sources(
        tmp_path,
        raw_orders=[
            ("o1", "c1", "delivered", ts) for ts in ("2017-12-31", "2018-03-01")
        ],
        raw_order_payments=[
            (order, "1", "credit_card", n, value) for order, n, value in payments
        ],
    )
    receivables_df = queries.installment_receivables(spark, folder)
    assert rows_of(receivables_df) == [
        (None, "ends_after_9999", 1, Decimal("7.00"), 0),
        (None, "no_purchase_time", 1, Decimal("1.00"), 0),
        ("2017-12", None, 3, Decimal("38.32"), 0),
        ("2018-01", None, 2, Decimal("33.32"), Decimal("33.32")),
        ("2018-02", None, 1, Decimal("33.33"), Decimal("33.33")),
    ]
    assert_matches_definition(receivables_df, "installment_receivables", folder)


def test_installment_plan_longer_than_ten_years_is_scheduled(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        raw_orders=[("o1", "c1", "delivered", "2018-01-31")],
        raw_order_payments=[("o1", "1", "credit_card", "121", "121.00")],
    )
    schedule = rows_of(
        queries.installment_receivables(spark, folder), "due_month", "amount_due"
    )
    assert (len(schedule), schedule[0], schedule[-1]) == (
        121,
        ("2018-01", 1),
        ("2028-01", 1),
    )


@pytest.mark.parametrize("lines_per_task", [2, 100])
def test_refund_remainder_is_allocated_to_first_tied_lines(
    spark, tmp_path, monkeypatch, lines_per_task
):
    monkeypatch.setattr(allocation, "MAX_LINES_PER_TASK", lines_per_task)
    lines = [("o1", None, "0"), ("o1", "b", "-5"), ("o1", "a", None), (None, "a", "1")]
    folder = write_sources(
        tmp_path,
        raw_order_items=[
            (order, "1", "p", seller, None, price) for order, seller, price in lines
        ],
        raw_order_payments=[(order, "1", None, "1", "-0.05") for order in ("o1", None)],
    )
    assert rows_of(
        queries.item_payment_allocation(spark, folder).drop("payment_type")
    ) == [
        (None, None, None, Decimal("-0.05")),
        ("o1", None, "p", Decimal("-0.01")),
        ("o1", "a", "p", Decimal("-0.02")),
        ("o1", "b", "p", Decimal("-0.02")),
    ]


@pytest.mark.parametrize("lines_per_task", [3, 100])
def test_allocation_of_duplicate_and_edge_case_items_is_independent_of_task_size(
    spark, tmp_path, monkeypatch, lines_per_task
):
    monkeypatch.setattr(allocation, "MAX_LINES_PER_TASK", lines_per_task)
    items = [
        *[("copies", None, None, "9999999999999999.99")] * 12,
        ("copies", None, "p", "9999999999999999.99"),
        *[("netted", "a", "p", price) for price in ("5", "-7")],
        ("netted", "a", None, "1"),
        *[("free", seller, "p", None) for seller in "aaab"],
        *[("wide", seller, "p", "1") for seller in ("", "a", "a", "B", None)],
        *[(order, "a", "p", "1") for order in ("unpaid", None, None, None, None)],
    ]
    paid_ids = ["copies", "copies", "netted", "free", "wide", "no items", None]
    folder = write_sources(
        tmp_path,
        raw_order_items=[
            (o, "1", product, s, None, price) for o, s, product, price in items
        ],
        raw_order_payments=[
            (o, "1", method, "1", "1.01") for o in paid_ids for method in ("card", None)
        ],
    )
    allocation_df = queries.item_payment_allocation(spark, folder)
    assert_matches_definition(allocation_df, "item_payment_allocation", folder)
