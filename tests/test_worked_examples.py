"""Test reports against hand-calculated results for a small synthetic shop dataset."""

from datetime import date
from decimal import Decimal as D

import pytest

from tallyhouse.models.staging import UNNAMED_CATEGORY as UNNAMED
from tallyhouse.registry import QUERIES
from tests.messages import day, payload
from tests.support import assert_same_rows, write_sources

MONDAY = date(2019, 3, 4)
TUESDAY = date(2019, 3, 5)
WEDNESDAY = date(2019, 3, 6)
CATEGORY_TRANSLATION_TABLE = "raw_category_translation"

# Ana has two addresses, and c5 has a null unique customer ID.
# Order o3, one item of o1 and one review are duplicated.
SOURCE_ROWS = {
    "raw_customers": [
        ("c1", "ana", "01000", "a", "AA"),
        ("c2", "ana", "02000", "b", "BB"),
        ("c3", "bob", "02000", "b", "BB"),
        ("c4", "cid", "99999", "c", None),
        ("c5", None, "01000", "a", "AA"),
    ],
    "raw_orders": [
        ("o1", "c1", "delivered", "2017-01-02", "2017-01-02", "2017-01-04")
        + ("2017-01-06", "2017-01-05"),
        ("o2", "c2", "delivered", "2017-03-04", "2017-03-04", "2017-03-05")
        + ("2017-03-06 12:00:00", "2017-03-06"),
        *[
            (
                "o3",
                "c3",
                "shipped",
                "2017-01-08",
                "2017-01-08",
                "2017-01-09",
                None,
                "2017-01-20",
            )
        ]
        * 2,
        ("o4", "c4", "canceled", "2017-01-09"),
        ("o5", "c5", "delivered", "2017-01-02", None, None, "2017-01-03"),
        ("o6", "stranger", "created", "2017-03-01"),
    ],
    "raw_order_items": [
        *[("o1", "1", "p1", "s1", "2017-01-03", "10", "1")] * 2,
        ("o1", "2", "p2", "s2", "2017-01-05", "20", None),
        ("o2", "1", "p3", "s1", "2017-03-05", None, "2"),
        ("o4", "1", "unknown", "s3", None, "5", "4"),
        (None, "1", "p3", None, None, "1", "0"),
    ],
    "raw_order_payments": [
        ("o1", "1", "card", "3", "30"),
        ("o1", "2", "voucher", "1", "12"),
        ("o2", "1", "card", None, "3"),
        ("o3", "1", None, "2", "45"),
        ("o5", "1", "card", "1", "7"),
    ],
    "raw_order_reviews": [
        *[("r1", "o1", "1")] * 2,
        ("r2", "o2", "4"),
        ("r3", "o2", "10"),
    ],
    "raw_products": [("p1", "toys"), ("p2", "books"), ("p3", None)],
    "raw_sellers": [("s1", "01000", ""), ("s2", "02000", "😀é"), ("s3", "01000")],
    "raw_geolocation": [("01000", "-10", "-50"), ("02000", "-13", "-50")],
    "extract_files": [
        (1, MONDAY, f"{CATEGORY_TRANSLATION_TABLE}.csv", "h\na,x\nb,\n"),
        (2, TUESDAY, f"{CATEGORY_TRANSLATION_TABLE}.csv", "h\nshort\n"),
        (3, WEDNESDAY, f"{CATEGORY_TRANSLATION_TABLE}.csv", 'h\na,x\n"a",x\nb,""\n'),
        (4, WEDNESDAY, f"{CATEGORY_TRANSLATION_TABLE}.csv", "h\na,x\n"),
    ],
    "order_event_topic": [
        (0, 0, day(0), payload(1, seller_id="s1", product_id=7)),
        (1, 0, day(1), payload(2, value=None, seller_id="", product_id="p9")),
        (2, 0, day(1.001), payload(3)),
        (3, 0, day(2), payload(1, value=99, seller_id="s2")),
        (4, 0, day(2), payload(4, None, at=5)),
        (5, 0, day(2), payload(5, at=None, seller_id=None)),
    ],
}

ALL_SALES = (2, D(40), D(4), 20.0)
JANUARY = (1, D(40), D(2), 40.0)
MARCH = (1, D(0), D(2), 0.0)
TOYS = (1, D(20), D(2), 20.0)
BOOKS = (1, D(20), D(0), 20.0)

EXPECTED = {
    "sales_kpis": [(4, D(46), D(8), 11.5)],
    "seller_ranking": [
        ("s1", D(20), 2, 3, 2.0, 1, 1),
        ("s2", D(20), 1, 2, 1.0, 1, 2),
        ("s3", D(5), 1, 0, None, 3, None),
    ],
    "category_leaders": [
        ("toys", 2, D(20), 1, 1, 1),
        ("books", 1, D(20), 1, 1, 3),
        (UNNAMED, 2, D(1), 2, 3, 1),
    ],
    "payment_mix": [
        (None, 2, 0.4, D(90), 1.0),
        ("card", 2, 0.4, D(33), 0.5),
        ("voucher", 1, 0.2, D(12), 0.0),
    ],
    "rpt_delivery_by_state": [(None, None), ("AA", 3.25), ("BB", None)],
    "top_sellers_by_category": [
        ("toys", 1, "s1", D(20), 1.0),
        ("books", 1, "s2", D(20), 1.0),
        (UNNAMED, 1, "s1", D(0), None),
    ],
    "sales_dashboard_cube": [
        ("all", None, None, None, *ALL_SALES),
        ("s", None, "AA", None, *ALL_SALES),
        ("m", "2017-01", None, None, *JANUARY),
        ("m", "2017-03", None, None, *MARCH),
        ("ms", "2017-01", "AA", None, *JANUARY),
        ("ms", "2017-03", "AA", None, *MARCH),
        ("c", None, None, "toys", *TOYS),
        ("c", None, None, "books", *BOOKS),
        ("c", None, None, UNNAMED, *MARCH),
        ("sc", None, "AA", "toys", *TOYS),
        ("sc", None, "AA", "books", *BOOKS),
        ("sc", None, "AA", UNNAMED, *MARCH),
        ("mc", "2017-01", None, "toys", *TOYS),
        ("mc", "2017-01", None, "books", *BOOKS),
        ("mc", "2017-03", None, UNNAMED, *MARCH),
        ("msc", "2017-01", "AA", "toys", *TOYS),
        ("msc", "2017-01", "AA", "books", *BOOKS),
        ("msc", "2017-03", "AA", UNNAMED, *MARCH),
    ],
    "order_funnel_by_month": [
        ("2017-01", 4, 3, 3, 2, 0.5),
        ("2017-03", 2, 1, 1, 1, 0.5),
    ],
    "daily_sales_trend": [
        (date(2017, 1, 2), False, 1, D(42), D(42), D(42)),
        (date(2017, 1, 8), True, 2, D(90), D(132), D(132)),
        (date(2017, 1, 9), False, 1, D(0), D(90), D(132)),
        (date(2017, 3, 4), True, 1, D(3), D(3), D(135)),
        (date(2017, 12, 31), True, 0, D(0), D(0), D(135)),
        (date(2018, 1, 1), False, 0, D(0), D(0), D(0)),
    ],
    "sales_by_weekday": [
        (2017, 1, "Monday   ", False, 13, 3, D(49), 3 / 13),
        (2017, 1, "Saturday ", True, 12, 1, D(3), 1 / 12),
        (2017, 1, "Sunday   ", True, 13, 2, D(90), 2 / 13),
    ],
    "customer_cohort_retention": [
        ("2017-01", 0, 3, 3, 1.0),
        ("2017-01", 2, 1, 3, 1 / 3),
    ],
    "customer_value_deciles": [
        ("ana", 2, D(45), date(2017, 1, 2), date(2017, 3, 4), 1),
        ("bob", 1, D(45), date(2017, 1, 8), date(2017, 1, 8), 4),
        ("cid", 1, D(0), date(2017, 1, 9), date(2017, 1, 9), 7),
    ],
    "late_delivery_reviews": [("AA", False, 1, 1, 4.0), ("AA", True, 1, 2, 1.0)],
    "freight_by_distance": [
        (None, 1, 4.0, None),
        (0, 2, 1.0, 4.0),
        (250, 2, 2.0, 3.25),
    ],
    "seller_dispatch_punctuality": [("s1", 2, 1, 1.0, 0.5), ("s2", 1, 0, None, 0.0)],
    "order_row_reconciliation": [
        ("kept", 5, 5),
        ("no_customer", 1, 0),
        ("no_person", 1, 0),
    ],
    "payment_item_reconciliation": [
        ("o2", D(2), D(3), D(1), "overpaid"),
        ("o3", D(0), D(45), D(45), "no_items"),
        ("o4", D(9), D(0), D(-9), "no_payment"),
        ("o5", D(0), D(7), D(7), "no_items"),
    ],
    "item_payment_allocation": [
        ("o1", "card", "s1", "p1", D("15.71")),
        ("o1", "card", "s2", "p2", D("14.29")),
        ("o1", "voucher", "s1", "p1", D("6.29")),
        ("o1", "voucher", "s2", "p2", D("5.71")),
        ("o2", "card", "s1", "p3", D(3)),
        ("o3", None, None, None, D(45)),
        ("o5", "card", None, None, D(7)),
    ],
    "raw_column_profile": [
        ("raw_sellers", "seller_id", 3, 0, 0, 3, 2, 2, "s1", 1),
        ("raw_sellers", "seller_zip_code_prefix", 3, 0, 0, 2, 5, 5, "01000", 2),
        ("raw_sellers", "seller_city", 3, 1, 1, 2, 0, 2, "", 1),
        ("raw_sellers", "seller_state", 3, 3, 0, 0, None, None, None, 0),
        (
            CATEGORY_TRANSLATION_TABLE,
            "product_category_name",
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            0,
        ),
        (
            CATEGORY_TRANSLATION_TABLE,
            "product_category_name_english",
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            0,
        ),
    ],
    "extract_change_summary": [
        (CATEGORY_TRANSLATION_TABLE, MONDAY, None, 2, 0, 0),
        (CATEGORY_TRANSLATION_TABLE, WEDNESDAY, MONDAY, 3, 1, 1),
    ],
    "live_staging_views": [
        ("registered", "stg_product_category", 0, None),
        ("2019-03-04", "stg_product_category", 2, None),
        ("2019-03-05", "stg_product_category", 2, None),
        ("2019-03-06", "stg_product_category", 4, None),
        ("landed", "stg_product_category", 4, None),
        ("landed", "stg_order_events", 5, D(40)),
    ],
    "stream_hourly_activity": [
        (day(0), "order_placed", 2, 1, D(10)),
        (day(5), None, 1, 0, D(10)),
    ],
}

# For large results, EXPECTED lists only the rows matching these filters.
RESULT_FILTERS = {
    "daily_sales_trend": "total_orders > 0 OR date_day BETWEEN '2017-12-31' AND '2018-01-01'",
    "sales_by_weekday": "total_orders > 0",
    "raw_column_profile": f"table_name IN ('raw_sellers', '{CATEGORY_TRANSLATION_TABLE}')",
    "live_staging_views": "row_count > 0 OR view_name = 'stg_product_category'",
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), **SOURCE_ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    result_df = QUERIES[name](spark, shop).filter(RESULT_FILTERS.get(name, "true"))
    assert_same_rows(result_df.collect(), EXPECTED[name])


def test_top_sellers_breaks_ties_by_seller_id(spark, tmp_path):
    items = [
        ("o", "1", "p", seller_id, None, "5")
        for seller_id in ("b", "é", "a", "B", None)
    ]
    folder = write_sources(
        tmp_path, raw_order_items=items, raw_products=[("p", "toys")] * 2
    )
    assert_same_rows(
        QUERIES["top_sellers_by_category"](spark, folder).collect(),
        [
            ("toys", 1, "B", D(5), 0.25),
            ("toys", 2, "a", D(5), 0.25),
            ("toys", 3, "b", D(5), 0.25),
        ],
    )
