"""Tests for the star schema's business rules, using the edge-case dataset."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from tallyhouse.models import queries
from tallyhouse.models.dimensions import Calendar, dim_geolocations
from tallyhouse.models.graph import Models
from tallyhouse.models.reports import rpt_cancel_rate
from tallyhouse.session import create_summary_df
from tests.support import assert_matches_definition, rows_of


def key(natural_key):
    return md5(natural_key.encode()).hexdigest()


def test_dim_customers_takes_full_address_from_lowest_customer_id(awkward):
    customers_df = awkward.dim_customers.filter("customer_unique_id IN ('ana', 'bia')")
    assert set(rows_of(customers_df)) == {
        (key("ana"), "ana", "01000", None, "AA"),
        (key("bia"), "bia", "20000", "tie with zip", "bb "),
    }


def test_dim_date_has_three_years_and_padded_day_names(awkward, awkward_data):
    days = {row.date_day: tuple(row) for row in awkward.dim_date.collect()}
    sunday = date(2018, 12, 30)
    assert len(days) == 1096
    assert days[sunday] == (key("2018-12-30"), sunday, 2018, 12, 4, "Sunday   ", True)
    assert_matches_definition(awkward.dim_date, "dim_date", awkward_data)


def test_extended_calendar_adds_orders_to_mart(awkward):
    extended_models = Models(
        awkward.sources, Calendar(date(2015, 1, 1), date(2019, 12, 31))
    )
    added_df = extended_models.mart_orders.exceptAll(awkward.mart_orders)
    assert rows_of(added_df, "order_sk", "date_day") == [
        (key("o7"), date(2015, 12, 31))
    ]


def test_delivery_days_are_fractional_and_never_negative(awkward):
    days = dict(rows_of(awkward.int_orders_metrics, "order_id", "delivery_days"))
    assert [days[order] for order in ("o1", "o2", "o3", "o6")] == [2.5, None, 0.0, None]


def test_payments_are_summed_without_duplicating_orders(awkward):
    orders_df = awkward.fct_orders.filter("order_id IN ('o1', 'o2', 'o6')")
    assert rows_of(orders_df, "order_id", "payment_value") == [
        ("o1", Decimal("53.51")),
        ("o2", None),
        ("o6", None),
    ]


def test_order_without_customer_appears_only_in_item_fact(awkward):
    order_filter = f"order_sk = '{key('o5')}'"
    assert awkward.fct_orders.filter(order_filter).isEmpty()
    assert awkward.fct_order_payments.filter(order_filter).isEmpty()
    items_df = awkward.fct_order_items.filter(order_filter)
    assert rows_of(
        items_df, "order_item_sk", "customer_sk", "product_sk", "delivery_days"
    ) == [(key("o5-1"), None, None, 3.0)]


def test_geolocation_surrogate_keys_map_one_to_one_to_points(spark, awkward_data):
    geolocations_df = queries.dim_geolocations(spark, awkward_data)
    keyed_points = {(row[0], row[1:4]) for row in geolocations_df.collect()}
    keys, points = map(set, zip(*keyed_points, strict=True))
    assert len(keyed_points) == len(keys) == len(points) == 9
    assert all(len(bytes.fromhex(surrogate_key)) == 16 for surrogate_key in keys)
    assert_matches_definition(
        geolocations_df.drop("geolocation_sk"), "stg_geolocations", awkward_data
    )


def test_zip_dash_and_negative_latitude_do_not_cause_key_collision(spark):
    points_df = create_summary_df(
        spark,
        [("0100-", 5.0, 1.0), ("0100", -5.0, 1.0)],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
    )
    assert dim_geolocations(points_df).select("geolocation_sk").distinct().count() == 2


def test_cancel_rate_requires_100_orders_and_rounds_half_up(spark):
    orders = [(date(2017, 3, 1), "canceled")] + [(date(2017, 3, 2), "Canceled")] * 799
    orders += [(date(2017, 2, 1), "canceled")] * 99 + [(date(2017, 1, 31), None)] * 100
    report_df = rpt_cancel_rate(
        create_summary_df(spark, orders, "date_day date, order_status string")
    )
    assert list(map(tuple, report_df.collect())) == [
        ("2017-01", 100, 0, Decimal("0.00")),
        ("2017-03", 800, 1, Decimal("0.13")),
    ]
