"""A small synthetic e-commerce dataset in which nearly every row covers an edge case."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from tests.messages import day, event_id, payload

ANA_KEY = md5(b"ana").hexdigest()

RAW_CUSTOMERS = [
    ("c3", "ana", "30000", "third city", "CC"),
    ("c1", "ana", "010009", None, "AA"),
    ("c2", "ana", "20000", "second city", "BB"),
    (None, "ana", "00001", "no id", "DD"),
    ("c4", "bia", None, "tie without zip", "EE"),
    ("c4", "bia", "20000", "tie with zip", "bb "),
    ("c5", None, "01000", "no person", "AA"),
    ("c6", "caio", "999", "never delivered", "ZZ"),
    ("c7", "dani", "01000", "no state", None),
    ("c8", "", "30000", "empty person", ""),
]

RAW_ORDERS = [
    ("o1", "c1", "delivered", "2017-03-01 23:59:59.999999", "2017-03-02", "2017-03-03")
    + ("2017-03-04T12:00:00", "2017-03-04"),
    (
        "o2",
        "c2",
        "canceled",
        "2017-05-02 00:00:00",
        "2017-05-09",
        None,
        "2017-05-08",
        "2017-05-07",
    ),
    ("o3", "c4", "shipped", " 2018-12-31 23:59:59 ", "2019-01-02", None, "2019-01-02"),
    (
        "o4",
        "c5",
        "Canceled",
        "2017-03-01",
        "2017-03-01",
        None,
        "2017-03-02",
        "2017-03-09",
    ),
    ("o5", "nobody", "delivered", "2017-03-01", "2017-03-01", None, "2017-03-04"),
    ("o6", "c6", None, "2016-01-01", "2016-01-01", "2016-01-02"),
    ("o7", "c3", "", "2015-12-31 23:59:59"),
    ("o8", "c7", "created", "31/01/2017"),
    ("o9", "c7", "invoiced", "2018-02-01"),
    (
        "o9",
        "c7",
        "approved",
        "2018-03-01",
        "2018-03-01",
        None,
        "2018-03-11",
        "2018-03-10",
    ),
    ("o10", "c8", "delivered", "2018-01-01", "2018-02-30"),
    (None, "c3", "delivered", "2017-03-05"),
    (None, "c3", "delivered", "2017-03-05"),
    ("o11", None, "delivered", "2017-03-05"),
]

RAW_ORDER_ITEMS = [
    ("o1", "1", "p1", "s1", "2017-03-05", "10.005", "1"),
    ("o1", "2", "p2", "s1", "2020-01-01", "20", "2.50"),
    ("o1", "02", "p2", "s2", "2017-03-05", "2e1", "n/a"),
    ("o2", "1", "p1", "s2", "2017-05-05", "-5.00", "0"),
    ("o2", "2.0", "p2", "s3", "", "7,50", "1.00"),
    ("o2", None, "p3", "s3", None, "5.00", "1.00"),
    ("o3", "1", "p3", "s4", "2018-12-31 23:59:59", "2.50", "1.00"),
    ("o3", "2", "p2", "gone", "2017-01-01", "1.00", "1.00"),
    ("o4", "1", "p4", "s1", "2017-01-01", "0.00", "1.00"),
    ("o5", "1", "gone", "s1", "2017-01-01", "3.00", "1.00"),
    ("o9", "1", "p5", None, "2017-01-01", "4.00", "1.00"),
    ("gone", "1", "p1", "s5", "2017-01-01", "9999999999999999.99", None),
    (None, None, "p1", "s1", "2017-01-01", "6.00", "1.00"),
    (None, None, None, "s1", "2017-01-01", "6.00", "1.00"),
]

RAW_ORDER_PAYMENTS = [
    ("o1", "1", "credit_card", "3", "50.00"),
    ("o1", "2", "voucher", "1", "1.005"),
    ("o1", "2", "voucher", "1", "2.50"),
    ("o2", "1", "BOLETO", "3x", "123456789.99"),
    ("o3", "x", None, "0", "99.00"),
    ("o4", "1", "boleto", "1", "0.50"),
    ("o5", "1", "boleto", "1", "4.00"),
    ("o7", "1", "debit_card", "2", "-1"),
    (None, "1", "boleto", "1", "8.00"),
    (None, "1", "boleto", "1", "8.00"),
]

RAW_ORDER_REVIEWS = [
    (
        "r1",
        "o1",
        "5",
        "bom",
        'linha um\r\nlinha "dois"',
        "2017-03-06",
        "2017-03-07 10:00:00",
    ),
    ("r2", "o1", " 2 ", None, "", "2017-03-06"),
    ("r1", "o2", "1", None, "NULL", "ontem"),
    ("r3", "o2", "10"),
    ("r4", "o3", "4.0"),
    (None, None, "3"),
]

RAW_PRODUCTS = [
    ("p1", "redes", "10", "100", "1", "650", "10", "10", "10"),
    ("p2", "redes", "10", "100", "1", "650.0", "+7", "-1", "2147483648"),
    ("p2", "pipas"),
    ("p3", None),
    ("p4", ""),
    ("p5", " redes"),
    (None, "pipas"),
]

RAW_SELLERS = [
    ("s1", "010001", "one, with comma", "AAX"),
    ("s2", "20000", "two", "bb"),
    ("s2", "30000", "two again", None),
    ("s3", "999", "three", "C"),
    ("s4", None, None, None),
    ("s5", "01000", "five", "AA"),
    (None, "01000", "no id", "AA"),
]

RAW_GEOLOCATION = [
    ("01000", "-23.5", "-46.6", "a", "AA"),
    ("01000", "-23.50", "-46.60", "A", "aa"),
    ("010005", "-23.7", "-46.2"),
    ("20000", "-22.9", "-43.2"),
    ("20000", "22.9", "43.2"),
    ("20000", "-2.29e1", "-43.1"),
    ("20000", "-122.9", "-43.2"),
    ("30000", "-0.0", "0"),
    ("30000", "0", "-0"),
    ("30000", "1,5", "1e999"),
    (None, "1", "1"),
]

RAW_CATEGORY_TRANSLATION = [
    ("redes", "hammocks"),
    ("pipas", None),
    ("pipas", "kites"),
    (None, "x"),
]

ORDER_EVENT_TOPIC = [
    (5_000_000_000, 1, day(0), payload(1, value=99)),
    (7, 0, day(0), payload(1, value=53.505, customer_id=ANA_KEY)),
    (8, 0, day(1), payload(2, "order_delivered", at=30, value=53.51)),
    (9, 0, day(1), payload(3, value="broken")),
    (11, 0, day(2), payload(3, order="o3", at=1)),
    (12, 0, day(3), "bad{"),
    (13, 0, day(4), payload(4, order="o6", at=1, value=None)),
    (14, 0, day(5), payload(5, "order_shipped", "o6", at=8.5, value=None)),
    (15, 0, day(6), payload(6, "ORDER_PLACED", "unknown", at=None)),
    (16, 0, day(7), payload(7, None, None, customer_id=None)),
    (17, 0, day(8), payload(8, order="new", at=8)),
    (18, 0, day(9), payload(9, "order_delivered", at=30.001, value=None)),
    (19, 0, day(10), payload(10, "order_delivered", "o2", at=9)),
    (20, 0, day(11), payload(11, at=30, value=1)),
    (21, 0, day(12), payload(12, "order_shipped", "o3", at=8, value=11)),
    (
        5_000_000_001,
        1,
        day(13),
        payload(2, "order_shipped", event_id=event_id(2).upper()),
    ),
    (0, 2, day(16), None),
]

LANDED_EVENTS = [
    (event_id(1), "order_placed", "o1", None, Decimal("1.00"), day(-9), day(-9), 7, 0),
    (event_id(3).upper(), "order_placed", "o3", None, None, None, day(-9), 11, 0),
    (event_id(50), None, "o4", None, Decimal("0.50"), None, None, 9, 0),
    (event_id(51), "order_shipped", "o4", None, Decimal("7.00"), None, day(-8), 1, 1),
    ("not a uuid", "order_shipped", None, None, None, None, day(-8), None, 0),
]

CATEGORIES_FILE = "raw_category_translation.csv"
EXTRACT_FILES = [
    (1, date(2019, 1, 1), CATEGORIES_FILE, '﻿"A","B"\r\na,\r\na,\r\n"b ""c"", d",""'),
    (2, date(2019, 1, 1), CATEGORIES_FILE, 'x\n"two\r\nlines", NULL\\ \n'),
    (3, date(2019, 1, 1), "notes.CSV", "ignored"),
    (4, date(2019, 1, 2), CATEGORIES_FILE, "x,y\na,b\n\n"),
    (5, date(2019, 1, 2), "raw_sellers_dataset.csv", ""),
    (6, date(2019, 1, 2), "cupons ação 100%_dataset.csv", "a\n1\n"),
    (7, date(2019, 1, 3), CATEGORIES_FILE, 'x,y\n"a",\na,""\n'),
    (8, date(2019, 1, 3), "raw_sellers_dataset.csv", 'h\ns1,1,city,"AA'),
]

TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_order_reviews": RAW_ORDER_REVIEWS,
    "raw_products": RAW_PRODUCTS,
    "raw_sellers": RAW_SELLERS,
    "raw_geolocation": RAW_GEOLOCATION,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
    "order_event_topic": ORDER_EVENT_TOPIC,
    "landed_events": LANDED_EVENTS,
    "extract_files": EXTRACT_FILES,
}
