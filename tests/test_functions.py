"""Tests for type parsing, key hashing, and the time, distance and text helpers."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from hashlib import md5

import pytest

from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.keys import NULL_PLACEHOLDER, foreign_key, surrogate_key
from tallyhouse.functions.parsing import (
    read_double,
    read_integer,
    read_money,
    read_timestamp,
    read_uuid,
)
from tallyhouse.functions.text import tokenize_words
from tallyhouse.functions.times import (
    days_between,
    epoch_micros,
    truncate_to_hour,
    month_label,
)
from tallyhouse.session import create_summary_df
from tests.messages import event_id
from tests.support import settings

UNPARSEABLE_VALUES = [None, "", " ", "n/a", "1 2", " 1", "1 ", "\x011", "١"]

READER_CASES = {
    "integer": (
        read_integer,
        {
            "04": 4,
            "+4": 4,
            " \t-4\r\n": -4,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        ["4.0", "3x", "1e3", "2147483648", "-", "0x10"],
    ),
    "money": (
        read_money,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.00499999999999999999": Decimal("1.00"),
            " +.5 ": Decimal("0.50"),
            "5.": Decimal("5.00"),
            "1.2345E2": Decimal("123.45"),
            "1e-999999999": Decimal("0.00"),
            "0e100": Decimal("0.00"),
            "9999999999999999.99": Decimal("9999999999999999.99"),
        },
        ["7,50", ".", "1e", "NaN", "1d", "9999999999999999.995", "1e999999999"],
    ),
    "small money": (
        partial(read_money, precision=10),
        {"99999999.994": Decimal("99999999.99")},
        ["99999999.995", "123456789.99"],
    ),
    "double": (
        read_double,
        {"-23.50": -23.5, "1e-05": 1e-5, " 200 ": 200.0, "1e-999": 0.0},
        ["1,5", "1e999", "-1e999", "NaN", "Infinity", "1f", "0x1p3", "9" * 400],
    ),
    "timestamp": (
        read_timestamp,
        {
            "2018-03-22": datetime(2018, 3, 22),
            "\t2016-02-29 10:09:51\n": datetime(2016, 2, 29, 10, 9, 51),
            "2018-03-22T10:09:51.5": datetime(2018, 3, 22, 10, 9, 51, 500_000),
        },
        [
            "2018",
            "2018-3-2",
            "2018-02-29",
            "22/03/2018",
            "2018-03-22 10:09",
            "0000-01-01",
        ]
        + [
            "2018-03-22 24:00:00",
            "2018-03-22T10:09:51Z",
            "2018-03-22 10:09:51.1234567",
            "now",
        ],
    ),
    "uuid": (
        read_uuid,
        {event_id(1).upper(): event_id(1)},
        [
            f"{event_id(1)}\n",
            f" {event_id(1)}",
            event_id(1).replace("-", ""),
            event_id(1)[:-1],
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", READER_CASES)
def test_readers_parse_valid_values_and_return_null_otherwise(spark, kind, ansi):
    reader, valid_cases, invalid_values = READER_CASES[kind]
    expected = valid_cases | dict.fromkeys(invalid_values + UNPARSEABLE_VALUES)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_summary_df(spark, [(text,) for text in expected], "text string")
        assert dict(df.selectExpr("text", reader("text")).collect()) == expected


def test_keys_hash_concatenated_values_and_handle_nulls(spark):
    df = create_summary_df(spark, [("ação", 4, None)], "a string, b int, c string")
    keys_df = df.select(
        surrogate_key("a", "b"),
        surrogate_key("c", "b"),
        foreign_key("a"),
        foreign_key("c"),
    )
    texts = ["ação-4", f"{NULL_PLACEHOLDER}-4", "ação"]
    assert list(keys_df.first()) == [
        *(md5(text.encode()).hexdigest() for text in texts),
        None,
    ]


def test_time_helpers_ignore_daylight_saving(spark):
    # DST started in this time zone on 2017-10-15, skipping the hour after midnight.
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        df = spark.sql(
            "SELECT TIMESTAMP_NTZ '2017-10-15 00:30:00' AS a,"
            " TIMESTAMP_NTZ '2017-10-16 12:30:00.000001' AS b"
        )
        actual = df.select(
            days_between("a", "b"),
            truncate_to_hour("a"),
            month_label("a"),
            epoch_micros("a"),
        ).first()
    assert tuple(actual) == (
        129_600.000001 / 86_400,
        datetime(2017, 10, 15),
        "2017-10",
        1_508_027_400_000_000,
    )


def test_great_circle_km_handles_antipodal_points_and_nulls(spark):
    coordinates = [
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (1.0, 1.0, None, None),
    ]
    df = create_summary_df(spark, coordinates, "a double, b double, c double, d double")
    distances = [
        km for (km,) in df.select(great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [pytest.approx(10_007.54), pytest.approx(20_015.09), None]


def test_tokenize_words_ignores_case_accents_and_nulls(spark):
    text = "NÃO, não\r\nnao 😀 10"
    df = create_summary_df(spark, [(None, text)], "title string, body string")
    assert df.select(tokenize_words("title", "body")).first()[0] == [
        "nao",
        "nao",
        "nao",
    ]
