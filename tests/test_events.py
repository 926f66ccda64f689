"""Tests for event decoding, publishing and topics. The malformed payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock
from uuid import UUID

import pytest

from tallyhouse.plans.build import build_tables
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.streaming import queries
from tallyhouse.streaming.consumer import EventConsumer
from tallyhouse.streaming.decoding import EVENT_FIELDS, decode, decode_valid_messages
from tallyhouse.streaming.events import LIFECYCLE
from tallyhouse.streaming.publisher import publish_orders
from tallyhouse.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    replay_topic,
)
from tests.messages import day, event_id, create_messages_df, payload
from tests.support import get_executed_plan, rows_of, settings

VALID_PAYLOAD = payload(1)

PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        payload(1, None, None, None, None, customer_id=None),
        payload(1, origin={"event_id": 5}, note="x" * 30_000),
        payload(1, event_timestamp="2018-07-01T00:00:00.123456Z"),
        VALID_PAYLOAD.replace("{", '{"event_id": "overruled", '),
        payload(1, "true", "1e5", customer_id='{"id": 1}'),
    ],
    "not_json_object": [
        None,
        "",
        "null",
        "7",
        '"text"',
        "bad{",
        VALID_PAYLOAD[:-1],
        f"[{VALID_PAYLOAD}]",
    ]
    + [
        f"{VALID_PAYLOAD} x",
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD.replace('"', "'"),
    ]
    + [
        payload(1, value=float("nan")),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD + '],"x":[',
        '],"objects":[' + VALID_PAYLOAD,
    ]
    + [
        VALID_PAYLOAD + ',{"event_id":"#"}]}',
        VALID_PAYLOAD + r',{"event_id":"\u0023"}]}',
    ]
    + [VALID_PAYLOAD.replace("{", "{1: 2, "), VALID_PAYLOAD.replace(": 10", ": 010")],
    "missing_field": [
        "{}",
        VALID_PAYLOAD.replace("order_id", "ORDER_ID"),
        f'{{"inner": {VALID_PAYLOAD}}}',
    ],
    "bad_event_id": [
        payload(1, event_id=bad, value="x") for bad in (None, 7, "", event_id(1) + " ")
    ],
    "bad_total_value": [
        payload(1, 5, value=bad) for bad in ("10", True, [1], 1e16, 10**50)
    ]
    + [VALID_PAYLOAD.replace(": 10", ': {"a":1,"a":2}')],
    "bad_event_timestamp": [
        payload(1, 5, event_timestamp=bad)
        for bad in (5, "", "2018-07-01", "2018-07-01 00:00:00", "2018-02-30T00:00:00")
        + ("2018-07-01T00:00:00+01:00", "2018-07-01T00:00:00.1234567")
    ],
    "bad_text_field": [
        payload(1, 5),
        payload(1, order={"id": 1}),
        payload(1, customer_id=False),
    ]
    + [
        VALID_PAYLOAD.replace('"o1"', bad)
        for bad in ("-1", "1.5", "1e5", "1e999", '["o1"]', "true")
    ]
    + [VALID_PAYLOAD.replace('"o1"', '{"a":1,"a":2}')],
}


def decode_payloads(spark, payloads):
    rows = [(offset, 0, day(0), text) for offset, text in enumerate(payloads)]
    return decode(create_messages_df(spark, rows)).orderBy("kafka_offset")


def test_decode_reports_first_matching_rejection_reason(spark):
    expected = {
        text: reason for reason, texts in PAYLOADS_BY_REASON.items() for text in texts
    }
    assert (
        dict(decode_payloads(spark, expected).select("payload", "reason").collect())
        == expected
    )


def test_values_are_decoded_exactly(spark):
    overrides = {
        "event_id": event_id(1).upper(),
        "event_timestamp": "2017-10-15T00:30:00.5Z",
    }
    text = payload(1, " é\n", "", value=-1.005, **overrides)
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert rows_of(decode_payloads(spark, [text]), *EVENT_FIELDS) == [
            (event_id(1), " é\n", "", "someone", Decimal("-1.01"))
            + (datetime(2017, 10, 15, 0, 30, 0, 500_000),)
        ]


def test_strings_resembling_other_types_are_preserved(spark):
    texts = [
        "#null",
        "#1",
        "_",
        "__a",
        "null",
        "false",
        "[1]",
        '{"a": "b"}',
        'a": 1',
        "12",
    ]
    actual = decode_payloads(
        spark, [payload(1, order=text) for text in texts]
    ).collect()
    assert [(row.order_id, row.reason) for row in actual] == [
        (text, None) for text in texts
    ]


def test_amounts_preserve_decimal_precision(spark):
    amounts = {
        "9999999999999999.99": "9999999999999999.99",
        "7": "7.00",
        "1.005E0": "1.01",
    }
    amounts |= {"1234567890123456.78e0": "1234567890123456.78", "1e-99999999": "0.00"}
    texts = [
        VALID_PAYLOAD.replace('"total_value": 10', f'"total_value": {number}')
        for number in amounts
    ]
    assert [
        str(row.total_value) for row in decode_payloads(spark, texts).collect()
    ] == [*amounts.values()]


def test_filtering_does_not_reparse_payloads(awkward):
    events_df = decode_valid_messages(
        awkward.sources.source("order_event_topic")
    ).dropna()
    assert get_executed_plan(events_df).count("from_json") == 1


def test_json_object_detection_matches_strict_parser_on_fuzzed_payloads(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    tokens = [
        *'{}[]",:\\ \n-+.0e_',
        "",
        "null",
        "true",
        "NaN",
        "\\u00",
        '"a":',
        "],",
        "1",
    ]
    texts = []
    for _ in range(5000):
        text = payload(1, value=-1.5e30, extra=[None, {"k": 'say "1"'}, True])
        for index in rng.choices(range(len(text) + 1), k=rng.randint(1, 3)):
            text = text[:index] + rng.choice(tokens) + text[index + rng.randint(0, 2) :]
        texts.append(text)
    actual = [
        row.reason != "not_json_object"
        for row in decode_payloads(spark, texts).collect()
    ]
    assert [
        text
        for text, detected in zip(texts, actual)
        if detected != is_json_object(text)
    ] == []


def test_kafka_records_are_converted_to_messages(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        records_df = spark.sql(
            "SELECT binary('é') AS value, 2 AS partition, 5000000000 AS offset,"
            " TIMESTAMP '2018-07-01 00:00:00Z' AS timestamp"
        )
        messages_df = kafka_records_to_messages(records_df)
        assert messages_df.dtypes == create_messages_df(spark, []).dtypes
        assert rows_of(messages_df) == [(5_000_000_000, 2, day(0), "é")]


def test_kafka_topic_reads_from_earliest_offset_and_shares_connection_options():
    # The broker address is a placeholder; no connection is made.
    security = {"kafka.security.protocol": "SSL"}
    connection = {"kafka.bootstrap.servers": "broker.invalid:9092", **security}
    topic = KafkaTopic("broker.invalid:9092", "orders", 500, security)
    session, payloads_df = Mock(), Mock()

    topic.stream(session)
    topic.read(session)
    topic.publish(payloads_df)

    stream_options = session.readStream.format("kafka").options
    stream_options.assert_called_once_with(
        **connection, subscribe="orders", startingOffsets="earliest"
    )
    stream_options().option.assert_called_once_with("maxOffsetsPerTrigger", 500)
    session.read.format("kafka").options.assert_called_once_with(
        **connection, subscribe="orders"
    )
    write_options = payloads_df.selectExpr().write.format("kafka").options
    write_options.assert_called_once_with(**connection, topic="orders")


def build_shuffled_duplicates(spark):
    rows = [
        (n, n % 4, day(n * 37 % 100), payload(1, value=n * 37 % 100))
        for n in range(1, 101)
    ]
    return create_messages_df(spark, rows)


def test_replay_runs_multiple_micro_batches_in_arrival_order(
    spark, warehouse, tmp_path
):
    consumer = EventConsumer(warehouse)
    query = consumer.start(
        replay_topic(build_shuffled_duplicates(spark), str(tmp_path / "t")), None
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert rows_of(consumer.read(), "total_value") == [(0,)]


def test_replay_falls_back_to_single_batch_when_storage_overrides_mtimes(
    spark, warehouse, tmp_path, monkeypatch, caplog
):
    original_set_mtime = FileSystem.set_modified_millis
    monkeypatch.setattr(
        FileSystem,
        "set_modified_millis",
        lambda fs, path, millis: original_set_mtime(
            fs, path, 4_000_000_000_000 - millis
        ),
    )
    topic = replay_topic(build_shuffled_duplicates(spark), str(tmp_path / "t"))
    assert rows_of(EventConsumer(warehouse).catch_up(topic), "total_value") == [(0,)]
    assert "replaying in one batch" in caplog.text
    with pytest.raises(ValueError, match="order of arrival"):
        FolderTopic(topic.folder, max_files_per_batch=1).stream(spark)


def test_publishes_three_lifecycle_events_per_order(spark, awkward, awkward_data):
    events = queries.order_event_publish(spark, awkward_data).collect()
    assert Counter(event[1:5] for event in events) == Counter(
        (event_type, order_id, customer_sk, None if amount is None else float(amount))
        for order_id, customer_sk, amount in rows_of(
            awkward.fct_orders, "order_id", "customer_sk", "payment_value"
        )
        for event_type in LIFECYCLE
    )
    assert len({event.event_id for event in events}) == len(events)
    assert all(
        str(UUID(e.event_id)) == e.event_id and e.event_timestamp for e in events
    )


def test_republishing_appends_messages_at_new_offsets(
    spark, awkward, warehouse, tmp_path
):
    build_tables(awkward, warehouse, ["fct_orders"])
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_orders(warehouse, topic)
    publish_orders(warehouse, topic, limit=2)

    messages = topic.read(spark).collect()
    assert len({message[:2] for message in messages}) == 3 * (
        awkward.fct_orders.count() + 2
    )
    assert {tuple(json.loads(message.payload)) for message in messages} == {
        EVENT_FIELDS
    }
    assert EventConsumer(warehouse).catch_up(topic).count() == len(messages)
