"""Build synthetic order events and topic messages."""

import json
from datetime import datetime, timedelta

from tallyhouse.session import create_summary_df
from tallyhouse.sources.schemas import TOPIC_MESSAGES_SCHEMA

START = datetime(2018, 7, 1)


def day(number):
    """Return the timestamp ``number`` days after ``START``."""
    return START + timedelta(days=number)


def event_id(number):
    """Return a deterministic UUID that contains letters, so tests can vary its case."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def payload(number, kind="order_placed", order="o1", at=0, value=10, **overrides):
    """Return an event serialized as JSON; ``overrides`` add or replace fields."""
    event = {
        "event_id": event_id(number),
        "event_type": kind,
        "order_id": order,
        "customer_id": "someone",
        "total_value": value,
        "event_timestamp": None if at is None else day(at).isoformat(),
    }
    return json.dumps(event | overrides)


def create_messages_df(spark, rows):
    """Create a messages DataFrame from (offset, partition, broker timestamp, payload) tuples."""
    return create_summary_df(spark, rows, TOPIC_MESSAGES_SCHEMA.toDDL())


def send_payloads(spark, topic, *payloads, at=0):
    """Append payloads to a file-backed topic as one file, at the next offsets of partition 0."""
    start_offset = topic.read(spark).count()
    rows = [(start_offset + i, 0, day(at), text) for i, text in enumerate(payloads)]
    topic.append(create_messages_df(spark, rows), files=1)
