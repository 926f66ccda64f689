"""Order event types and deduplication by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.dedup import first_per_micro_batch, first_row
from tallyhouse.streaming.decoding import EVENT_FIELDS, decode_valid_messages
from tallyhouse.streaming.topics import ARRIVAL_ORDER

# Event types in lifecycle order.
LIFECYCLE = PLACED, SHIPPED, DELIVERED = (
    "order_placed",
    "order_shipped",
    "order_delivered",
)


def decode_unique_events(
    messages: DataFrame, columns: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return ``columns`` from the first valid message for each event id."""
    return deduplicate_by_arrival(decode_valid_messages(messages), "event_id", columns)


def deduplicate_by_arrival(
    decoded_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first message per ``key`` in a batch or streaming DataFrame.

    A streaming query retains every key, but no other columns, in Spark's state store, so the cost
    of a micro-batch does not grow with the history.
    """
    if decoded_df.isStreaming:
        projected_df = decoded_df.select(
            *dict.fromkeys([key, *ARRIVAL_ORDER, *columns])
        )
        deduplicated_df = first_per_micro_batch(projected_df, key, ARRIVAL_ORDER)
        return deduplicated_df.dropDuplicates([key]).select(*columns)
    value_columns = [column for column in columns if column != key]
    first_message = first_row(value_columns, ARRIVAL_ORDER, nullable=False)
    deduplicated_df = decoded_df.groupBy(key).agg(first_message.alias("first"))
    return deduplicated_df.selectExpr(
        *[c if c == key else f"first.{c} AS {c}" for c in columns]
    )
