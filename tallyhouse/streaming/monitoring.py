"""Watch the landing table: what it holds, how far behind it is, and whether it is right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.dedup import first_row
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.decoding import decode
from tallyhouse.streaming.events import decode_unique_events


def count_events_by_type(landed_events: DataFrame) -> DataFrame:
    """The number of stored events of each type, commonest first, and of all."""
    return (
        landed_events.groupBy("event_type")
        .agg(F.expr("count(*) AS total"))
        .withColumn("all_events", F.expr("sum(total) OVER ()"))
        .orderBy(F.desc("total"))
    )


def get_latest_events(landed_events: DataFrame, count: int = 10) -> DataFrame:
    """The events stored last. Those without a time of storing come first, as they need a look."""
    return (
        landed_events.select(
            "event_id", "event_type", "order_id", "total_value", "ingested_at"
        )
        .orderBy(F.desc_nulls_first("ingested_at"), "event_id")
        .limit(count)
    )


def compute_consumer_lag(messages: DataFrame, landed_events: DataFrame) -> DataFrame:
    """For each partition of the topic, the messages beyond the last offset that has landed."""
    # Once stored, the offsets are known to be few, and the topic is not shuffled to meet them.
    stored = materialize(
        landed_events.groupBy("kafka_partition").agg(
            F.expr("max(kafka_offset) AS stored_offset")
        ),
        "stored-offsets",
    )
    pending = "stored_offset IS NULL OR kafka_offset > stored_offset"
    return (
        split_join(messages, stored, "kafka_partition", "left")
        .groupBy("kafka_partition")
        .agg(
            F.expr("max(kafka_offset) AS last_offset"),
            F.expr("max(stored_offset) AS stored_offset"),
            F.expr(f"count_if({pending}) AS pending_messages"),
            F.expr(f"min(appended_at) FILTER (WHERE {pending}) AS oldest_pending_at"),
        )
    )


def trace_event_lineage(landed_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find the message at each landed event's position, and say whether it is that event."""
    position = ["kafka_partition", "kafka_offset"]
    landed = landed_events.selectExpr("event_id AS landed_id", *position)
    return decode(split_join(landed, messages, position, "left")).selectExpr(
        "landed_id AS event_id",
        *position,
        """CASE WHEN kafka_partition IS NULL OR kafka_offset IS NULL THEN 'no_lineage'
                WHEN appended_at IS NULL THEN 'expired'
                WHEN reason IS NULL AND event_id = lower(landed_id) THEN 'confirmed'
                ELSE 'mismatch' END AS status""",
        "payload",
    )


def build_event_history(
    landed_events: DataFrame, messages: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``columns`` of what the landing table will hold once it has caught up."""
    stored_ids = landed_events.selectExpr("lower(event_id) AS event_id")
    missing = decode_unique_events(messages, columns).join(
        stored_ids, "event_id", "left_anti"
    )
    return landed_events.select(*columns).unionByName(missing)


def reconcile_batch_and_stream(
    landed_events: DataFrame, messages: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Compare each order's latest value in the events with what the order fact says was paid."""
    columns = ["event_id", "order_id", "total_value", "event_timestamp"]
    latest_valued = first_row(
        ["total_value"], order_by=["lacks_value", "age", "event_id"]
    )
    streamed = (
        build_event_history(landed_events, messages, columns)
        .filter("order_id IS NOT NULL")
        .withColumn("lacks_value", F.isnull("total_value"))
        .withColumn("age", -epoch_micros("event_timestamp"))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS events"),
            latest_valued["total_value"].alias("stream_value"),
        )
    )
    built = (
        fct_orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr("true AS in_fact"), F.expr("max(payment_value) AS batch_value"))
    )
    return streamed.join(built, "order_id", "full").selectExpr(
        "order_id",
        "coalesce(events, 0) AS event_count",
        "stream_value",
        "batch_value",
        """CASE WHEN in_fact IS NULL THEN 'stream_only'
                WHEN events IS NULL THEN 'batch_only'
                WHEN stream_value IS NULL OR batch_value IS NULL THEN 'value_missing'
                WHEN stream_value != batch_value THEN 'value_differs'
                ELSE 'match' END AS verdict""",
    )
