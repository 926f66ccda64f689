"""Backfill the topic with lifecycle events generated from the orders fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import MARTS, Warehouse
from tallyhouse.streaming.decoding import EVENT_FIELDS
from tallyhouse.streaming.events import LIFECYCLE
from tallyhouse.streaming.topics import Topic

# Consumers require all six keys, so null fields are serialized too.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_lifecycle_events(fct_orders: DataFrame) -> DataFrame:
    """Build three events per order at the current time. ``customer_id`` is the surrogate key."""
    return fct_orders.withColumn(
        "event_type", F.explode(F.lit(list(LIFECYCLE)))
    ).selectExpr(
        "uuid() AS event_id",
        "event_type",
        "order_id",
        "customer_sk AS customer_id",
        "payment_value AS total_value",
        "localtimestamp() AS event_timestamp",
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialize events to JSON strings in a ``payload`` column."""
    return events.select(
        F.to_json(F.struct(*EVENT_FIELDS), JSON_OPTIONS).alias("payload")
    )


def publish_orders(
    warehouse: Warehouse, topic: Topic, limit: int | None = None
) -> None:
    """Publish events for all orders, or only the ``limit`` lowest order ids for a test run."""
    orders = warehouse.table(MARTS, "fct_orders").read()
    if limit is not None:
        orders = orders.orderBy(F.asc_nulls_last("order_id")).limit(limit)
    # Generate event ids before any shuffle so a retried task assigns the same ids to its rows.
    events = build_lifecycle_events(orders)
    cores = warehouse.spark.sparkContext.defaultParallelism
    if 2 * orders.rdd.getNumPartitions() <= cores:
        # Messages are much larger than their orders, so repartition a fact table with few files.
        events = events.repartition(cores, "order_id")
    topic.publish(encode(events))
