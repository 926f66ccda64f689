"""Run the event jobs against a data directory, writing to a scratch warehouse.

Streaming jobs replay the messages in the ``order_event_topic`` table over several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.graph import Models
from tallyhouse.plans.build import build_tables
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import SourceFolder, Warehouse, open_sources
from tallyhouse.streaming import monitoring
from tallyhouse.streaming.attribution import AttributionConsumer
from tallyhouse.streaming.consumer import EventConsumer
from tallyhouse.streaming.decoding import EVENT_FIELDS, decode
from tallyhouse.streaming.delivery_times import DeliveryTimes
from tallyhouse.streaming.horizon import HorizonDeduplicator, count_emitted_copies
from tallyhouse.streaming.orders import OrderState, OrderStatus, OverdueOrders
from tallyhouse.streaming.publisher import publish_orders
from tallyhouse.streaming.topics import FolderTopic, replay_topic
from tallyhouse.streaming.totals import (
    DailyCustomers,
    EventTypeCounts,
    HourlyActivity,
    RevenueByState,
)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(spark, data_dir).source("order_event_topic")


def _read_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_sources(spark, data_dir).source("landed_events")


def _replay_to_scratch_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return replay_topic(_read_messages(spark, data_dir), scratch_folder(spark, "topic"))


def order_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty landing table and return that table."""
    return EventConsumer(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def order_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a copy of the landed events and flag the inserted rows."""
    consumer = EventConsumer(Warehouse.scratch(spark))
    consumer.table.replace(_read_landed_events(spark, data_dir))
    consumer.catch_up(_replay_to_scratch_topic(spark, data_dir))
    return consumer.read_with_origin()


def order_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the quarantined messages with their rejection reasons."""
    consumer = EventConsumer(Warehouse.scratch(spark))
    consumer.catch_up(_replay_to_scratch_topic(spark, data_dir))
    return consumer.quarantine.read()


def order_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return events referencing a seller or product, with dimension keys."""
    warehouse = Warehouse.scratch(spark)
    build_tables(
        Models.from_folder(spark, data_dir), warehouse, ["dim_sellers", "dim_products"]
    )
    consumer = AttributionConsumer(warehouse)
    consumer.catch_up(_replay_to_scratch_topic(spark, data_dir))
    return consumer.attributions.read()


def _publish_to_scratch_topic(warehouse: Warehouse, data_dir: str) -> FolderTopic:
    topic = FolderTopic(scratch_folder(warehouse.spark, "topic"))
    build_tables(
        Models.from_folder(warehouse.spark, data_dir), warehouse, ["fct_orders"]
    )
    publish_orders(warehouse, topic)
    return topic


def order_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fct_orders``, publish it to a new folder topic and return the decoded events."""
    topic = _publish_to_scratch_topic(Warehouse.scratch(spark), data_dir)
    events = decode(topic.read(spark)).select(*EVENT_FIELDS)
    return events.withColumn("total_value", F.col("total_value").cast("double"))


def order_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``fct_orders`` to a topic, consume it and return the staged events."""
    warehouse = Warehouse.scratch(spark)
    EventConsumer(warehouse, strict=True).catch_up(
        _publish_to_scratch_topic(warehouse, data_dir)
    )
    staged_events = Models(warehouse).stg_order_events
    return staged_events.select("event_type", "order_id", "customer_id", "total_value")


def stream_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running event counts and total values by event type."""
    return EventTypeCounts(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of on-time and late events by hour and event type."""
    return HourlyActivity(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily revenue from placed orders by customer state."""
    warehouse = Warehouse.scratch(spark)
    build_tables(Models.from_folder(spark, data_dir), warehouse, ["dim_customers"])
    return RevenueByState(warehouse).catch_up(_replay_to_scratch_topic(spark, data_dir))


def stream_approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running approximate count of distinct customers per day."""
    return DailyCustomers(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lifecycle stage of each order."""
    return OrderState(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were not shipped within seven days."""
    return OverdueOrders(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed order statuses from the batch model and upsert changes from the event stream."""
    status_job = OrderStatus(Warehouse.scratch(spark))
    status_job.seed(Models.from_folder(spark, data_dir).int_orders)
    return status_job.catch_up(_replay_to_scratch_topic(spark, data_dir))


def stream_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match placed and delivered events and return the delivery time in days."""
    return DeliveryTimes(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate within a one-day horizon and count how many times each event was emitted."""
    emitted = HorizonDeduplicator(Warehouse.scratch(spark)).catch_up(
        _replay_to_scratch_topic(spark, data_dir)
    )
    return count_emitted_copies(_read_messages(spark, data_dir), emitted)


def landed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed events by type and in total."""
    return monitoring.count_events_by_type(_read_landed_events(spark, data_dir))


def latest_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently landed events."""
    return monitoring.get_latest_events(_read_landed_events(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table's consumer lag for each topic partition."""
    return monitoring.compute_consumer_lag(
        _read_messages(spark, data_dir), _read_landed_events(spark, data_dir)
    )


def event_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each landed event to the source message it references."""
    return monitoring.trace_event_lineage(
        _read_landed_events(spark, data_dir), _read_messages(spark, data_dir)
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's events against ``fct_orders``."""
    return monitoring.reconcile_batch_and_stream(
        _read_landed_events(spark, data_dir),
        _read_messages(spark, data_dir),
        Models.from_folder(spark, data_dir).fct_orders,
    )
