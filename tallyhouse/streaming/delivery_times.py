"""Compute delivery times from the event stream, without waiting for the daily build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import prefilter, split_join
from tallyhouse.sources.warehouse import STREAMING, Warehouse
from tallyhouse.streaming.events import DELIVERED, PLACED, decode_unique_events
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import MicroBatch, append_batch, append_part

MAX_DELIVERY_DAYS = 30

MILESTONES = "delivery_milestones"
MILESTONE_COLUMNS = "order_id string, is_placed boolean, event_id string, time timestamp_ntz, period bigint"
JOIN_PERIODS_SQL = "array(period, if(is_placed, period + 1, period - 1))"


class DeliveryTimes(StreamJob):
    """Joins each placed event to the same order's delivered events within the next 30 days.

    Events can arrive in either order and arbitrarily late, which rules out a watermarked
    stream-stream join. They are persisted in a milestones table instead. Event time is bucketed
    into 30-day periods, so a milestone's matches are always in the same or an adjacent period.
    """

    name = "delivery_times"
    columns = "placed_event_id string, delivered_event_id string, order_id string, days_to_deliver double"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.milestones = warehouse.table(STREAMING, MILESTONES)

    def declare(self) -> None:
        """Create the delivery times and milestones tables."""
        super().declare()
        self.milestones.declare(MILESTONE_COLUMNS)

    def feed(self, messages: DataFrame) -> DataFrame:
        """Convert new placed and delivered events with an order id and timestamp to milestones."""
        return (
            decode_unique_events(
                messages, ["event_id", "event_type", "order_id", "event_timestamp"]
            )
            .filter(F.col("event_type").isin(PLACED, DELIVERED))
            .dropna()
            .selectExpr(
                "order_id",
                f"event_type = '{PLACED}' AS is_placed",
                "event_id",
                "event_timestamp AS time",
                f"floor(unix_date(date(event_timestamp)) / {MAX_DELIVERY_DAYS}) AS period",
            )
        )

    def store(self, batch: MicroBatch) -> None:
        """Append new pairs, committing the milestones last so a failed batch can be retried."""
        base_version = self.milestones.current()
        if batch.is_in(base_version):
            return
        sorted_df = batch.rows.sortWithinPartitions("period")
        part = self.milestones.write_part(sorted_df, batch.stream_id)
        new_df = self.milestones.read_parts([part], base_version.schema)

        # Parts are sorted by period, so the filter can skip the Parquet pages of other periods.
        periods = (
            batch.rows.selectExpr(f"explode({JOIN_PERIODS_SQL})").distinct().collect()
        )
        pruned_df = self.milestones.read(base_version).filter(
            F.col("period").isin([p for (p,) in periods])
        )
        existing_df = prefilter(pruned_df, new_df, ["order_id"], batch.size)
        append_batch(self.table, batch, join_new_milestones(new_df, existing_df))
        append_part(self.milestones, batch, part, sorted_by=["period", "event_id"])


def join_new_milestones(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct placed/delivered pairs with at least one milestone in ``new_df``.

    The period is part of the join key to limit fan-out for orders with many events.
    """
    probe_df = new_df.withColumn("period", F.expr(f"explode({JOIN_PERIODS_SQL})"))
    # Exclude new placed events from the candidates, or two new milestones would match twice.
    candidates_df = existing_df.unionByName(new_df.filter("NOT is_placed")).selectExpr(
        "order_id",
        "period",
        "NOT is_placed AS is_placed",
        "struct(event_id, time) AS partner",
    )
    return (
        split_join(probe_df, candidates_df, ["order_id", "period", "is_placed"])
        .selectExpr(
            "order_id",
            "if(is_placed, struct(event_id, time), partner) AS placed",
            "if(is_placed, partner, struct(event_id, time)) AS delivered",
        )
        .select(
            F.col("placed.event_id").alias("placed_event_id"),
            F.col("delivered.event_id").alias("delivered_event_id"),
            "order_id",
            days_between("placed.time", "delivered.time").alias("days_to_deliver"),
        )
        .filter(F.col("days_to_deliver").between(0, MAX_DELIVERY_DAYS))
    )
