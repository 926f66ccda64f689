"""Maintain live order state from events that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import to_sql_literals
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.dedup import first_per_micro_batch
from tallyhouse.sources.table import Version
from tallyhouse.streaming.decoding import decode
from tallyhouse.streaming.events import DELIVERED, LIFECYCLE, PLACED, SHIPPED
from tallyhouse.streaming.sinks import MicroBatch
from tallyhouse.streaming.topics import ARRIVAL_ORDER
from tallyhouse.streaming.totals import RunningTotals

SHIPMENT_DUE_AFTER = "INTERVAL 7 DAYS"

# The order status for each lifecycle event, and the terminal statuses that events cannot change.
EVENT_STATUSES = ("created", "shipped", "delivered")
FINAL_STATUSES = ("delivered", "canceled")


def _steps(events: DataFrame) -> DataFrame:
    return events.filter(
        F.col("event_type").isin(*LIFECYCLE) & F.col("order_id").isNotNull()
    )


def _get_timestamped_steps(events: DataFrame) -> DataFrame:
    return _steps(events).filter("event_timestamp IS NOT NULL")


def _event_timestamp_sql(*event_types: str) -> str:
    return f"if(event_type IN ({to_sql_literals(event_types)}), event_timestamp, NULL)"


class OrderState(RunningTotals):
    """Tracks each order's earliest placed, shipped and delivered times and its furthest stage."""

    name = "order_state"
    columns = (
        "order_id string, placed_at timestamp_ntz, shipped_at timestamp_ntz,"
        " delivered_at timestamp_ntz, event_count bigint"
    )
    merges = {
        "placed_at": "min",
        "shipped_at": "min",
        "delivered_at": "min",
        "event_count": "sum",
    }
    event_columns = ("event_type", "order_id", "event_timestamp")

    def contributions(self, batch: MicroBatch) -> DataFrame:
        return _get_timestamped_steps(batch.rows).selectExpr(
            "order_id",
            f"{_event_timestamp_sql(PLACED)} AS placed_at",
            f"{_event_timestamp_sql(SHIPPED)} AS shipped_at",
            f"{_event_timestamp_sql(DELIVERED)} AS delivered_at",
            "1L AS event_count",
        )

    def read(self) -> DataFrame:
        orders = super().read()
        return orders.selectExpr(
            "order_id",
            "placed_at",
            "shipped_at",
            "delivered_at",
            """CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
                    WHEN shipped_at IS NOT NULL THEN 'shipped'
                    ELSE 'placed' END AS stage""",
            "event_count",
        )


class OverdueOrders(RunningTotals):
    """Tracks orders that were not shipped within seven days of being placed.

    The current time is the latest broker timestamp of any message, valid or not. It is stored in
    the row with a null order id, so the orders and the clock are updated atomically. Unlike a
    timer, which cannot be retracted once fired, this lets a late-arriving event for an on-time
    shipment clear the order's overdue status.
    """

    name = "overdue_orders"
    columns = "order_id string, placed_at timestamp_ntz, shipped_at timestamp_ntz, clock timestamp_ntz"
    merges = {"placed_at": "min", "shipped_at": "min", "clock": "max"}
    event_columns = ("event_type", "order_id", "event_timestamp")

    def feed(self, messages: DataFrame) -> DataFrame:
        """Emit new events and each batch's latest broker timestamp, reading the topic only once.

        Every message also produces a ``tick`` (heartbeat) row. Ticks share one deduplication key
        and sort newest first, so only the latest in each batch is kept.
        """
        exploded_df = decode(messages).withColumn(
            "is_tick", F.explode(F.lit([False, True]))
        )
        keyed_df = exploded_df.filter("is_tick OR reason IS NULL").select(
            F.expr("if(is_tick, 'tick', event_id) AS event_id"),
            F.when(F.col("is_tick"), -epoch_micros("appended_at")).alias("tick"),
            *ARRIVAL_ORDER,
            *[
                F.expr(f"if(is_tick, NULL, {name}) AS {name}")
                for name in self.event_columns
            ],
        )
        return (
            first_per_micro_batch(keyed_df, "event_id", ["tick", *ARRIVAL_ORDER])
            .withColumn("event_id", F.expr("coalesce(string(tick), event_id)"))
            .dropDuplicates(["event_id"])
            .select(
                *self.event_columns,
                F.expr("if(tick IS NULL, NULL, appended_at) AS clock"),
            )
        )

    def contributions(self, batch: MicroBatch) -> DataFrame:
        steps_df = _get_timestamped_steps(batch.rows).selectExpr(
            "order_id",
            f"{_event_timestamp_sql(PLACED)} AS placed_at",
            f"{_event_timestamp_sql(SHIPPED, DELIVERED)} AS shipped_at",
        )
        return steps_df.unionByName(
            batch.rows.select("clock").dropna(), allowMissingColumns=True
        )

    def read(self) -> DataFrame:
        state_df = super().read()
        latest_broker_time = (
            state_df.filter("order_id IS NULL").agg(F.max("clock")).scalar()
        )
        return (
            state_df.selectExpr(
                "order_id",
                "placed_at",
                f"placed_at + {SHIPMENT_DUE_AFTER} AS due_at",
                "shipped_at",
            )
            .filter(F.col("due_at") < latest_broker_time)
            .filter("shipped_at IS NULL OR shipped_at > due_at")
        )


class OrderStatus(RunningTotals):
    """Tracks each order's status by applying streamed events on top of the daily build.

    ``step`` is the 1-based index of the furthest lifecycle event seen. It is stored separately
    from the batch status so that :meth:`seed` can load the next build.
    """

    name = "order_status"
    columns = "order_id string, in_batch boolean, batch_status string, step int"
    merges = {"in_batch": "bool_or", "batch_status": "min", "step": "max"}
    event_columns = ("event_type", "order_id")

    def seed(self, int_orders: DataFrame) -> Version:
        """Load the daily build's orders, preserving the lifecycle steps recorded from events."""
        self.declare()
        base_version = self.table.current()
        batch_orders = int_orders.filter("order_id IS NOT NULL").selectExpr(
            "order_id", "true AS in_batch", "order_status AS batch_status"
        )
        stream_orders = self.table.read(base_version).filter("step IS NOT NULL")
        combined_df = batch_orders.unionByName(
            stream_orders.selectExpr("order_id", "false AS in_batch", "step"),
            allowMissingColumns=True,
        )
        part = self.table.write_part(self.merge(combined_df))
        return self.table.publish(
            base_version.schema, [part], base_version.notes, base_version
        )

    def contributions(self, batch: MicroBatch) -> DataFrame:
        return _steps(batch.rows).selectExpr(
            "order_id",
            "false AS in_batch",
            "string(NULL) AS batch_status",
            f"int(array_position(array({to_sql_literals(LIFECYCLE)}), event_type)) AS step",
        )

    def read(self) -> DataFrame:
        """Return each order's current status and whether events inserted or updated it."""
        is_open = f"(batch_status IN ({to_sql_literals(FINAL_STATUSES)})) IS NOT TRUE"
        # A placed event (step 1) never overrides the status of an order in the daily build.
        use_event_status = f"NOT in_batch OR (step > 1 AND {is_open})"
        event_status_sql = f"element_at(array({to_sql_literals(EVENT_STATUSES)}), step)"
        status_sql = f"if({use_event_status}, {event_status_sql}, batch_status)"
        orders = super().read().withColumn("order_status", F.expr(status_sql))
        return orders.selectExpr(
            "order_id",
            "batch_status",
            "order_status",
            """CASE WHEN NOT in_batch THEN 'inserted'
                    WHEN order_status <=> batch_status THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
        )
