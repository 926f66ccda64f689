"""Registry of live tables, keyed by name."""

from __future__ import annotations

from tallyhouse.sources.warehouse import STREAMING, Warehouse
from tallyhouse.streaming.delivery_times import DeliveryTimes
from tallyhouse.streaming.horizon import HorizonDeduplicator
from tallyhouse.streaming.orders import OrderState, OrderStatus, OverdueOrders
from tallyhouse.streaming.totals import (
    DailyCustomers,
    EventTypeCounts,
    HourlyActivity,
    RevenueByState,
)

LIVE_TABLES = {
    job.name: job
    for job in (
        EventTypeCounts,
        HourlyActivity,
        RevenueByState,
        DailyCustomers,
        OrderState,
        OverdueOrders,
        OrderStatus,
        DeliveryTimes,
        HorizonDeduplicator,
    )
}


def register_live_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the latest snapshot of each live table as the temporary view ``live_<name>``."""
    for name in LIVE_TABLES.keys() & warehouse.tables(STREAMING).keys():
        LIVE_TABLES[name](warehouse).read().createOrReplaceTempView(
            f"{prefix}live_{name}"
        )
