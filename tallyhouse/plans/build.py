"""Rebuild the star schema and its reports from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TYPE
from tallyhouse.models.dimensions import Calendar
from tallyhouse.models.graph import Models
from tallyhouse.operators.unions import union_all
from tallyhouse.quality.casts import validate_casts
from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MARTS, Sources, Warehouse

logger = logging.getLogger(__name__)

DIMENSIONS = (
    "dim_date",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_geolocations",
    "dim_reviews",
)
FACTS = ("fct_orders", "fct_order_items", "fct_order_payments")
WIDE_MARTS = ("mart_orders", "mart_sales_performance")
REPORTS = ("rpt_cancel_rate", "rpt_delivery_by_state", "rpt_order_status")

# Shared by the fact tables. Materialized in scratch space to join orders to customers only once.
ORDER_HEADERS = "order_headers"

# Tables within a step are written concurrently and read earlier steps' output from storage.
BUILD_STEPS = ((*DIMENSIONS, ORDER_HEADERS), FACTS, WIDE_MARTS, REPORTS)
MART_TABLES = DIMENSIONS + FACTS + WIDE_MARTS + REPORTS

# Dashboards filter on these columns, so sorting each file by them lets readers skip most pages.
SORT_COLUMNS = {"mart_orders": "date_day"}

AMOUNT_COLUMNS = ("payment_value", "price", "total_value")


def build_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    table_names: Collection[str] = MART_TABLES,
    *,
    calendar: Calendar | None = None,
    run_date: date | None = None,
    build_id: str | None = None,
    strict: bool = False,
) -> None:
    """Validate ``sources``, then build the dimensions, facts, marts and reports from them.

    ``sources`` is usually the warehouse itself. With ``strict``, any raw value that can't be cast
    fails the build before a table is replaced. See :func:`build_tables` for the other arguments.
    """
    sources.require(RAW_SCHEMAS)
    if strict:
        validate_casts(sources, warehouse)
    build_tables(
        Models(sources, calendar),
        warehouse,
        table_names,
        run_date=run_date,
        build_id=build_id,
    )


def build_tables(
    models: Models,
    warehouse: Warehouse,
    table_names: Collection[str],
    *,
    run_date: date | None = None,
    build_id: str | None = None,
) -> None:
    """Write the selected ``models`` in dependency order, replacing each table atomically.

    An interrupted build never leaves a table partially updated and is safe to rerun. Rerunning with
    the same ``build_id`` skips the tables that were already completed.
    """
    if unknown_tables := set(table_names).difference(MART_TABLES):
        raise ValueError(f"not warehouse tables: {', '.join(sorted(unknown_tables))}")
    metadata = {
        "run_date": run_date and run_date.isoformat(),
        "build_id": build_id,
        "calendar": [day.isoformat() for day in astuple(models.calendar)],
    }

    pending = set(table_names)
    for name in table_names:
        table = warehouse.table(MARTS, name)
        if (
            build_id is not None
            and table.exists()
            and table.current().notes == metadata
        ):
            logger.info("%s is kept from the earlier attempt at %s", name, build_id)
            models.use(name, table.read())
            pending.discard(name)
    if len(pending.intersection(FACTS)) > 1:
        pending.add(ORDER_HEADERS)

    def write_model(name: str) -> None:
        df = models[name]
        if name == ORDER_HEADERS:
            models.use(name, materialize(df, name))
            return
        if name in SORT_COLUMNS:
            df = df.sortWithinPartitions(SORT_COLUMNS[name])
        table = warehouse.table(MARTS, name)
        version = table.replace(df, **metadata)
        logger.info("stored %d rows in %s", version.rows, name)
        models.use(name, table.read(version))

    for step in BUILD_STEPS:
        run_concurrently(
            warehouse.spark, write_model, [name for name in step if name in pending]
        )


def read_control_totals(
    warehouse: Warehouse, table_names: Collection[str] = MART_TABLES
) -> DataFrame:
    """Read the stored tables and return each one's row count and payment or price total."""
    dfs = run_concurrently(
        warehouse.spark, lambda name: warehouse.table(MARTS, name).read(), table_names
    )
    return compute_control_totals(dict(zip(table_names, dfs, strict=True)))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and the total ``amount`` of its monetary column, if any."""

    def select_amounts(name: str) -> DataFrame:
        df = tables[name]
        amount_expr = next(
            (column for column in AMOUNT_COLUMNS if column in df.columns), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "true AS is_row",
            f"CAST({amount_expr} AS {MONEY_TYPE}) AS amount",
        )

    spark = next(iter(tables.values())).sparkSession
    placeholder_df = create_summary_df(
        spark, [(name,) for name in tables], "table_name string"
    )
    return (
        union_all([placeholder_df, *run_concurrently(spark, select_amounts, tables)])
        .groupBy("table_name")
        .agg(F.count("is_row").alias("row_count"), F.sum("amount").alias("amount"))
    )
