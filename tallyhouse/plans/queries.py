"""Batch jobs that read a folder of source tables and write to a scratch warehouse.

Jobs that load CSV first restore the deliveries archived in the ``extract_files`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.amounts import MONEY_TOTAL_TYPE
from tallyhouse.plans.build import (
    build_warehouse,
    read_control_totals,
    compute_control_totals,
)
from tallyhouse.plans.catalog import Catalog
from tallyhouse.plans.daily import backfill
from tallyhouse.plans.load import initialize_raw_layer, load_delivery, read_load_log
from tallyhouse.plans.raw_layer import count_load_changes, read_raw_records
from tallyhouse.session import create_summary_df
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import SourceFolder, Warehouse, open_sources
from tallyhouse.streaming.consumer import EventConsumer
from tallyhouse.streaming.topics import replay_topic

# Avoids name collisions between scratch views and a real warehouse's views in the same catalog.
SCRATCH_CATALOG_PREFIX = "tallyhouse_scratch_"


def _restore_archived_deliveries(spark: SparkSession, data_dir: str) -> dict[date, str]:
    archive_df = SourceFolder(spark, data_dir).source("extract_files")
    return restore_deliveries(archive_df, scratch_folder(spark, "deliveries"))


def _load_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    initialize_raw_layer(warehouse)
    for run_date, folder in _restore_archived_deliveries(spark, data_dir).items():
        load_delivery(warehouse, folder, run_date)
    return warehouse


def raw_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily extracts and return the load log with each load's status."""
    return read_load_log(_load_scratch_warehouse(spark, data_dir)).drop(
        "error", "source_names", "logged_at"
    )


def raw_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily extracts and return the records from each table's latest successful load."""
    return read_raw_records(_load_scratch_warehouse(spark, data_dir))


def extract_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row changes per successful load, using a warehouse or replaying archived extracts."""
    sources = open_sources(spark, data_dir)
    is_warehouse = isinstance(sources, Warehouse)
    return count_load_changes(
        sources if is_warehouse else _load_scratch_warehouse(spark, data_dir)
    )


def live_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model views once and return their control totals for each phase.

    Totals are computed after registration, after each daily load and after event ingestion.
    """
    sources = SourceFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    catalog = Catalog(warehouse, SCRATCH_CATALOG_PREFIX)
    consumer = EventConsumer(warehouse)

    def collect_totals(phase: str) -> list[tuple]:
        return [
            (phase, *row)
            for row in compute_control_totals(catalog.model_views()).collect()
        ]

    initialize_raw_layer(warehouse)
    consumer.table.replace(sources.source("landed_events"))
    catalog.register_models(warehouse)
    control_totals = collect_totals("registered")
    for run_date, folder in _restore_archived_deliveries(spark, data_dir).items():
        load_delivery(warehouse, folder, run_date)
        control_totals += collect_totals(run_date.isoformat())
    messages_df = sources.source("order_event_topic")
    consumer.catch_up(replay_topic(messages_df, scratch_folder(spark, "topic")))
    schema = (
        f"phase string, view_name string, row_count bigint, amount {MONEY_TOTAL_TYPE}"
    )
    return create_summary_df(spark, control_totals + collect_totals("landed"), schema)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 14 tables and the catalog's views, and return the tables' control totals."""
    sources = open_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_warehouse(sources, warehouse)
    Catalog(warehouse, SCRATCH_CATALOG_PREFIX).register_all(sources)
    return read_control_totals(warehouse)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every archived day and return the state visible to readers after each run."""
    return backfill(
        Warehouse.scratch(spark), _restore_archived_deliveries(spark, data_dir)
    )
