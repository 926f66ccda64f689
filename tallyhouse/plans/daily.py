"""Daily batch job: load the extracts, rebuild the warehouse and run data quality checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.dimensions import Calendar
from tallyhouse.models.graph import Models
from tallyhouse.plans.build import MART_TABLES, build_warehouse
from tallyhouse.plans.load import LoadLogEntry, load_delivery
from tallyhouse.quality.runner import CheckResult, count_last_failed_checks, run_checks
from tallyhouse.quality.suite import EXTRACT_CHECKS
from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.deliveries import DEFAULT_SOURCE_CONFIG, SourceConfig
from tallyhouse.sources.warehouse import MARTS, Warehouse

logger = logging.getLogger(__name__)

MART_STATUS_COLUMNS = (
    "table_name string, built_on date, row_count bigint, failed_checks int"
)


@dataclass(frozen=True)
class DailyRunResult:
    """Load and check results of a daily run. ``checks`` is empty if the build was skipped."""

    loads: list[LoadLogEntry]
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def built(self) -> bool:
        """Whether the marts were rebuilt."""
        return not any(load.failed for load in self.loads)


def run_daily_batch(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_date: date,
    *,
    calendar: Calendar | None = None,
    strict: bool = False,
    source_list: SourceConfig = DEFAULT_SOURCE_CONFIG,
) -> DailyRunResult:
    """Load the extracts in ``source_dir`` and, if all succeed, rebuild and check the warehouse.

    A failed load leaves the raw layer with data from two run dates, so the marts and audit tables
    are not updated. Checks run after publishing and never trigger a rollback. Every step overwrites
    whole tables, so the job is safe to rerun for the same date or after an interruption.
    ``strict`` is passed to :func:`build_warehouse`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loads = load_delivery(warehouse, source_dir, run_date, source_list)
    if failed_tables := [load.table_name for load in loads if load.failed]:
        logger.warning(
            "%s: build skipped, since loading failed for %s", run_date, failed_tables
        )
        return DailyRunResult(loads)
    build_warehouse(
        warehouse, warehouse, calendar=calendar, run_date=run_date, strict=strict
    )
    return DailyRunResult(
        loads, run_checks(Models(warehouse), warehouse, EXTRACT_CHECKS)
    )


def get_mart_status(warehouse: Warehouse) -> DataFrame:
    """Return each mart table's build date and row count, with the latest failed check count."""
    failed_check_count = count_last_failed_checks(warehouse)

    def get_table_status(name: str) -> tuple:
        table = warehouse.table(MARTS, name)
        if not table.exists():
            return name, None, None, None
        version = table.current()
        run_date = version.notes.get("run_date")
        return (
            name,
            run_date and date.fromisoformat(run_date),
            version.rows,
            failed_check_count,
        )

    rows = run_concurrently(warehouse.spark, get_table_status, MART_TABLES)
    return create_summary_df(warehouse.spark, rows, MART_STATUS_COLUMNS)


def backfill(warehouse: Warehouse, source_dirs_by_date: dict[date, str]) -> DataFrame:
    """Run the daily batch in date order and return :func:`get_mart_status` for each run."""
    history_df = create_summary_df(
        warehouse.spark, [], f"run_date date, {MART_STATUS_COLUMNS}"
    )
    for run_date, source_dir in sorted(source_dirs_by_date.items()):
        run_daily_batch(warehouse.spark, source_dir, warehouse.folder, run_date)
        status_df = get_mart_status(warehouse).withColumn("run_date", F.lit(run_date))
        history_df = history_df.unionByName(status_df)
    return history_df
