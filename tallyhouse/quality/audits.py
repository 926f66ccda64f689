"""Named groups of checks that can be run on a warehouse.

Each audit overwrites its own audit tables and returns the failure count for each table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tallyhouse.analytics.sales import sales_kpis
from tallyhouse.models.graph import Models
from tallyhouse.quality import casts, integrity, kpis
from tallyhouse.quality.runner import CheckResult, run_checks
from tallyhouse.quality.suite import (
    EXTRACT_CHECKS,
    KPI_CHECKS,
    RANGE_CHECKS,
    STAGING_CHECKS,
)
from tallyhouse.sources.warehouse import AUDIT, Warehouse

FailureCounts = dict[str, int]


def get_failure_counts(results: Iterable[CheckResult]) -> FailureCounts:
    """Return the number of failures by audit table."""
    return {result.check.name: result.failures for result in results}


def audit_staging(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Run the daily staging checks, skipping the event checks if no events have landed."""
    checks = STAGING_CHECKS if models.sources.has("landed_events") else EXTRACT_CHECKS
    return get_failure_counts(run_checks(models, warehouse, checks))


def audit_ranges(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Check for out-of-range values."""
    return get_failure_counts(
        run_checks(models, warehouse, RANGE_CHECKS, "range_check_results")
    )


def audit_casts(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Check for raw values that can't be cast to their declared type."""
    counts = casts.quarantine_cast_failures(models.sources, warehouse)
    return {
        casts.get_quarantine_table_name(raw_table): count
        for raw_table, count in counts.items()
    }


def audit_relationships(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Check for orphaned foreign keys."""
    integrity.check_relationships(models, warehouse)
    return _read_failure_counts(
        warehouse, (rel.audit_table for rel in integrity.RELATIONSHIPS)
    )


def audit_grain(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Check the dimension and fact tables for null and duplicate keys."""
    integrity.check_grain(models, warehouse)
    keys = integrity.GRAIN_KEYS.items()
    return _read_failure_counts(
        warehouse,
        (integrity.get_grain_audit_table_name(model, key) for model, key in keys),
    )


def audit_kpis(models: Models, warehouse: Warehouse) -> FailureCounts:
    """Check for null or negative KPIs."""
    kpis.check_kpis(sales_kpis(models.fct_order_items), warehouse)
    return _read_failure_counts(warehouse, (check.name for check in KPI_CHECKS))


AUDITS: dict[str, Callable[[Models, Warehouse], FailureCounts]] = {
    "staging": audit_staging,
    "ranges": audit_ranges,
    "casts": audit_casts,
    "relationships": audit_relationships,
    "grain": audit_grain,
    "kpis": audit_kpis,
}


def _read_failure_counts(
    warehouse: Warehouse, audit_tables: Iterable[str]
) -> FailureCounts:
    return {name: warehouse.table(AUDIT, name).current().rows for name in audit_tables}
