"""Detect raw values that fail their staging cast, so they don't silently become null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.staging import STAGING_MODELS, StagingSpec
from tallyhouse.operators.unions import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import AUDIT, Sources, Warehouse

TYPED_RAW_TABLES = {
    spec.source: spec
    for spec in STAGING_MODELS.values()
    if spec.source in RAW_SCHEMAS and spec.readers
}


class CastFailureError(ValueError):
    """Raised when a strict build finds raw values that can't be cast to their declared type."""


def find_cast_failures(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    """Return each raw row once per failed cast, with its ``column_name`` and ``raw_value``."""
    failure_exprs = ", ".join(
        f"if({column} IS NOT NULL AND {cast_fn(column)} IS NULL,"
        f" named_struct('column_name', '{column}', 'raw_value', {column}), NULL)"
        for column, cast_fn in spec.readers.items()
    )
    return raw_df.selectExpr(f"inline(array({failure_exprs}))", "*").filter(
        "column_name IS NOT NULL"
    )


def quarantine_cast_failures(sources: Sources, warehouse: Warehouse) -> dict[str, int]:
    """Copy rows with cast failures to quarantine tables and return the counts by raw table."""

    def quarantine(name: str) -> tuple[str, int]:
        failures_df = find_cast_failures(sources.source(name), TYPED_RAW_TABLES[name])
        return (
            name,
            _get_quarantine_table(warehouse, name)
            .replace(failures_df.hint("rebalance"))
            .rows,
        )

    return dict(run_concurrently(warehouse.spark, quarantine, TYPED_RAW_TABLES))


def validate_casts(sources: Sources, warehouse: Warehouse) -> None:
    """Quarantine cast failures and raise ``CastFailureError`` if there are any."""
    counts = quarantine_cast_failures(sources, warehouse)
    if errors := [f"{count} in {name}" for name, count in counts.items() if count]:
        raise CastFailureError(
            f"unreadable values, see the audit area: {', '.join(errors)}"
        )


def summarize_cast_failures(warehouse: Warehouse) -> DataFrame:
    """Count the quarantined rows by raw table, column and raw value."""
    return (
        union_all(
            _get_quarantine_table(warehouse, name)
            .read()
            .selectExpr(f"'{name}' AS table_name", "column_name", "raw_value")
            for name in TYPED_RAW_TABLES
        )
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.expr("count(*) AS n_records"))
    )


def get_quarantine_table_name(raw_table: str) -> str:
    """Return the name of the audit table that holds a raw table's cast failures."""
    return f"unreadable_{raw_table}"


def _get_quarantine_table(warehouse: Warehouse, raw_table: str) -> Table:
    return warehouse.table(AUDIT, get_quarantine_table_name(raw_table))
