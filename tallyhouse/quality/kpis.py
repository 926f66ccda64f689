"""Validate the KPIs before they reach a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.quality.runner import audit_model
from tallyhouse.quality.suite import KPI_CHECKS
from tallyhouse.session import create_summary_df
from tallyhouse.sources.warehouse import Warehouse

RESULT_COLUMNS = "kpi string, check_kind string, kpi_value double, status string"


def check_kpis(sales_kpis: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the KPI checks on the single KPI row and return each status with the checked value."""
    spark = warehouse.spark
    kpi_row = sales_kpis.first()
    materialized_df = create_summary_df(spark, [kpi_row], sales_kpis.schema.toDDL())
    result_rows = []
    for result in audit_model(materialized_df, warehouse, KPI_CHECKS):
        kpi = result.check.column
        value = None if kpi_row[kpi] is None else float(kpi_row[kpi])
        result_rows.append((kpi, result.check.kind, value, result.status))
    return create_summary_df(spark, result_rows, RESULT_COLUMNS)
