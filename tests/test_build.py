"""Tests for warehouse builds, resuming failed builds and SQL catalog access."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.models.dimensions import Calendar
from tallyhouse.models.graph import Models
from tallyhouse.plans.build import (
    BUILD_STEPS,
    FACTS,
    ORDER_HEADERS,
    MART_TABLES,
    build_tables,
    build_warehouse,
)
from tallyhouse.plans.catalog import Catalog
from tallyhouse.quality.casts import CastFailureError
from tallyhouse.sources.table import MissingTableError
from tallyhouse.sources.warehouse import AUDIT, MARTS, SourceFolder
from tests.support import rows_of, write_sources


def test_all_missing_tables_and_columns_are_reported_before_build(
    spark, warehouse, tmp_path
):
    folder = write_sources(tmp_path / "sources")
    Path(folder, "raw_products.parquet").unlink()
    sellers_path = Path(folder, "raw_sellers.parquet")
    pq.write_table(
        pq.read_table(sellers_path).drop_columns("seller_city"), sellers_path
    )

    expected = "table raw_products is missing; table raw_sellers lacks seller_city"
    with pytest.raises(MissingTableError, match=expected):
        build_warehouse(SourceFolder(spark, folder), warehouse)
    assert not warehouse.tables(MARTS)


def test_strict_build_aborts_and_quarantines_cast_failures(awkward, warehouse):
    with pytest.raises(CastFailureError, match="2 in raw_orders"):
        build_warehouse(awkward.sources, warehouse, strict=True)
    assert not warehouse.tables(MARTS)
    quarantined_df = warehouse.table(AUDIT, "unreadable_raw_orders").read()
    assert rows_of(quarantined_df, "order_id", "column_name", "raw_value") == [
        ("o10", "order_approved_at", "2018-02-30"),
        ("o8", "order_purchase_timestamp", "31/01/2017"),
    ]


def test_build_steps_are_in_dependency_order(awkward):
    built_tables = set()
    for step in BUILD_STEPS:
        for name in step:
            models = Models(awkward.sources)
            assert models[name].columns
            assert set(vars(models)) & set(MART_TABLES) <= built_tables | {name}
        built_tables.update(step)


def test_facts_built_together_reuse_order_customer_join(awkward, warehouse):
    expected = {name: rows_of(Models(awkward.sources)[name]) for name in FACTS}
    build_tables(awkward, warehouse, FACTS)
    assert all(ORDER_HEADERS in file for file in awkward.order_headers.inputFiles())
    assert {
        name: rows_of(warehouse.table(MARTS, name).read()) for name in FACTS
    } == expected


def test_failed_build_is_atomic_per_table_and_resumable(
    spark, awkward, small_data, warehouse
):
    names = ["dim_customers", "dim_date", "fct_orders", "mart_orders"]
    fact = warehouse.table(MARTS, "fct_orders")
    mart = warehouse.table(MARTS, "mart_orders")
    build_tables(awkward, warehouse, names, build_id="old")
    old_mart_rows = rows_of(mart.read())
    baseline = Models.from_folder(spark, small_data)

    failing_models = Models.from_folder(spark, small_data)
    error_expr = F.expr(
        "if(order_status = 'canceled', raise_error('stop'), order_status)"
    )
    failing_models.use(
        "mart_orders", baseline.mart_orders.withColumn("order_status", error_expr)
    )
    with pytest.raises(PySparkException):
        build_tables(failing_models, warehouse, names, build_id="new")
    assert rows_of(fact.read()) == rows_of(baseline.fct_orders)
    assert rows_of(mart.read()) == old_mart_rows

    build_tables(
        Models.from_folder(spark, small_data), warehouse, names, build_id="new"
    )
    assert rows_of(mart.read()) == rows_of(baseline.mart_orders)
    assert len(fact.history()) == 2


def test_warehouse_persists_build_calendar(awkward, warehouse):
    calendar = Calendar(date(2015, 1, 1), date(2019, 12, 31))
    build_warehouse(awkward.sources, warehouse, ["dim_date"], calendar=calendar)
    assert Models.from_warehouse(warehouse).calendar == calendar


def test_each_mart_orders_file_is_sorted_by_day(spark, small_data, warehouse):
    build_warehouse(SourceFolder(spark, small_data), warehouse, ["mart_orders"])
    files = warehouse.table(MARTS, "mart_orders").read().inputFiles()
    days_by_file = [pq.read_table(file)["date_day"].to_pylist() for file in files]
    assert any(days_by_file) and all(days == sorted(days) for days in days_by_file)


def test_build_rejects_non_mart_tables(awkward, warehouse):
    with pytest.raises(ValueError, match="stg_orders"):
        build_tables(awkward, warehouse, ["stg_orders"])


def test_every_layer_can_be_queried_by_name(spark, awkward, warehouse):
    build_warehouse(awkward.sources, warehouse, run_date=date(2019, 1, 1))
    Catalog(warehouse, "shop_").register_all(awkward.sources)
    for view, expected_df in {
        "shop_raw.raw_orders": awkward.sources.source("raw_orders"),
        "shop_streaming.landed_events": awkward.sources.source("landed_events"),
        "shop_staging.stg_order_items": awkward.stg_order_items,
        "shop_intermediate.int_orders": awkward.int_orders,
        "shop_intermediate.int_orders_metrics": awkward.int_orders_metrics,
        "shop_marts.rpt_cancel_rate": awkward.rpt_cancel_rate,
        "shop_marts.fct_orders": Models.from_warehouse(warehouse).fct_orders,
    }.items():
        assert spark.table(view).dtypes == expected_df.dtypes
        assert rows_of(spark.table(view)) == rows_of(expected_df)
