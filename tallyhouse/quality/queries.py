"""Run data-quality checks on a data folder. Failures go to a scratch warehouse's audit tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.sales import sales_kpis
from tallyhouse.models.graph import Models
from tallyhouse.operators.unions import union_all
from tallyhouse.quality import casts, integrity, kpis, profile, reconciliation
from tallyhouse.quality.checks import Check
from tallyhouse.quality.runner import (
    read_check_failures,
    read_check_results,
    run_checks,
)
from tallyhouse.quality.suite import RANGE_CHECKS, STAGING_CHECKS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse, open_sources


def _findings(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    shape: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the checks of one kind and union their failures, using ``shape`` to align the schemas."""
    warehouse = Warehouse.scratch(spark)
    checks = [check for check in STAGING_CHECKS if check.kind == kind]
    run_checks(Models.from_folder(spark, data_dir), warehouse, checks)

    def read_labeled_failures(check: Check) -> DataFrame:
        return shape(read_check_failures(warehouse, check)).selectExpr(
            f"'{check.model}' AS model", f"'{check.column}' AS column_name", "*"
        )

    return union_all(run_concurrently(spark, read_labeled_failures, checks))


def quality_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all staging checks and return the result of each."""
    warehouse = Warehouse.scratch(spark)
    run_checks(Models.from_folder(spark, data_dir), warehouse, STAGING_CHECKS)
    return read_check_results(warehouse)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each not-null violation, identified by the ID in the row's first column."""
    return _findings(
        spark, data_dir, "not_null", lambda df: df.select(df.columns[0]).toDF("row_id")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary key values with their row counts."""
    return _findings(
        spark, data_dir, "unique", lambda df: df.toDF("key_value", "n_records")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses and payment types that aren't among the accepted values."""
    return _findings(
        spark, data_dir, "accepted_values", lambda df: df.toDF("bad_value", "n_records")
    )


def check_unique_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item and payment sequence numbers that are duplicated within an order."""
    columns = ("order_id", "sequence_no", "n_records")
    failures_df = _findings(
        spark, data_dir, "unique_combination", lambda df: df.toDF(*columns)
    )
    return failures_df.drop("column_name")


def check_delivery_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were approved after they were delivered."""
    columns = ("order_id", "order_approved_at", "order_delivered_customer_date")
    failures_df = _findings(
        spark, data_dir, "chronology", lambda df: df.select(*columns)
    )
    return failures_df.drop("model", "column_name")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range rows for each amount, score, weight and coordinate column."""
    warehouse = Warehouse.scratch(spark)
    run_checks(Models.from_folder(spark, data_dir), warehouse, RANGE_CHECKS)
    return read_check_results(warehouse).drop("check_kind")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each foreign key."""
    models = Models.from_folder(spark, data_dir)
    # Two relationships read fct_order_items; materialize its keys so its joins run only once.
    item_keys_df = models.fct_order_items.select("customer_sk", "seller_sk")
    models.use("fct_order_items", materialize(item_keys_df, "item-keys"))
    return integrity.check_relationships(models, Warehouse.scratch(spark))


def check_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension and fact table has one row per surrogate key."""
    return integrity.check_grain(
        Models.from_folder(spark, data_dir), Warehouse.scratch(spark)
    )


def check_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the sales KPIs are non-null and non-negative."""
    kpis_df = sales_kpis(Models.from_folder(spark, data_dir).fct_order_items)
    return kpis.check_kpis(kpis_df, Warehouse.scratch(spark))


def staging_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that can't be cast to their declared type, with their counts."""
    warehouse = Warehouse.scratch(spark)
    casts.quarantine_cast_failures(open_sources(spark, data_dir), warehouse)
    return casts.summarize_cast_failures(warehouse)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, lengths, distinct count and most frequent value."""
    sources = open_sources(spark, data_dir)
    return profile.profile_columns({name: sources.source(name) for name in RAW_SCHEMAS})


def order_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw orders and the order mart."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.order_row_reconciliation(
        models.stg_orders, models.stg_customers, models.calendar
    )


def payment_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments don't match their item prices plus freight."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.payment_item_reconciliation(
        models.stg_order_items, models.stg_order_payments
    )
