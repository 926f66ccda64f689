"""Data quality checks persist their failures, overwrite them on every run and minimize scans."""

from decimal import Decimal

from tallyhouse.models.graph import Models
from tallyhouse.quality.checks import accepted_values, not_null, unique
from tallyhouse.quality.integrity import Relationship, check_grain, check_relationships
from tallyhouse.quality.kpis import check_kpis
from tallyhouse.quality.runner import (
    read_check_failures,
    count_last_failed_checks,
    run_checks,
)
from tallyhouse.quality.suite import STAGING_CHECKS
from tallyhouse.session import create_summary_df
from tallyhouse.sources.warehouse import AUDIT
from tests.support import rows_of, write_sources


def test_staging_check_names_are_unique():
    assert len({check.name for check in STAGING_CHECKS}) == len(STAGING_CHECKS) == 32


def test_audit_tables_store_failures_and_are_cleared_after_fix(
    spark, awkward, warehouse, tmp_path
):
    checks = [
        *not_null("stg_sellers", "seller_id", "seller_state"),
        unique("stg_sellers", "seller_id"),
    ]

    results = run_checks(awkward, warehouse, checks)
    assert [(result.failures, result.status) for result in results] == [
        (1, "fail"),
        (2, "fail"),
        (1, "fail"),
    ]
    assert rows_of(read_check_failures(warehouse, checks[0])) == [
        (None, "01000", "no id", "AA")
    ]
    assert rows_of(read_check_failures(warehouse, checks[2])) == [("s2", 2)]
    assert count_last_failed_checks(warehouse) == 3

    fixed_data_dir = write_sources(
        tmp_path / "fixed", raw_sellers=[("s1", "1", "city", "AA")]
    )
    run_checks(Models.from_folder(spark, fixed_data_dir), warehouse, checks)
    assert all(read_check_failures(warehouse, check).isEmpty() for check in checks)
    assert count_last_failed_checks(warehouse) == 0


def test_accepted_values_supports_quotes_and_backslashes(spark):
    df = create_summary_df(
        spark, [("d'água",), ("a\\b",), ("other",), (None,)], "kind string"
    )
    check = accepted_values("any", "kind", ["d'água", "a\\b"])
    assert rows_of(check.failures(df)) == [("other", 1)]


def test_relationship_check_stores_orphan_counts_by_foreign_key(awkward, warehouse):
    relationship = Relationship("stg_order_items", "order_id", "stg_orders")
    summary_df = check_relationships(awkward, warehouse, [relationship])
    assert rows_of(summary_df) == [(*relationship, 12, 1, 1)]
    audit_table = warehouse.table(AUDIT, "relationships_stg_order_items_order_id")
    assert rows_of(audit_table.read()) == [("gone", 1)]


def test_grain_check_fails_on_null_and_duplicate_keys(awkward, warehouse):
    summary_df = check_grain(awkward, warehouse, {"stg_sellers": "seller_id"})
    assert rows_of(summary_df) == [("stg_sellers", 7, 1, 5, 1, "fail")]
    audit_table = warehouse.table(AUDIT, "grain_stg_sellers_seller_id")
    assert rows_of(audit_table.read()) == [(None, 1), ("s2", 2)]


def test_negative_and_null_kpis_fail_different_checks(spark, warehouse):
    kpis_df = create_summary_df(
        spark,
        [(2, Decimal("-3.00"), None, -1.5)],
        "total_orders bigint, gmv decimal(28,2), total_freight_revenue decimal(28,2),"
        " avg_ticket double",
    )
    assert rows_of(check_kpis(kpis_df, warehouse).filter("status = 'fail'")) == [
        ("avg_ticket", "non_negative", -1.5, "fail"),
        ("gmv", "non_negative", -3.0, "fail"),
        ("total_freight_revenue", "not_null", None, "fail"),
    ]
    assert warehouse.table(AUDIT, "non_negative_sales_kpis_gmv").current().rows == 1
