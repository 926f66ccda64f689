"""Tests for extract loading and the daily batch job."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans import queries
from tallyhouse.plans.build import MART_TABLES
from tallyhouse.plans.daily import get_mart_status, run_daily_batch
from tallyhouse.plans.load import load_delivery, read_load_log
from tallyhouse.session import create_summary_df
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.deliveries import (
    MAX_WHOLE_FILE_BYTES,
    SourceConfig,
    find_extracts,
)
from tallyhouse.sources.schemas import ARCHIVED_FILES_SCHEMA, RAW_SCHEMAS
from tallyhouse.sources.warehouse import AUDIT, MARTS, RAW
from tallyhouse.sql_definitions import build_sql_definition
from tests.support import sort_rows, rows_of, run_sql, write_files, write_sources

MONDAY = date(2019, 3, 4)
TUESDAY = date(2019, 3, 5)
WEDNESDAY = date(2019, 3, 6)
SELLERS_FILE = "raw_sellers_dataset.csv"
VALID_DAILY_EXTRACTS = {
    "raw_orders_dataset.csv": "h\no1,c1,odd,2017-01-01,,,,\n",
    "raw_customers_dataset.csv": "h\nc1,ana,01000,city,AA\n",
}


def test_table_loads_are_independent_and_logged(warehouse, tmp_path):
    monday_files = {
        SELLERS_FILE: "h\ns1,1,a,AA\n",
        "raw_category_translation.csv": "h\nold,old\n",
    }
    tuesday_files = {
        f"{SELLERS_FILE}/a": "h\ns2,2,b,BB\n",
        f"{SELLERS_FILE}/b": "h\ntoo,short\n",
        "raw_category_translation.csv": "h\nnew,new\n",
        "raw_products_dataset.csv": "only a header\n",
        "raw_coupons_dataset.csv": "h\n1\n",
        "raw_orders_dataset.csv.tmp": "unfinished",
    }
    load_delivery(warehouse, write_files(tmp_path / "1", monday_files), MONDAY)
    load_delivery(warehouse, write_files(tmp_path / "2", tuesday_files), TUESDAY)

    assert set(warehouse.tables(RAW)) == set(RAW_SCHEMAS)
    assert rows_of(warehouse.source("raw_sellers")) == [("s1", "1", "a", "AA")]
    assert rows_of(warehouse.source("raw_category_translation")) == [("new", "new")]
    assert not warehouse.table(RAW, "raw_sellers").unused_folders()
    log_df = read_load_log(warehouse).filter(
        f"run_date = '{TUESDAY}' AND logged_at IS NOT NULL"
    )
    assert rows_of(log_df, "table_name", "files", "status", "row_count", "error") == [
        ("raw_category_translation", 1, "loaded", 1, None),
        ("raw_coupons", 1, "unknown_table", 0, "no raw table has this name"),
        ("raw_products", 1, "empty", 0, "no file has a data record"),
        ("raw_sellers", 2, "malformed", 0, "1 record(s) don't have 4 fields"),
    ]


def test_multi_split_file_loads_unless_it_has_stray_quotes(warehouse, tmp_path):
    line = f"s1,1,{'a' * 1000},AA\n"
    count = MAX_WHOLE_FILE_BYTES // len(line) + 1
    valid_files = {SELLERS_FILE: f'h\n{line * count}s2,2,"two\nlines",BB\n'}
    malformed_files = {
        SELLERS_FILE: f'h\ns0,0,5" disk,AA\n{line * count}s2,2,3" disk,BB\n'
    }
    (loaded,) = load_delivery(
        warehouse, write_files(tmp_path / "1", valid_files), MONDAY
    )
    (rejected,) = load_delivery(
        warehouse, write_files(tmp_path / "2", malformed_files), TUESDAY
    )
    assert (loaded.status, loaded.row_count, rejected.status) == (
        "loaded",
        count + 1,
        "malformed",
    )
    last_seller_df = warehouse.source("raw_sellers").filter("seller_id != 's1'")
    assert rows_of(last_seller_df) == [("s2", "2", "two\nlines", "BB")]


def test_source_config_adds_tables_and_aliases(spark, warehouse, tmp_path):
    source_config = SourceConfig(
        {"raw_coupons": ["code", "order"]}, {"vouchers": "raw_coupons"}
    )
    files = {"vouchers_dataset.csv": "h\nA,1\n", "raw_coupons.csv": "h\nB,2\n"}
    (load,) = load_delivery(
        warehouse, write_files(tmp_path / "1", files), MONDAY, source_config
    )
    assert load.source_names == ("raw_coupons", "vouchers")
    assert rows_of(warehouse.table(RAW, "raw_coupons").read()) == [
        ("A", "1"),
        ("B", "2"),
    ]
    changes_df = queries.extract_change_summary(spark, warehouse.folder)
    assert rows_of(changes_df) == [("raw_coupons", MONDAY, None, 2, 0, 0)]


@pytest.mark.parametrize(
    "declared",
    [
        {"names": {"a": "raw_b"}},
        {"tables": {"../b": ["c"]}},
        {"tables": {"raw_orders": ["c"]}},
    ],
)
def test_invalid_source_config_is_rejected(declared):
    with pytest.raises(ValueError):
        SourceConfig(**declared)


def test_file_deleted_after_listing_fails_only_its_own_load(
    warehouse, tmp_path, monkeypatch
):
    folder = write_files(
        tmp_path / "day", VALID_DAILY_EXTRACTS | {SELLERS_FILE: "h\ns1,1,a,AA\n"}
    )

    def find_extracts_then_delete_file(*args):
        extracts = find_extracts(*args)
        Path(folder, SELLERS_FILE).unlink()
        return extracts

    monkeypatch.setattr(
        "tallyhouse.plans.load.find_extracts", find_extracts_then_delete_file
    )
    loads = load_delivery(warehouse, folder, MONDAY)
    assert [load.status for load in loads] == ["loaded", "loaded", "error"]
    assert SELLERS_FILE in loads[2].error


def test_build_is_skipped_on_load_failure_but_not_on_check_failure(
    spark, warehouse, tmp_path
):
    valid_folder = write_files(tmp_path / "good", VALID_DAILY_EXTRACTS)
    invalid_folder = write_files(tmp_path / "bad", {SELLERS_FILE: "h\n"})

    assert not run_daily_batch(spark, invalid_folder, warehouse.folder, MONDAY).built
    assert rows_of(get_mart_status(warehouse)) == sort_rows(
        (t, None, None, None) for t in MART_TABLES
    )

    run = run_daily_batch(spark, valid_folder, warehouse.folder, TUESDAY)
    status = rows_of(get_mart_status(warehouse))
    assert (run.built, len(run.checks)) == (True, 30)
    assert ("mart_orders", TUESDAY, 1, 1) in status
    audit_table = warehouse.table(AUDIT, "accepted_values_stg_orders_order_status")
    assert rows_of(audit_table.read()) == [("odd", 1)]

    orders = rows_of(warehouse.table(MARTS, "fct_orders").read())
    run_daily_batch(spark, valid_folder, warehouse.folder, TUESDAY)
    run_daily_batch(spark, invalid_folder, warehouse.folder, WEDNESDAY)
    assert rows_of(get_mart_status(warehouse)) == status
    assert rows_of(warehouse.table(MARTS, "fct_orders").read()) == orders


def test_backfill_matches_daily_replay_in_sql(spark, medium_data, tmp_path):
    def query_rows(folder, name):
        return run_sql(folder, build_sql_definition(name))[1]

    loads = query_rows(medium_data, "raw_extract_load")
    records = query_rows(medium_data, "delivered_records")
    raw_tables, mart_status, expected = (
        {},
        dict.fromkeys(MART_TABLES, (None, None, None)),
        [],
    )
    for day in sorted({load[0] for load in loads}):
        statuses = {
            name: status for run_date, name, _, status, _ in loads if run_date == day
        }
        for name in (name for name, status in statuses.items() if status == "loaded"):
            raw_tables[name] = [
                fields for *load_key, fields in records if load_key == [day, name]
            ]
        if set(statuses.values()) == {"loaded"}:
            folder = write_sources(tmp_path / str(day), **raw_tables)
            num_failed = sum(
                row[-1] == "fail" for row in query_rows(folder, "quality_check_run")
            )
            built_tables = query_rows(folder, "warehouse_build")
            mart_status = {
                name: (day, num_rows, num_failed) for name, num_rows, _ in built_tables
            }
        expected += [(day, name, *state) for name, state in mart_status.items()]

    assert rows_of(queries.daily_batch_run(spark, medium_data)) == sort_rows(expected)


def test_restore_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    # The second file name simulates a path traversal attack.
    files = [
        (1, MONDAY, "a.csv.gz", "﻿é\r\nno line end"),
        (2, TUESDAY, "../../../b.csv", ""),
    ]
    target = tmp_path / "restored 100%"
    folders = restore_deliveries(
        create_summary_df(spark, files, ARCHIVED_FILES_SCHEMA.toDDL()), str(target)
    )
    assert list(folders) == [MONDAY, TUESDAY]
    restored_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {path: path.read_bytes().decode() for path in restored_paths} == {
        Path(folders[MONDAY], "a.csv.gz/1"): files[0][3],
        Path(folders[TUESDAY], "b.csv/2"): "",
    }
