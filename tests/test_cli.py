"""End-to-end CLI tests, from CSV ingestion to live tables."""

from pathlib import Path

import pytest

from tallyhouse.cli import ExitCode, main
from tallyhouse.plans.build import FACTS
from tallyhouse.quality.audits import AUDITS
from tallyhouse.quality.runner import count_last_failed_checks
from tallyhouse.sources.warehouse import ANALYTICS, AUDIT, MARTS
from tallyhouse.streaming.orders import OrderStatus
from tests.support import assert_matches_definition, rows_of, write_files

EXTRACTS = {
    "raw_orders_dataset.csv": "h\no1,c1,shipped,2017-01-01,,,,\n",
    "raw_customers_dataset.csv": "h\nc1,ana,01000,city,AA\n",
}


@pytest.fixture
def run(warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.folder, *options]
    )


def test_load_publish_consume_and_query_end_to_end(run, warehouse, tmp_path, capsys):
    extracts = write_files(tmp_path / "day", EXTRACTS)
    topic = str(tmp_path / "topic")
    assert (
        run("daily", "--extracts", extracts, "--run-date", "2019-03-04", "--register")
        == ExitCode.OK
    )
    assert rows_of(warehouse.spark.table("marts.rpt_order_status")) == [("shipped", 1)]
    assert run("publish", "--topic", topic) == ExitCode.OK
    assert run("consume", "--topic", topic, "--once") == ExitCode.OK
    assert run("live", "order_status", "--topic", topic, "--once") == ExitCode.OK
    assert run("check") == ExitCode.OK
    assert rows_of(OrderStatus(warehouse).read()) == [
        ("o1", "shipped", "delivered", "updated")
    ]

    statement = """SELECT customer_state || count(*) || outcome FROM staging.stg_order_events
                   JOIN live_order_status USING (order_id)
                   JOIN marts.dim_customers ON customer_sk = customer_id
                   GROUP BY customer_state, outcome"""
    assert run("sql", statement) == ExitCode.OK
    assert "AA3updated" in capsys.readouterr().out

    partition = warehouse.source("landed_events").first().kafka_partition
    expected_by_report = {
        "lag": f"|{partition}|2|2|0|NULL|",
        "lineage": "|confirmed|",
        "reconciliation": "|o1|3|",
    }
    for report, expected in expected_by_report.items():
        assert run("monitor", report, "--topic", topic) == ExitCode.OK
        assert expected in capsys.readouterr().out.replace(" ", "")


def test_exit_codes_distinguish_load_and_check_failures(
    run, awkward_data, tmp_path, capsys
):
    extracts = write_files(tmp_path / "day", {"raw_orders_dataset.csv": "h\n"})
    assert (
        run("load", "--extracts", extracts, "--run-date", "2019-03-04")
        == ExitCode.LOAD_FAILED
    )
    assert run("check", "--sources", awkward_data) == ExitCode.CHECK_FAILED
    assert "FAIL chronology_stg_orders_order_approved_at: 1" in capsys.readouterr().out


def test_warehouse_query_reads_materialized_tables(
    run, warehouse, awkward_data, tmp_path
):
    # This warehouse has no raw layer, so the fact table cannot be recomputed.
    run(
        "build",
        "--sources",
        awkward_data,
        "--run-date",
        "2019-03-04",
        "--only",
        "fct_order_items",
    )
    output = str(tmp_path / "result")
    assert (
        main(["query", "sales_kpis", "--data", warehouse.folder, "--output", output])
        == ExitCode.OK
    )
    assert_matches_definition(
        warehouse.spark.read.parquet(output), "sales_kpis", awkward_data
    )


def test_rebuild_updates_status_and_leaves_old_folder_unused(
    run, warehouse, awkward_data, capsys
):
    build_args = ["--sources", awkward_data, "--only", "dim_date"]
    run("build", *build_args, "--run-date", "2019-03-04")
    (old_folder,) = warehouse.table(MARTS, "dim_date").current_folders()
    run(
        "build",
        *build_args,
        "--run-date",
        "2019-03-05",
        "--calendar",
        "2020-01-01",
        "2020-12-31",
    )

    run("unused")
    assert capsys.readouterr().out.splitlines() == [old_folder]
    assert Path(old_folder.removeprefix("file:")).exists()
    run("status")
    assert "|dim_date|2019-03-05|366|" in capsys.readouterr().out.replace(" ", "")


def test_queries_are_listed_with_one_line_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert "stg_product_category: The English names of product categories." in lines
    assert all(": " in line and line.endswith(".") for line in lines)


def test_non_staging_audits_do_not_affect_daily_results(
    run, warehouse, awkward_data, capsys
):
    audits = [name for name in AUDITS if name != "staging"]
    assert (
        run("check", "--sources", awkward_data, "--audits", *audits)
        == ExitCode.CHECK_FAILED
    )
    assert {
        "FAIL expression_stg_reviews_review_score: 1",
        "FAIL unreadable_raw_orders: 2",
        "FAIL relationships_stg_order_items_order_id: 1",
        "FAIL grain_dim_sellers_seller_sk: 1",
    } <= set(capsys.readouterr().out.splitlines())
    assert warehouse.table(AUDIT, "non_negative_sales_kpis_gmv").current().rows == 0
    assert count_last_failed_checks(warehouse) is None


def test_saved_model_scores_new_data(
    run, warehouse, small_data, awkward_data, tmp_path
):
    model_args = ["cancel_risk", "--model-folder", str(tmp_path / "model")]
    assert run("train", *model_args, "--sources", small_data) == ExitCode.OK
    assert (
        run("score", *model_args, "--sources", awkward_data, "--cutoff", "2018-01-01")
        == ExitCode.OK
    )
    scores_df = warehouse.table(ANALYTICS, "cancel_risk_scores").read()
    assert rows_of(scores_df.filter("cancel_risk BETWEEN 0 AND 1"), "order_id") == [
        ("o10",),
        ("o3",),
    ]


def test_refresh_materializes_queries_as_sql_tables(run, warehouse, awkward_data):
    run(
        "build", "--sources", awkward_data, "--run-date", "2019-03-04", "--only", *FACTS
    )
    assert run("refresh", "payment_mix", "sales_kpis") == ExitCode.OK
    assert run("sql", "--sources", awkward_data, "--prefix", "cli_") == ExitCode.OK
    for name in ("payment_mix", "sales_kpis"):
        materialized_df = warehouse.spark.table(f"cli_analytics.{name}")
        assert_matches_definition(materialized_df, name, awkward_data)
