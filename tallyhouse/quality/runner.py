"""Run data-quality checks and store each check's failures in its own audit table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.models.graph import Models
from tallyhouse.operators.unions import union_all
from tallyhouse.quality.checks import Check, RowCheck
from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"
RESULT_COLUMNS = "check_kind string, model string, column_name string, failures bigint, status string"


@dataclass(frozen=True)
class CheckResult:
    """A check and the number of rows or values that failed it."""

    check: Check
    failures: int

    @property
    def status(self) -> str:
        """Either ``pass`` or ``fail``."""
        return get_check_status(self.failures)


def get_check_status(failure_count: int) -> str:
    """Return ``fail`` if there are any failures, otherwise ``pass``."""
    return "fail" if failure_count else "pass"


def run_checks(
    models: Models,
    warehouse: Warehouse,
    checks: Iterable[Check],
    results_table: str = CHECK_RESULTS,
) -> list[CheckResult]:
    """Run the checks, overwriting their audit tables and the summary in ``results_table``.

    A failing check doesn't raise or modify the checked data; the caller decides how to handle it.
    """
    checks_by_model: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_model.setdefault(check.model, []).append(check)
    results_per_model = run_concurrently(
        warehouse.spark,
        lambda name: audit_model(models[name], warehouse, checks_by_model[name]),
        checks_by_model,
    )
    results = [
        result for model_results in results_per_model for result in model_results
    ]

    rows = [
        (r.check.kind, r.check.model, r.check.column, r.failures, r.status)
        for r in results
    ]
    failed_checks = sum(result.failures > 0 for result in results)
    summary_df = create_summary_df(warehouse.spark, rows, RESULT_COLUMNS).coalesce(1)
    warehouse.table(AUDIT, results_table).replace(
        summary_df, failed_checks=failed_checks
    )
    logger.info("%d of %d checks failed", failed_checks, len(results))
    return results


def audit_model(
    model_df: DataFrame, warehouse: Warehouse, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run a model's checks in a single write, sharing one scan across its row-level checks.

    Failures are written partitioned by check, and each partition then becomes that check's
    audit table. A passing check gets an empty table.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    aggregate_failures = {
        check: check.failures(model_df) for check in checks if check not in row_checks
    }
    failure_dfs = [
        df.selectExpr("*", f"'{c.name}' AS check_name")
        for c, df in aggregate_failures.items()
    ]
    if row_checks:
        failure_dfs.append(_find_failing_rows(model_df, row_checks))

    temp_dir = warehouse.files.new_folder(f"{warehouse.folder}/{AUDIT}", "_findings")
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if(check_name = '{c.name}') AS {c.name}") for c in checks
    ]
    rebalanced_df = (
        union_all(failure_dfs)
        .hint("rebalance", "check_name")
        .observe(observation, *count_exprs)
    )
    write_parquet(rebalanced_df, temp_dir, partition_by="check_name")

    failure_counts = observation.get
    for check in checks:
        table = warehouse.table(AUDIT, check.name)
        count = failure_counts[check.name]
        parts = (
            [table.adopt_part(f"{temp_dir}/check_name={check.name}", count)]
            if count
            else []
        )
        table.publish(aggregate_failures.get(check, model_df).schema, parts, {})
    warehouse.files.discard(temp_dir)
    return [CheckResult(check, failure_counts[check.name]) for check in checks]


def read_check_failures(warehouse: Warehouse, check: Check) -> DataFrame:
    """Read the failures from a check's last run."""
    return warehouse.table(AUDIT, check.name).read()


def read_check_results(warehouse: Warehouse) -> DataFrame:
    """Read the result of each check in the last run."""
    return warehouse.table(AUDIT, CHECK_RESULTS).read()


def count_last_failed_checks(warehouse: Warehouse) -> int | None:
    """Return the number of failed checks in the last run, or ``None`` if checks have never run."""
    table = warehouse.table(AUDIT, CHECK_RESULTS)
    return table.current().notes["failed_checks"] if table.exists() else None


def _find_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per check it fails, tagged with ``check_name``."""
    name_exprs = ", ".join(
        f"if({check.fails_when}, '{check.name}', NULL)" for check in checks
    )
    return (
        df.filter(" OR ".join(f"({check.fails_when})" for check in checks))
        .selectExpr("*", f"explode(array({name_exprs})) AS check_name")
        .filter("check_name IS NOT NULL")
    )
