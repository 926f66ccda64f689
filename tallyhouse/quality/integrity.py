"""Check the foreign and primary key constraints that Parquet tables can't enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.models.graph import Models
from tallyhouse.quality.runner import get_check_status
from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import AUDIT, Warehouse


class Relationship(NamedTuple):
    """A foreign key: every non-null ``column`` value in ``child`` must also exist in ``parent``."""

    child: str
    column: str
    parent: str

    @property
    def audit_table(self) -> str:
        """The name of the table that holds the orphaned keys."""
        return f"relationships_{self.child}_{self.column}"


RELATIONSHIPS = (
    Relationship("fct_order_items", "customer_sk", "dim_customers"),
    Relationship("fct_order_items", "seller_sk", "dim_sellers"),
    Relationship("stg_orders", "customer_id", "stg_customers"),
    Relationship("stg_order_items", "order_id", "stg_orders"),
    Relationship("stg_order_items", "product_id", "stg_products"),
    Relationship("stg_order_items", "seller_id", "stg_sellers"),
    Relationship("stg_order_payments", "order_id", "stg_orders"),
    Relationship("stg_reviews", "order_id", "stg_orders"),
)

GRAIN_KEYS = {
    "dim_customers": "customer_sk",
    "dim_products": "product_sk",
    "dim_sellers": "seller_sk",
    "dim_geolocations": "geolocation_sk",
    "dim_reviews": "review_sk",
    "fct_orders": "order_sk",
    "fct_order_items": "order_item_sk",
    "fct_order_payments": "order_payment_sk",
}


def check_relationships(
    models: Models,
    warehouse: Warehouse,
    relationships: Iterable[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Count each relationship's orphans, and store the orphaned keys with their row counts.

    Child and parent are unioned and grouped by key instead of joined. This needs only one shuffle,
    and partial aggregation reduces a skewed key to one row per task beforehand.
    """

    def check_relationship(relationship: Relationship) -> tuple:
        child, column, parent = relationship
        key_counts_df = (
            models[child]
            .selectExpr(column, "true AS is_child")
            .unionByName(models[parent].selectExpr(column, "false AS is_child"))
            .groupBy(column)
            .agg(
                F.expr(f"count_if(is_child AND {column} IS NOT NULL) AS n_records"),
                F.expr(f"every(is_child AND {column} IS NOT NULL) AS fails"),
            )
        )
        table = warehouse.table(AUDIT, relationship.audit_table)
        metric_exprs = [
            "sum(n_records)",
            "sum(if(fails, n_records, 0))",
            "count_if(fails)",
        ]
        return *relationship, *_store_failures(key_counts_df, table, metric_exprs)

    return create_summary_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, check_relationship, relationships),
        "child_model string, column_name string, parent_model string,"
        " checked_rows bigint, orphan_rows bigint, orphan_values bigint",
    )


def check_grain(
    models: Models, warehouse: Warehouse, grain_keys: Mapping[str, str] = GRAIN_KEYS
) -> DataFrame:
    """Check that each table has one row per key, and store the null and duplicate keys."""

    def check_model_grain(model: str) -> tuple:
        key = grain_keys[model]
        key_counts_df = (
            models[model]
            .groupBy(key)
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr(f"{key} IS NULL OR count(*) > 1 AS fails"),
            )
        )
        row_count, null_keys, distinct_keys, duplicate_keys = _store_failures(
            key_counts_df,
            warehouse.table(AUDIT, get_grain_audit_table_name(model, key)),
            [
                "sum(n_records)",
                f"sum(if({key} IS NULL, n_records, 0))",
                f"count({key})",
                f"count_if({key} IS NOT NULL AND fails)",
            ],
        )
        status = get_check_status(null_keys + duplicate_keys)
        return model, row_count, null_keys, distinct_keys, duplicate_keys, status

    return create_summary_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, check_model_grain, grain_keys),
        "model string, row_count bigint, null_keys bigint, distinct_keys bigint,"
        " repeated_keys bigint, status string",
    )


def get_grain_audit_table_name(model: str, key: str) -> str:
    """Return the name of the table that holds a model's null and duplicate keys."""
    return f"grain_{model}_{key}"


def _store_failures(df: DataFrame, table: Table, metric_exprs: list[str]) -> list[int]:
    """Write the rows flagged ``fails`` and compute ``metric_exprs`` over all rows in one pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[F.expr(f"{sql} AS t{i}") for i, sql in enumerate(metric_exprs)]
    )
    table.replace(observed_df.filter("fails").drop("fails"))
    metrics = observation.get
    return [metrics[f"t{i}"] or 0 for i in range(len(metric_exprs))]
