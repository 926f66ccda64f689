"""Expose the warehouse as SQL views, e.g. ``SELECT * FROM marts.fct_orders``.

Each namespace becomes a database in the Spark catalog, and each table or model becomes a view. A
view points to one table version and is updated whenever a new version is published. Views therefore
only need to be registered once, and readers always see current data, never a partial write.
``prefix`` is prepended to database names so that multiple warehouses can share a catalog.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tallyhouse.models.intermediate import INTERMEDIATE_MODELS
from tallyhouse.models.staging import STAGING_MODELS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import RAW_SCHEMAS, SOURCE_SCHEMAS
from tallyhouse.sources.table import Table, scan_sql
from tallyhouse.sources.warehouse import (
    ANALYTICS,
    AUDIT,
    INTERMEDIATE,
    MARTS,
    RAW,
    STAGING,
    Sources,
    Warehouse,
    get_source_namespace,
)

# A view identifier: (namespace, name).
View = tuple[str, str]


class Catalog:
    """Manages the Spark catalog views for one warehouse."""

    def __init__(self, warehouse: Warehouse, prefix: str = "") -> None:
        self.warehouse = warehouse
        self.prefix = prefix

    def register_all(self, sources: Sources | None = None) -> None:
        """Create or refresh every view. ``sources`` defaults to the warehouse's own raw layer."""
        self.register_tables([RAW, MARTS, ANALYTICS, AUDIT])
        self.register_models(sources or self.warehouse)

    def register_models(self, sources: Sources) -> None:
        """Create views for the source tables and the staging and intermediate models."""
        source_names = list(RAW_SCHEMAS)
        if sources.has("landed_events"):
            source_names.append("landed_events")
        views = [(get_source_namespace(name), name) for name in source_names]
        if isinstance(sources, Warehouse):
            self._show_tables({view: sources.table(*view) for view in views})
        else:
            scan_queries = [
                scan_sql(sources.source_paths(name), SOURCE_SCHEMAS[name])
                for name in source_names
            ]
            self._create_views(dict(zip(views, scan_queries, strict=True)))
        self._create_views(
            {
                (STAGING, name): f"SELECT {', '.join(spec.select_list())}"
                f" FROM {self.view_name(get_source_namespace(spec.source), spec.source)}"
                for name, spec in STAGING_MODELS.items()
                if spec.source in source_names
            }
        )
        staging_views = {name: self.view_name(STAGING, name) for name in STAGING_MODELS}
        self._create_views(
            {
                (INTERMEDIATE, name): query.format(**staging_views)
                for name, query in INTERMEDIATE_MODELS.items()
            }
        )

    def register_tables(self, namespaces: Iterable[str]) -> None:
        """Create a view for each table in the given namespaces."""
        self._show_tables(
            {
                (namespace, name): table
                for namespace in namespaces
                for name, table in self.warehouse.tables(namespace).items()
            }
        )

    def view_name(self, namespace: str, name: str) -> str:
        """Return the quoted, database-qualified view name for a table or model."""
        return f"`{self.prefix}{namespace}`.`{name}`"

    def model_views(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each staging and intermediate view, keyed by model name."""
        layers = {STAGING: STAGING_MODELS, INTERMEDIATE: INTERMEDIATE_MODELS}
        views = {
            name: self.view_name(layer, name)
            for layer in layers
            for name in layers[layer]
        }
        spark = self.warehouse.spark
        return dict(
            zip(
                views, run_concurrently(spark, spark.table, views.values()), strict=True
            )
        )

    def _show_tables(self, tables: Mapping[View, Table]) -> None:
        self._create_databases(tables)
        run_concurrently(
            self.warehouse.spark,
            lambda v: tables[v].show_as(self.view_name(*v)),
            tables,
        )

    def _create_views(self, queries: Mapping[View, str]) -> None:
        self._create_databases(queries)
        statements = [
            f"CREATE OR REPLACE VIEW {self.view_name(*view)} AS {query}"
            for view, query in queries.items()
        ]
        run_concurrently(self.warehouse.spark, self.warehouse.spark.sql, statements)

    def _create_databases(self, views: Iterable[View]) -> None:
        for namespace in {namespace for namespace, _ in views}:
            # Dropping a database deletes its location, so keep it separate from the table data.
            location = f"{self.warehouse.folder}/_catalog/{namespace}"
            self.warehouse.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{namespace}` LOCATION '{location}'"
            )
