"""Warehouse layout and storage backends for source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.schemas import RAW_SCHEMAS, SOURCE_SCHEMAS
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.table import MissingTableError, Table

# Warehouse namespaces. Staging and intermediate contain only views; the rest are stored as folders.
RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
ANALYTICS = "analytics"
AUDIT = "audit"
STREAMING = "streaming"
STORED_NAMESPACES = (RAW, MARTS, ANALYTICS, AUDIT, STREAMING)


def get_source_namespace(name: str) -> str:
    """Return a source table's namespace, raw or streaming, according to its origin."""
    return RAW if name in RAW_SCHEMAS else STREAMING


class Sources(ABC):
    """Base class for accessing source tables: the nine raw tables and the landed events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, str(folder))
        self.folder = self.files.qualified(str(folder))

    @abstractmethod
    def source(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""

    @abstractmethod
    def source_paths(self, name: str) -> list[str]:
        """Return the paths of a source table's Parquet files or folders."""

    @abstractmethod
    def stored_columns(self, name: str) -> list[str] | None:
        """Return a source table's actual column names, or ``None`` if it doesn't exist."""

    def has(self, name: str) -> bool:
        """Return whether a source table exists."""
        return self.stored_columns(name) is not None

    def total_bytes(self, name: str) -> int:
        """Return the stored size of a source table."""
        return sum(map(self.files.total_bytes, self.source_paths(name)))

    def require(self, names: Iterable[str]) -> None:
        """Validate source tables, raising one error that lists all missing tables and columns."""
        errors = [
            error
            for error in run_concurrently(self.spark, self._problem, names)
            if error
        ]
        if errors:
            raise MissingTableError(f"in {self.folder}: {'; '.join(errors)}")

    def _problem(self, name: str) -> str | None:
        actual_columns = self.stored_columns(name)
        if actual_columns is None:
            return f"table {name} is missing"
        missing = [
            column
            for column in SOURCE_SCHEMAS[name].names
            if column not in actual_columns
        ]
        return f"table {name} lacks {', '.join(missing)}" if missing else None


class SourceFolder(Sources):
    """Read-only, externally managed source tables stored as ``<folder>/<name>.parquet``."""

    def source(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            *self.source_paths(name)
        )

    def source_paths(self, name: str) -> list[str]:
        return [f"{self.folder}/{name}.parquet"]

    def stored_columns(self, name: str) -> list[str] | None:
        try:
            return self.spark.read.parquet(*self.source_paths(name)).columns
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise


class Warehouse(Sources):
    """Versioned tables laid out as ``<folder>/<namespace>/<table>``."""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{namespace}/{name}")

    def tables(self, namespace: str) -> dict[str, Table]:
        """Return the published tables in a namespace, keyed by name."""
        names = self.files.names(f"{self.folder}/{namespace}")
        tables = {name: self.table(namespace, name) for name in names}
        return {name: table for name, table in tables.items() if table.exists()}

    def unused_folders(self) -> list[str]:
        """List all tables' unreferenced folders, which can be deleted once no job is using them."""
        return [
            folder
            for namespace in STORED_NAMESPACES
            for table in self.tables(namespace).values()
            for folder in table.unused_folders()
        ]

    def source(self, name: str) -> DataFrame:
        return self._source_table(name).read()

    def source_paths(self, name: str) -> list[str]:
        return self._source_table(name).current_folders()

    def stored_columns(self, name: str) -> list[str] | None:
        table = self._source_table(name)
        return table.current().schema.names if table.exists() else None

    def _source_table(self, name: str) -> Table:
        return self.table(get_source_namespace(name), name)


def open_sources(spark: SparkSession, folder: str) -> Sources:
    """Open a folder as a :class:`Warehouse` or a :class:`SourceFolder`, based on its layout."""
    fs = FileSystem(spark, str(folder))
    is_warehouse = any(
        fs.exists(f"{folder}/{namespace}") for namespace in STORED_NAMESPACES
    )
    return Warehouse(spark, folder) if is_warehouse else SourceFolder(spark, folder)
