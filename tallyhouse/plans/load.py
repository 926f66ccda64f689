"""Load a day's CSV extracts into the raw layer, refreshing each table atomically."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass, replace
from datetime import date
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.csv import parse_records
from tallyhouse.sources.deliveries import (
    DEFAULT_SOURCE_CONFIG,
    Extract,
    SourceConfig,
    find_extracts,
    read_records,
)
from tallyhouse.sources.table import Part, Table
from tallyhouse.sources.warehouse import AUDIT, RAW, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = "load_log"
LOAD_LOG_COLUMNS = (
    "run_date date, table_name string, files bigint, status string, row_count bigint, error string,"
    " source_names array<string>"
)


class LoadStatus(StrEnum):
    """The outcome of a load. Any status other than ``LOADED`` leaves the table unchanged."""

    LOADED = "loaded"
    UNKNOWN_TABLE = "unknown_table"
    MALFORMED = "malformed"
    EMPTY = "empty"
    ERROR = "error"


@dataclass(frozen=True)
class LoadLogEntry:
    """One row of the load log."""

    run_date: date
    table_name: str
    files: int
    status: LoadStatus
    row_count: int = 0
    error: str | None = None
    source_names: tuple[str, ...] = ()

    @property
    def failed(self) -> bool:
        """Whether the load failed, leaving the table unchanged."""
        return self.status != LoadStatus.LOADED


class RejectedExtractError(Exception):
    """Raised when an extract fails validation and must not be published."""

    def __init__(self, status: LoadStatus, reason: str) -> None:
        super().__init__(reason)
        self.status = status


def initialize_raw_layer(
    warehouse: Warehouse, source_config: SourceConfig = DEFAULT_SOURCE_CONFIG
) -> None:
    """Create the raw tables and the load log as empty tables if they don't exist."""
    for name, schema in source_config.schemas.items():
        warehouse.table(RAW, name).declare(schema)
    warehouse.table(AUDIT, LOAD_LOG).declare(
        f"{LOAD_LOG_COLUMNS}, logged_at timestamp_ntz"
    )


def load_delivery(
    warehouse: Warehouse,
    folder: str,
    run_date: date,
    source_config: SourceConfig = DEFAULT_SOURCE_CONFIG,
) -> list[LoadLogEntry]:
    """Overwrite each raw table that has a valid extract in ``folder``, and log every load.

    A failed load doesn't affect the others. Reloading the same folder produces the same raw rows.
    """

    def load_extract(extract: Extract) -> LoadLogEntry:
        schema = source_config.schemas.get(extract.table_name)
        log_entry = _try_load_extract(warehouse, extract, schema, run_date)
        return replace(log_entry, source_names=extract.source_names)

    spark = warehouse.spark
    extracts = find_extracts(spark, folder, source_config)
    initialize_raw_layer(warehouse, source_config)
    log_entries = run_concurrently(spark, load_extract, extracts)
    log_df = create_summary_df(
        spark, map(astuple, log_entries), LOAD_LOG_COLUMNS
    ).coalesce(1)
    warehouse.table(AUDIT, LOAD_LOG).append(
        log_df.withColumn("logged_at", F.localtimestamp())
    )
    return log_entries


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the full load log."""
    return warehouse.table(AUDIT, LOAD_LOG).read()


def _try_load_extract(
    warehouse: Warehouse, extract: Extract, schema: StructType | None, run_date: date
) -> LoadLogEntry:
    name = extract.table_name
    file_count = extract.files
    try:
        row_count = _refresh_raw_table(warehouse, extract, schema, run_date)
    except RejectedExtractError as rejection:
        logger.warning(
            "%s: %s rejected as %s: %s", run_date, name, rejection.status, rejection
        )
        return LoadLogEntry(
            run_date, name, file_count, rejection.status, error=str(rejection)
        )
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.exception("%s: %s could not be loaded", run_date, name)
        return LoadLogEntry(
            run_date, name, file_count, LoadStatus.ERROR, error=str(error)
        )
    logger.info("%s: loaded %d rows into %s", run_date, row_count, name)
    return LoadLogEntry(run_date, name, file_count, LoadStatus.LOADED, row_count)


def _refresh_raw_table(
    warehouse: Warehouse, extract: Extract, schema: StructType | None, run_date: date
) -> int:
    """Overwrite a raw table with an extract if it passes validation, and return the row count."""
    if schema is None:
        raise RejectedExtractError(
            LoadStatus.UNKNOWN_TABLE, "no raw table has this name"
        )
    table = warehouse.table(RAW, extract.table_name)
    try:
        part = _validate_and_write(table, extract, schema.names)
    except RejectedExtractError:
        table.discard_own_leftovers()
        raise
    return table.publish(schema, [part], {"run_date": run_date.isoformat()}).rows


def _validate_and_write(table: Table, extract: Extract, columns: list[str]) -> Part:
    """Parse, validate and write an extract in a single pass."""
    observation = Observation()
    parsed_df = parse_records(
        read_records(table.spark, extract, len(columns)), columns
    ).observe(
        observation,
        F.expr("count_if(field_count IS NULL) AS broken"),
        F.expr(f"count_if(field_count != {len(columns)}) AS misshapen"),
    )
    part = table.write_part(parsed_df.drop("field_count"))

    if quote_errors := observation.get["broken"]:
        reason = f"{quote_errors} record(s) run on from a quote that is stray or never closes"
        raise RejectedExtractError(LoadStatus.MALFORMED, reason)
    if field_count_errors := observation.get["misshapen"]:
        reason = f"{field_count_errors} record(s) don't have {len(columns)} fields"
        raise RejectedExtractError(LoadStatus.MALFORMED, reason)
    if part.rows == 0:
        raise RejectedExtractError(LoadStatus.EMPTY, "no file has a data record")
    return part
