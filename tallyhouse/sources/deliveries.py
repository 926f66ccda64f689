"""Discover and read the CSV extracts in a daily delivery folder.

An extract is either a single file such as ``raw_orders_dataset.csv``, or a folder of that name
containing multiple files, each with a header.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.csv import assemble_records_from_lines, split_files_into_records
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.schemas import RAW_SCHEMAS, string_schema

# An extract's name is its source name plus this marker and extension.
EXTRACT_EXTENSION = ".csv"
EXTRACT_MARKER = "_dataset"

IDENTIFIER_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"

# Larger files are split and read by multiple tasks.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Coalesce small files up to either per-task target, to reduce the raw table's file count.
BYTES_PER_TASK = 4 * 1024 * 1024
FILES_PER_TASK = 250


@dataclass(frozen=True)
class SourceConfig:
    """Shop-specific additions to the default sources.

    ``tables`` maps additional raw tables to their columns, all strings. ``names`` maps custom
    source names to target tables; an unmapped source loads into the table of the same name.
    """

    tables: Mapping[str, Sequence[str]] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for table, columns in self.tables.items():
            if table in RAW_SCHEMAS:
                raise ValueError(f"{table} is declared already")
            if not columns or not all(
                re.fullmatch(IDENTIFIER_PATTERN, name) for name in (table, *columns)
            ):
                raise ValueError(
                    f"{table} needs columns, and names of letters, digits and _"
                )
        if undeclared := set(self.names.values()).difference(self.schemas):
            raise ValueError(f"no table is declared as {', '.join(sorted(undeclared))}")

    @property
    def schemas(self) -> dict[str, StructType]:
        """The schemas of all raw tables, keyed by table name."""
        return RAW_SCHEMAS | {
            name: string_schema(*columns) for name, columns in self.tables.items()
        }


DEFAULT_SOURCE_CONFIG = SourceConfig()


@dataclass(frozen=True)
class Extract:
    """The source names, paths, file count and size of the data delivered for one table."""

    table_name: str
    source_names: tuple[str, ...]
    paths: tuple[str, ...]
    files: int
    total_bytes: int


def get_source_name(extract_name: str) -> str:
    """Return an extract's source name, which usually matches its table name."""
    return extract_name.removesuffix(EXTRACT_EXTENSION).replace(EXTRACT_MARKER, "")


def find_extracts(
    spark: SparkSession,
    folder: str,
    source_config: SourceConfig = DEFAULT_SOURCE_CONFIG,
) -> list[Extract]:
    """List all extracts in a folder, including unexpected ones so that none is silently skipped."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there is no delivery in {folder}")
    sources_by_table = defaultdict(dict)
    for name in fs.names(folder, f"*{EXTRACT_EXTENSION}"):
        source = get_source_name(name)
        sources_by_table[source_config.names.get(source, source)][
            f"{folder}/{name}"
        ] = source
    return [
        Extract(
            table_name,
            source_names=tuple(sorted(set(sources_by_path.values()))),
            paths=tuple(sources_by_path),
            files=sum(map(fs.count_files, sources_by_path)),
            total_bytes=sum(map(fs.total_bytes, sources_by_path)),
        )
        for table_name, sources_by_path in sorted(sources_by_table.items())
    ]


def read_records(
    spark: SparkSession,
    extract: Extract,
    field_count: int,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return an extract's data records, reading small files whole and large files in splits."""
    paths = list(extract.paths)
    is_large = f"_metadata.file_size > {max_whole_file_bytes}"
    files_df = spark.read.load(paths, "binaryFile")
    small_files_df = files_df.filter(f"NOT {is_large}").selectExpr(
        "string(content) AS text"
    )
    num_partitions = max(
        1, extract.total_bytes / BYTES_PER_TASK, extract.files / FILES_PER_TASK
    )
    records_df = split_files_into_records(
        small_files_df.coalesce(math.ceil(num_partitions))
    )
    if (
        extract.total_bytes <= max_whole_file_bytes
        or files_df.filter(is_large).isEmpty()
    ):
        return records_df
    lines_df = spark.read.text(paths, lineSep="\n").filter(is_large)
    return records_df.unionByName(assemble_records_from_lines(lines_df, field_count))
