"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place empties it first, so a failed job loses the old data and a
running job exposes partial results. Instead, Spark always writes to a new folder (a *part*), and a
small numbered JSON manifest (a *version*) then lists the parts that make up the table::

    <table>/_versions/0000000002.json
    <table>/part-<id>/*.parquet

Readers use the latest version. Publishing deletes nothing, so a reader that started on an
earlier version can finish; :meth:`Table.unused_folders` lists what may be expired. A table supports
only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import time
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import to_sql_literals
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.parquet import write_parquet


class MissingTableError(LookupError):
    """Raised when a required table or column doesn't exist."""


def empty_relation_sql(schema: StructType) -> str:
    """Return a query that produces an empty result with the given schema."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {', '.join(nulls)} LIMIT 0"


def scan_sql(paths: Sequence[str], schema: StructType) -> str:
    """Return a query that reads the given columns from Parquet files, folders or globs."""
    columns = ", ".join(f"`{name}`" for name in schema.names)
    scans = [f"SELECT {columns} FROM parquet.`{path}`" for path in paths]
    return " UNION ALL ".join(scans) or empty_relation_sql(schema)


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files inside a table. ``writer`` is the stream that wrote it, if any."""

    name: str
    rows: int
    writer: str | None = None


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``notes`` holds job-defined metadata, such as a run date."""

    number: int
    schema: StructType
    parts: tuple[Part, ...]
    notes: Mapping[str, Any]

    @property
    def rows(self) -> int:
        """The total row count across all parts."""
        return sum(part.rows for part in self.parts)


class Table:
    """A versioned table stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.files = FileSystem(spark, folder)
        self._latest_seen: Version | None = None
        self._written: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._latest_number() > 0

    def current(self) -> Version:
        """Return the latest published version."""
        number = self._latest_number()
        if number == 0:
            raise MissingTableError(f"no table has been published in {self.folder}")
        if self._latest_seen is None or self._latest_seen.number != number:
            self._latest_seen = self._load_version(number)
        return self._latest_seen

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [
            self._load_version(number) for number in range(1, self._latest_number() + 1)
        ]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given or current version as a snapshot, unaffected by later commits."""
        version = version or self.current()
        return self.read_parts(version.parts, version.schema)

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts, whether or not they are published."""
        if not parts:
            return self.spark.sql(empty_relation_sql(schema))
        return self.spark.read.schema(schema).parquet(*map(self.part_folder, parts))

    def declare(self, schema: StructType | str) -> None:
        """Create an empty table if it doesn't exist. ``schema`` may be a DDL string."""
        if not self.exists():
            self.publish(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                [],
                {},
            )

    def replace(self, rows: DataFrame, **notes: Any) -> Version:
        """Overwrite the table atomically. If the write fails, readers still see the old rows."""
        return self.publish(rows.schema, [self.write_part(rows)], notes)

    def append(self, rows: DataFrame) -> Version:
        """Append rows atomically, creating the table if it doesn't exist."""
        if not self.exists():
            return self.replace(rows)
        base = self.current()
        return self.publish(
            base.schema, [*base.parts, self.write_part(rows)], base.notes, base
        )

    def write_part(self, rows: DataFrame, writer: str | None = None) -> Part:
        """Write rows to a new part, which is not visible to readers until it is published."""
        folder = self.files.new_folder(self.folder, "part")
        observation = Observation()
        write_parquet(rows.observe(observation, F.expr("count(*) AS rows")), folder)
        self._written.add(folder)
        return Part(posixpath.basename(folder), observation.get["rows"], writer)

    def adopt_part(self, folder: str, rows: int) -> Part:
        """Move a complete Parquet folder on the same file system into the table, unpublished."""
        target = self.files.new_folder(self.folder, "part")
        self.files.rename(folder, target)
        return Part(posixpath.basename(target), rows)

    def publish(
        self,
        schema: StructType,
        parts: Sequence[Part],
        notes: Mapping[str, Any],
        base: Version | None = None,
    ) -> Version:
        """Commit a new table version consisting of ``parts``.

        ``base`` is the version the parts were derived from, if any. Raises ``FileExistsError`` if
        another writer has committed since that version.
        """
        number = (base.number if base else self._latest_number()) + 1
        manifest = {
            "schema": schema.jsonValue(),
            "parts": list(map(asdict, parts)),
            "notes": notes,
        }
        self.files.create_text(self._version_file(number), json.dumps(manifest))
        version = self._latest_seen = Version(number, schema, tuple(parts), notes)
        catalog = self.spark.catalog
        for view in self.files.names(f"{self.folder}/_views"):
            if (
                catalog.tableExists(view)
                and catalog.getTable(view).description == self.folder
            ):
                self.spark.sql(f"ALTER VIEW {view} AS {self._scan_sql(version)}")
        return version

    def show_as(self, view: str) -> None:
        """Register a catalog view of the table that is refreshed on every :meth:`publish`.

        The view name is stored with the table, so any job that shares the catalog refreshes it.
        """
        comment = to_sql_literals([self.folder])
        query = self._scan_sql(self.current())
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT {comment} AS {query}")
        with suppress(FileExistsError):
            self.files.create_text(f"{self.folder}/_views/{view}", "")

    def part_folder(self, part: Part) -> str:
        """Return the path of a part."""
        return f"{self.folder}/{part.name}"

    def current_folders(self) -> list[str]:
        """List the current version's part folders, for reading as plain Parquet."""
        return [self.part_folder(part) for part in self.current().parts]

    def unused_folders(self) -> list[str]:
        """List unreferenced part folders from earlier versions and failed or in-progress writes."""
        referenced = {part.name for part in self.current().parts}
        unreferenced = (
            name for name in self.files.names(self.folder) if name not in referenced
        )
        return [f"{self.folder}/{name}" for name in unreferenced]

    def discard_own_leftovers(self, unused_for: timedelta = timedelta()) -> None:
        """Delete parts written by this instance that the current version doesn't reference.

        Parts from other runs are never deleted. ``unused_for`` is a grace period for active readers.
        """
        now = time.monotonic()
        for folder in self._written.difference(self.current_folders()):
            if (
                now - self._unused_since.setdefault(folder, now)
                >= unused_for.total_seconds()
            ):
                self.files.discard(folder)
                self._written.remove(folder)
                del self._unused_since[folder]

    def _scan_sql(self, version: Version) -> str:
        names = ",".join(part.name for part in version.parts)
        return scan_sql([f"{self.folder}/{{{names}}}"] if names else [], version.schema)

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010d}.json"

    def _latest_number(self) -> int:
        # Streams commit too many versions to list. Numbers are contiguous, so use exponential search.
        number = self._latest_seen.number if self._latest_seen else 0
        step = 1
        while step:
            if self.files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _load_version(self, number: int) -> Version:
        manifest = json.loads(self.files.read_text(self._version_file(number)))
        parts = tuple(Part(**part) for part in manifest["parts"])
        return Version(
            number, StructType.fromJson(manifest["schema"]), parts, manifest["notes"]
        )
