"""Write micro-batches to warehouse tables exactly once.

Each table version records the last batch ID per stream, committed atomically with the data.
This makes writes idempotent: a batch that Spark replays after a crash is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import prefilter
from tallyhouse.sources.table import Part, Table, Version

# Merged tables up to this size are fully rewritten on every batch, so they need no merge on read.
ALWAYS_MERGED_ROWS = 200_000

# A stream's appended parts are compacted once there are this many.
MAX_APPENDED_PARTS = 32

# Retention period before a running stream deletes superseded parts. Reads must finish within it.
READER_GRACE = timedelta(hours=6)


@dataclass(frozen=True)
class MicroBatch:
    """The cached ``rows`` of one streaming micro-batch. Only a :meth:`subset` can be empty."""

    rows: DataFrame
    size: int
    stream_id: str
    number: int
    subset_sizes: Mapping[str, int] = field(default_factory=dict)

    def subset(self, condition: str) -> MicroBatch:
        """Filter the batch to one of its job's ``subsets``, using the precomputed row count."""
        size = self.subset_sizes[condition]
        return MicroBatch(
            self.rows.filter(condition), size, self.stream_id, self.number
        )

    def is_in(self, version: Version) -> bool:
        """Return whether this batch is already committed in the given table version."""
        return get_committed_batch_ids(version).get(self.stream_id, -1) >= self.number

    def noted_on(self, version: Version) -> dict[str, Any]:
        """Return a copy of the version's ``notes`` metadata with this batch ID recorded."""
        batch_ids = {**get_committed_batch_ids(version), self.stream_id: self.number}
        return {**version.notes, "batches": batch_ids}


def get_committed_batch_ids(version: Version) -> Mapping[str, int]:
    """Map each stream ID to its last committed batch ID in the given version."""
    return version.notes.get("batches", {})


def append_batch(
    table: Table, batch: MicroBatch, rows: DataFrame, **notes: Any
) -> None:
    """Append a batch's output ``rows``, unless the batch is already committed."""
    base = table.current()
    if not batch.is_in(base):
        part = table.write_part(rows.select(*base.schema.names), batch.stream_id)
        append_part(table, batch, part, **notes)


def append_part(
    table: Table,
    batch: MicroBatch,
    part: Part,
    sorted_by: Sequence[str] = (),
    **notes: Any,
) -> None:
    """Commit the part written by a batch, skipping the commit if there are no rows or notes.

    Compaction sorts by the ``sorted_by`` columns, which enables data skipping for filters on the
    leading column.
    """
    if part.rows or notes:
        base = table.current()
        table.publish(
            base.schema, [*base.parts, part], batch.noted_on(base) | notes, base
        )
        _compact(table, batch.stream_id, sorted_by)
    table.discard_own_leftovers(READER_GRACE)


def insert_if_absent(
    table: Table,
    batch: MicroBatch,
    rows: DataFrame,
    key: Mapping[str, str],
    parts_in_state: Container[str] = (),
) -> None:
    """Insert the ``rows`` whose key is not in the table. Existing rows are never updated.

    ``key`` maps each key column to the SQL expression that derives it from a stored row. The stream
    must emit each key only once and exclude keys found in ``parts_in_state``. Only parts added
    later by other writers then need to be scanned, so the table usually isn't read at all.

    ``batch`` is the subset that ``rows`` derives from. If it is empty, ``rows`` is never evaluated.
    """
    base = table.current()
    if batch.is_in(base) or not batch.size:
        return
    other_writer_parts = [part for part in base.parts if part.writer != batch.stream_id]
    if parts_to_scan := [
        part for part in other_writer_parts if part.name not in parts_in_state
    ]:
        existing_keys = (
            table.read_parts(parts_to_scan, base.schema)
            .selectExpr(*key.values())
            .toDF(*key)
        )
        rows = rows.join(
            prefilter(existing_keys, rows, list(key), batch.size),
            list(key),
            "left_anti",
        )
    append_batch(table, batch, rows)


def merge_batch(
    table: Table,
    batch: MicroBatch,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``rows`` using ``merge_fn``, which reduces any set of rows to one per key.

    Rewriting the whole table on every batch would get slower as it grows. Instead, rows are merged
    only with the most recent small parts, and :func:`read_merged` merges the rest on read.
    """
    base = table.current()
    if batch.is_in(base):
        return
    small_parts = _select_parts_to_compact(base.parts, slack=ALWAYS_MERGED_ROWS)
    merged_df = merge_fn(table.read_parts(small_parts, base.schema).unionByName(rows))
    retained_parts = [part for part in base.parts if part not in small_parts]
    parts = [*retained_parts, table.write_part(merged_df, batch.stream_id)]
    table.publish(base.schema, parts, batch.noted_on(base), base)
    table.discard_own_leftovers(READER_GRACE)


def read_merged(table: Table, merge_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Read a table written by :func:`merge_batch`, returning one row per key."""
    version = table.current()
    df = table.read(version)
    return merge_fn(df) if len(version.parts) > 1 else df


def _compact(table: Table, writer: str, sorted_by: Sequence[str]) -> None:
    """Compact a stream's small parts into one once it has ``MAX_APPENDED_PARTS`` parts."""
    base = table.current()
    writer_parts = [part for part in base.parts if part.writer == writer]
    if len(writer_parts) >= MAX_APPENDED_PARTS and (
        small_parts := _select_parts_to_compact(writer_parts, slack=0)
    ):
        df = table.read_parts(small_parts, base.schema)
        output_df = df.orderBy(*sorted_by) if sorted_by else df.hint("rebalance")
        compacted_part = table.write_part(output_df, writer)
        retained_parts = [part for part in base.parts if part not in small_parts]
        table.publish(base.schema, [*retained_parts, compacted_part], base.notes, base)


def _select_parts_to_compact(parts: Sequence[Part], slack: int) -> Sequence[Part]:
    """Return all parts from the oldest one no larger than its successors combined plus ``slack``.

    A large part is rewritten only when it will double, so a row is rewritten O(log n) times.
    """
    newer_row_count = sum(part.rows for part in parts)
    for start, part in enumerate(parts):
        newer_row_count -= part.rows
        if part.rows <= newer_row_count + slack:
            return parts[start:]
    return []
