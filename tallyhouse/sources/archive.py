"""Restore archived deliveries to folders so that past run dates can be backfilled."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame

from tallyhouse.sources.filesystem import FileSystem


def restore_deliveries(archive_df: DataFrame, folder: str) -> dict[date, str]:
    """Write every archived file, byte for byte, to ``<folder>/<run_date>/<file_name>/<file_id>``.

    Files are written on the executors with Arrow, because Spark's writers choose their own file
    names. Task retries are idempotent. Returns the folder for each run date, in date order.
    """
    arrow_uri = FileSystem(archive_df.sparkSession, folder).arrow_uri(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(arrow_uri)
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            for run_date, file_id, name, text in zip(*batch.columns, strict=True):
                extract_folder = f"{root}/{run_date}/{name}"
                ensure_dir(extract_folder)
                with fs.open_output_stream(f"{extract_folder}/{file_id}") as file:
                    file.write(text.as_buffer())
            yield batch.select(["run_date"])

    # Use only the basename to prevent path traversal.
    basename = "substring_index(file_name, '/', -1)"
    files_df = archive_df.selectExpr(
        "run_date",
        "file_id",
        f"if({basename} IN ('', '.', '..'), '_', {basename}) AS name",
        "file_text",
    )
    run_dates = files_df.mapInArrow(write_files, "run_date date").distinct().collect()
    return {run_date: f"{folder}/{run_date}" for (run_date,) in sorted(run_dates)}
