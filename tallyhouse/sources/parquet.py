"""Write Parquet files with shared compression options."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The data is mostly hex IDs, which Snappy can't compress. The fastest Zstandard level nearly halves
# their size at the same speed.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def write_parquet(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not already exist."""
    df.write.options(**PARQUET_OPTIONS).parquet(folder, partitionBy=partition_by)
