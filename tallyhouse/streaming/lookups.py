"""Enrich micro-batches with values from a cached dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import prefilter, split_join
from tallyhouse.sources.table import Table


class CachedLookup:
    """Caches a table's distinct ``key``/``value`` pairs, reloading when its version changes.

    This picks up a daily rebuild without a restart and avoids reading the table for every batch.
    """

    def __init__(self, table: Table, key: str, value: str) -> None:
        self.table = table
        self.key = key
        self.value = value
        self._cached: dict[int, DataFrame] = {}

    def add_to(self, df: DataFrame, row_count: int) -> DataFrame:
        """Left join the value onto ``df`` (at most ``row_count`` rows). Unmatched keys get null."""
        version = self.table.current()
        if version.number not in self._cached:
            self.release()
            lookup_df = self.table.read(version).select(self.key, self.value).distinct()
            self._cached[version.number] = lookup_df.persist()
        filtered_lookup_df = prefilter(
            self._cached[version.number], df, [self.key], row_count
        )
        return split_join(df, filtered_lookup_df, self.key, "left")

    def release(self) -> None:
        """Unpersist the cached lookup data."""
        while self._cached:
            self._cached.popitem()[1].unpersist()
