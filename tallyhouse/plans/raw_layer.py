"""Inspect the raw layer's current contents and the changes made by each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.unions import union_all
from tallyhouse.plans.load import LoadStatus
from tallyhouse.session import run_concurrently, create_summary_df
from tallyhouse.sources.table import Table, Version
from tallyhouse.sources.warehouse import RAW, Warehouse


def read_raw_records(warehouse: Warehouse) -> DataFrame:
    """Return every raw record as an array of fields, with its table name and load date."""
    return union_all(
        _read_version_records(name, table, table.current()).drop("version")
        for name, table in warehouse.tables(RAW).items()
    )


def get_source_history(load_log_df: DataFrame) -> DataFrame:
    """Return the target table, status and resulting table state for each load of each source."""
    window = Window.partitionBy("table_name").orderBy("logged_at", "run_date")
    successful_load = F.when(
        F.col("status") == LoadStatus.LOADED.value, F.struct("row_count", "run_date")
    )
    has_table = f"status != '{LoadStatus.UNKNOWN_TABLE}'"
    return load_log_df.withColumn(
        "stored", F.last(successful_load, ignorenulls=True).over(window)
    ).selectExpr(
        "run_date",
        "explode(source_names) AS source_name",
        f"if({has_table}, table_name, NULL) AS table_name",
        "status",
        f"if({has_table}, coalesce(stored.row_count, 0), NULL) AS stored_rows",
        "stored.run_date AS loaded_on",
    )


def count_load_changes(warehouse: Warehouse) -> DataFrame:
    """Count the added, removed and unchanged records for each successful load.

    The source provides only full extracts with no reliable key, so loads are compared as multisets
    of whole records. A record whose count goes from one to three is two added and one unchanged.
    """
    spark = warehouse.spark
    versions = [
        (name, table, version)
        for name, table in warehouse.tables(RAW).items()
        for version in table.history()
    ]
    run_dates = {(name, v.number): v.notes.get("run_date") for name, _, v in versions}
    loads_df = create_summary_df(
        spark,
        [
            (name, n, day, run_dates.get((name, n - 1)))
            for (name, n), day in run_dates.items()
        ],
        "table_name string, load int, run_date string, previous_run_date string",
    ).filter("run_date IS NOT NULL")

    # Read each record once, then explode it into the comparisons for its own load and the next.
    records_df = union_all(
        run_concurrently(spark, lambda args: _read_version_records(*args), versions)
    )
    exploded_df = records_df.withColumn(
        "load", F.explode(F.expr("array(version, version + 1)"))
    )
    load_columns = ["table_name", "run_date", "previous_run_date"]
    return (
        exploded_df.join(loads_df, ["table_name", "load"])
        .groupBy(*load_columns, "field_values")
        .agg(
            F.expr("count_if(version = load) AS now"),
            F.expr("count_if(version < load) AS before"),
        )
        .groupBy(*load_columns)
        .agg(
            F.expr("sum(greatest(now - before, 0)) AS added_rows"),
            F.expr("sum(greatest(before - now, 0)) AS removed_rows"),
            F.expr("sum(least(now, before)) AS unchanged_rows"),
        )
        .withColumns(
            {column: F.to_date(column) for column in ("run_date", "previous_run_date")}
        )
    )


def _read_version_records(table_name: str, table: Table, version: Version) -> DataFrame:
    return table.read(version).select(
        F.lit(table_name).alias("table_name"),
        F.lit(version.number).alias("version"),
        F.lit(version.notes.get("run_date")).cast("date").alias("loaded_on"),
        F.expr("array(*) AS field_values"),
    )
