"""Helpers that build small inputs and compare results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sql_definitions import build_sql_definition

# Make Spark plan queries on small test data as if it were too large to broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def write_sources(data_dir, **tables):
    """Write all source tables. Short rows are padded with nulls; omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_files(base_dir, files):
    """Write each text verbatim to its relative path under ``base_dir``."""
    Path(base_dir).mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def rows_of(frame, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = frame.select(*columns) if columns else frame
    return sort_rows(selected_df.collect())


def sort_rows(rows):
    """Sort rows, nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def run_sql(data_dir, statement):
    """Run SQL in DuckDB over the source tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_definition(frame, name, data_dir):
    """Assert that a DataFrame's columns and rows match its SQL definition, ignoring row order."""
    columns, expected = run_sql(data_dir, build_sql_definition(name))
    assert frame.columns == columns
    assert_same_rows(frame.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(frame):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(frame):
    """Run a query and return its scan's output row count. Requires one scan and no shuffles."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
