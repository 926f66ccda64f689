"""Create a Spark session and run jobs in it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A build generates several hundred classes, which would thrash the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 10


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool so that small ones don't leave executors idle.

    Waits for all jobs to finish before raising the first error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's status rows and a DDL schema.

    Converting via Arrow produces a local relation, which is read without starting Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
