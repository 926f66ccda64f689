"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.parquet import write_parquet


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors.

    An application's paths share a parent folder, which can be deleted after the application ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/tallyhouse-{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual size, so the table is broadcast only if it is below the broadcast threshold.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
