"""Registry of all queries in the library, keyed by name.

A query is a public function in a package's ``queries`` module. It takes a SparkSession and a data
folder (a warehouse or a folder of Parquet source tables), and never writes to that folder.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.learning import queries as learning
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, models, quality, analytics, streaming, learning)
    for name, function in vars(module).items()
    if isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
