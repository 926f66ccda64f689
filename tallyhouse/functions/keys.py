"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both values are part of the hash input, so changing either invalidates persisted keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*values: Column | str) -> Column:
    """Return a deterministic, non-null MD5 hash of the values cast to strings.

    The key depends only on its inputs, so fact tables can compute it without a dimension lookup.
    """
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    string_cols = [
        F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return F.md5(
        string_cols[0]
        if len(string_cols) == 1
        else F.concat_ws(SEPARATOR, *string_cols)
    )


def foreign_key(natural_key: Column | str) -> Column:
    """Return the surrogate key for ``natural_key``, or null if the input is null."""
    # The conditional lets downstream null checks skip computing the hash.
    return F.when(F.isnotnull(natural_key), surrogate_key(natural_key))
