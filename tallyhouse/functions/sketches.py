"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
REGISTER_BITS = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate non-null values into a sketch that ``hll_union_agg`` can merge."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.expr(f"if({column} IS NULL, NULL, xxhash64({column}))")
    return F.hll_sketch_agg(hashed, REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return the approximate distinct count from a sketch."""
    return F.hll_sketch_estimate(sketch)
