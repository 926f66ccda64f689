"""Exact decimal aggregation of monetary amounts, and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning zero for an empty or all-null group."""
    return amount_or_zero(F.sum(amount))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null for a zero denominator."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
