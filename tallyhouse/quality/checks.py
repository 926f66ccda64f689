"""Check types that can be declared on a model. A check passes if it returns no failures."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import to_sql_literals


@dataclass(frozen=True)
class Check(ABC):
    """A data-quality rule for one column of a model."""

    kind: str
    model: str
    column: str

    @property
    def name(self) -> str:
        """The name of the check's audit table."""
        return f"{self.kind}_{self.model}_{self.column}"

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return the rows or values in ``df`` that violate the rule."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check that returns the full rows matching the SQL predicate ``fails_when``."""

    fails_when: str

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails_when)


@dataclass(frozen=True)
class ValueCountCheck(Check):
    """An aggregate check that flags values of ``columns`` occurring more than ``allowed`` times.

    Only rows matching the SQL predicate ``among`` are counted.
    """

    columns: tuple[str, ...]
    among: str
    allowed: int

    def failures(self, df: DataFrame) -> DataFrame:
        counts_df = (
            df.filter(self.among)
            .groupBy(*self.columns)
            .agg(F.expr("count(*) AS n_records"))
        )
        return counts_df.filter(f"n_records > {self.allowed}")


def not_null(model: str, *columns: str) -> list[Check]:
    """Require each column to be non-null."""
    return [
        RowCheck("not_null", model, column, f"{column} IS NULL") for column in columns
    ]


def non_negative(model: str, *columns: str) -> list[Check]:
    """Require each column to be non-negative. Nulls pass."""
    return [
        RowCheck("non_negative", model, column, f"{column} < 0") for column in columns
    ]


def satisfies(model: str, column: str, condition: str) -> Check:
    """Require the column to meet a SQL ``condition`` such as ``BETWEEN 1 AND 5``. Nulls pass."""
    return RowCheck("expression", model, column, f"NOT ({column} {condition})")


def chronology(model: str, earlier_column: str, later_column: str) -> Check:
    """Require ``earlier_column`` to be at or before ``later_column``. Nulls pass."""
    return RowCheck(
        "chronology", model, earlier_column, f"{earlier_column} > {later_column}"
    )


def unique(model: str, column: str) -> Check:
    """Require the column's values to be unique. Nulls pass."""
    return ValueCountCheck(
        "unique", model, column, (column,), f"{column} IS NOT NULL", allowed=1
    )


def unique_combination(model: str, *columns: str) -> Check:
    """Require the columns to form a unique composite key, treating nulls as equal."""
    return ValueCountCheck(
        "unique_combination", model, columns[-1], columns, "true", allowed=1
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Require the column to match one of ``values`` exactly. Nulls pass."""
    is_invalid = f"{column} NOT IN ({to_sql_literals(values)})"
    return ValueCountCheck(
        "accepted_values", model, column, (column,), is_invalid, allowed=0
    )
