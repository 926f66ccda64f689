"""Strict parsers that convert raw strings to typed values, returning null for malformed input.

Spark's casts are too permissive: they accept ``2018`` as a timestamp and ``NaN`` or ``1d`` as a
number. Each parser validates the format first and leaves range and calendar checks to the cast.

Parsers take and return SQL expression strings, so DataFrames and catalog views can share them.
"""

from __future__ import annotations

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
SIMPLE_DECIMAL_PATTERN = r"-?\d{1,16}+(?:\.\d{1,16}+)?"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate testing whether ``text`` fully matches the regex ``pattern``."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _matches_padded(text: str, pattern: str) -> str:
    return matches(text, rf"\s*+{pattern}\s*+")


def read_integer(text: str) -> str:
    """Parse a signed 32-bit integer: ``04`` becomes 4, while ``4.0`` becomes null."""
    return f"CASE WHEN {_matches_padded(text, INTEGER_PATTERN)} THEN try_cast({text} AS INT) END"


def read_timestamp(text: str) -> str:
    """Parse an ISO date with an optional time as ``TIMESTAMP_NTZ``."""
    pattern = f"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?"
    return f"CASE WHEN {_matches_padded(text, pattern)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def read_money(text: str, precision: int = 18) -> str:
    """Parse a decimal amount, rounding to cents with ties away from zero."""
    decimal_type = f"DECIMAL({precision},2)"
    # Rescaling a number like 1e-999999999 exactly would stall the task; it rounds to zero anyway.
    sanitized = f"if(abs(try_cast({text} AS DOUBLE)) < 0.001, '0', {text})"
    return (
        f"CASE WHEN {matches(text, SIMPLE_DECIMAL_PATTERN)} THEN try_cast({text} AS {decimal_type})"
        f" WHEN {_matches_padded(text, NUMBER_PATTERN)} THEN try_cast({sanitized} AS {decimal_type}) END"
    )


def read_double(text: str) -> str:
    """Parse a finite floating-point number."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return (
        f"CASE WHEN {matches(text, SIMPLE_DECIMAL_PATTERN)}"
        f" OR ({_matches_padded(text, NUMBER_PATTERN)} AND abs({cast_expr}) < double('Infinity'))"
        f" THEN {cast_expr} END"
    )


def read_uuid(text: str) -> str:
    """Parse a hyphenated UUID and normalize it to lowercase."""
    return f"CASE WHEN {matches(text, UUID_PATTERN)} THEN lower({text}) END"
