"""Date and ``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional days from ``start`` to ``end``."""
    return f"double(CAST({end} - {start} AS DECIMAL(18,6))) / {SECONDS_PER_DAY}"


def days_between(start: str, end: str) -> Column:
    """Return the fractional days from column ``start`` to column ``end``."""
    return F.expr(days_between_sql(start, end))


def epoch_micros(ts_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to Unix epoch microseconds, treating it as UTC."""
    return F.expr(f"bigint(CAST({ts_col} - {EPOCH} AS DECIMAL(18,6)) * 1000000)")


def month_label(ts_col: str) -> Column:
    """Format a date or ``TIMESTAMP_NTZ`` column as ``YYYY-MM``."""
    return F.expr(f"left(string(date({ts_col})), 7)")


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts_col), F.month(ts_col), F.day(ts_col), F.hour(ts_col), zero, zero
    )
