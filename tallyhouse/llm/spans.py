"""Find regex matches and their offsets in texts, using only built-in Spark functions.

A span is a struct of ``start``, ``order``, ``end`` and ``kind``, so spans sort by start offset and
then by the order of their kinds. Offsets are zero-based, in code points, and ``end`` is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Detects one ``kind`` of span: the matches of ``pattern`` whose text passes ``is_valid``.

    Matches are leftmost and non-overlapping. An invalid match is dropped without retrying a shorter
    one. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None

    def matches(self, text: Column) -> Column:
        """Return the valid matches in ``text``, in the same format as :func:`find_matches`."""
        all_matches = find_matches(text, self.pattern)
        if self.is_valid is None:
            return all_matches
        return F.filter(all_matches, lambda match: self.is_valid(match["value"]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    Each pass doubles the stride (Hillis-Steele). Appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_pass = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_pass), array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of each match, and the gaps ``before`` and ``after``.

    Spark doesn't return match offsets, so they are computed as prefix sums of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def make_span(match: Column, kind: Column, order: Column) -> Column:
    """Build a span from any struct with ``start`` and ``end`` fields."""
    return F.struct(
        match["start"].alias("start"),
        order.cast("int").alias("order"),
        match["end"].alias("end"),
        kind.cast("string").alias("kind"),
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
