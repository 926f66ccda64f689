"""Build an inverted trigram index and translate regular expressions into index queries.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a set of
alternatives, each a set of trigrams: a text can match only if it contains every trigram of at least
one alternative. The index and queries are lowercase, so they also support case-insensitive
patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitsets import bit_mask, word_index
from tallyhouse.llm.spans import let
from tallyhouse.llm.texts import text_or_empty

Query = frozenset[frozenset[str]]

# Matches every text; used for patterns with no required trigrams.
MATCH_ALL: Query = frozenset([frozenset()])

# Above these limits a query is relaxed instead of expanded, which can only add false positives.
MAX_ALTERNATIVES = 64
MAX_CLASS_SIZE = 8


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query that every match of ``pattern`` must satisfy.

    Falls back to :data:`MATCH_ALL` if Python can't parse the pattern (e.g. ``\\p{L}``), if Java
    would interpret it differently (``\\v``, nested or intersected character classes), or if it uses
    Unicode case folding, where ``s`` also matches a long s.
    """
    if re.search(r"\\[v0]|&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*u", pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def list_query_trigrams(queries: Iterable[Query]) -> list[str]:
    """Return the distinct trigrams used in ``queries``, sorted."""
    return sorted(
        {trigram for query in queries for required in query for trigram in required}
    )


def build_index(documents: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Return posting lists as bitsets over ``doc_id``, for all trigrams or those in ``only``.

    The columns are ``trigram``, ``word`` and ``bits``. A full index is worth storing when rules
    change more often than texts; a single scan needs only the postings for its own rules.
    """

    def extract_trigrams(text: Column) -> Column:
        if only is None:
            return F.array_distinct(
                F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        return F.filter(F.lit(list(only)), lambda trigram: text.contains(trigram))

    return (
        documents.select(
            "doc_id",
            F.explode(let(F.lower(text_or_empty()), extract_trigrams)).alias("trigram"),
        )
        .groupBy("trigram", word_index(F.col("doc_id")).alias("word"))
        .agg(F.bit_or(bit_mask(F.col("doc_id"))).alias("bits"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Evaluate queries against the index; return ``word`` and one bitset column per named query."""

    def get_postings(trigram: str) -> Column:
        return F.bit_or(F.when(F.col("trigram") == trigram, F.col("bits")).otherwise(0))

    def evaluate_query(query: Query) -> Column:
        intersections = [
            reduce(Column.bitwiseAND, map(get_postings, sorted(required)))
            for required in query
        ]
        return reduce(Column.bitwiseOR, intersections)

    return (
        index.filter(F.col("trigram").isin(list_query_trigrams(queries.values())))
        .groupBy("word")
        .agg(*[evaluate_query(query).alias(name) for name, query in queries.items()])
        .filter(" OR ".join(f"{name} != 0" for name in queries))
    )


def _analyse_sequence(parts: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings ``parts`` matches (``None`` if too many) and its trigram query."""
    literals, query, is_exact = {""}, MATCH_ALL, True
    for opcode, argument in parts:
        part_literals, part_query = _analyse_part(opcode, argument)
        if part_literals and len(literals) * len(part_literals) <= MAX_ALTERNATIVES:
            literals = {
                prefix + suffix for prefix in literals for suffix in part_literals
            }
        else:
            query = _and_queries(
                _and_queries(query, _query_from_literals(literals)), part_query
            )
            literals, is_exact = part_literals or {""}, False
    return literals if is_exact else None, _and_queries(
        query, _query_from_literals(literals)
    )


def _analyse_part(opcode: object, argument: object) -> tuple[set[str] | None, Query]:
    match opcode, argument:
        case syntax.LITERAL, code if code < 0x80:
            return {chr(code).lower()}, MATCH_ALL
        case syntax.RANGE, (first, last) if last - first < MAX_CLASS_SIZE:
            return _analyse_alternation(
                [[(syntax.LITERAL, code)] for code in range(first, last + 1)]
            )
        case syntax.IN, members if len(members) <= MAX_CLASS_SIZE:
            return _analyse_alternation([[member] for member in members])
        case syntax.BRANCH, (_, alternatives):
            return _analyse_alternation(alternatives)
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyse_sequence(subpattern)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}, MATCH_ALL
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([[], subpattern])
            return None, _analyse_sequence(list(subpattern) * min(min_count, 3))[1]
    return None, MATCH_ALL


def _analyse_alternation(
    alternatives: Iterable[Iterable[tuple]],
) -> tuple[set[str] | None, Query]:
    literal_sets, queries = zip(*map(_analyse_sequence, alternatives), strict=True)
    return set().union(*literal_sets) if all(literal_sets) else None, _simplify_query(
        set().union(*queries)
    )


def _query_from_literals(literals: set[str]) -> Query:
    return _simplify_query(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in literals}
    )


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > max(MAX_ALTERNATIVES, len(left), len(right)):
        return min(left, right, key=len)
    return _simplify_query({a | b for a in left for b in right})


def _simplify_query(alternatives: set[frozenset[str]]) -> Query:
    """Drop redundant alternatives that are strict supersets of another alternative."""
    return frozenset(
        a for a in alternatives if not any(other < a for other in alternatives)
    )
