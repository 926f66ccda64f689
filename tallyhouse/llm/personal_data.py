"""Detect PII with regex rules, then bootstrap from the matches to find identifiers the rules miss.

Validated rule matches are the seeds. Any other token that looks like an identifier is a candidate.
The words around a mention are its context patterns, such as ``call me _``, and patterns and
identifiers form a bipartite graph. As in Snowball (Agichtein and Gravano, 2000), each iteration
scores a pattern by the identifiers it co-occurs with, and an identifier by its trusted patterns.
Finally, a candidate that matches a trusted pattern is labeled with that pattern's kind.

Texts are read once and never shuffled, and identifiers are stored only as hashes. Null text is
treated as empty. Every row gets its own result regardless of its id, and duplicates add no
evidence. Texts are never truncated, and extra columns are never read. Confidence ties go to the
kind that sorts last by name. Empty input produces empty output.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import Rule, let, find_matches, prefix_scan, make_span
from tallyhouse.llm.texts import text_or_empty
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching linear
# in time and constant in stack depth on very long runs of letters or digits.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
KINDS = [rule.kind for rule in SEED_RULES]

# A candidate is a grouped number, or a token with a digit, an underscore or a variant of "@".
_GROUPED_NUMBER = r"[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9])*+"
_TOKEN_TAIL = r"(?:(?:[.%+:/-]|\((?:at|dot)\)|\[(?:at|dot)\])?[\p{L}0-9@_]++)*+"
TOKEN_PATTERN = rf"(?:{_GROUPED_NUMBER}|[\p{{L}}@_]){_TOKEN_TAIL}"
IDENTIFIER_CHAR_PATTERN = r"[0-9@_(\[]"
MIN_IDENTIFIER_LENGTH = 6
_NO_PLAIN_WORD = r"(?<!\p{L})(?!\p{L}++[.,:;!?]?(?:\s|\z))"

# Number of characters on each side of a mention from which context patterns are extracted.
CONTEXT_LENGTH = 64


class TrustThresholds(NamedTuple):
    """A trusted pattern needs at least ``min_identifiers`` of one kind and ``min_confidence``.

    Confidence is the mean belief in that kind over all the pattern's identifiers, smoothed with one
    negative pseudo-count.
    """

    min_confidence: float = 0.6
    min_identifiers: int = 3
    max_iterations: int = 4


def find_personal_data(
    documents: DataFrame, thresholds: TrustThresholds = TrustThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, rule-based ``base_spans`` and all ``spans``, both sorted."""
    mentions_df = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _extract_mentions().alias("mentions"),
        ),
        "mentions",
    )
    edges = mentions_df.select("row", F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    kind_order = F.array_position(F.lit(KINDS), F.col("kind")) - 1
    discovered_df = (
        edges.filter("span.kind IS NULL")
        .transform(
            split_join, _bootstrap_trusted_patterns(edges, thresholds), "pattern"
        )
        .groupBy("row", "span")
        .agg(F.expr("max_by(kind, struct(confidence, kind)) AS kind"))
        .groupBy("row")
        .agg(
            F.collect_list(make_span(F.col("span"), F.col("kind"), kind_order)).alias(
                "discovered"
            )
        )
    )
    base_spans = F.filter(F.col("mentions.span"), lambda span: span["kind"].isNotNull())
    return mentions_df.join(discovered_df, "row", "left").select(
        "doc_id",
        base_spans.alias("base_spans"),
        F.coalesce(F.sort_array(F.concat(base_spans, "discovered")), base_spans).alias(
            "spans"
        ),
    )


def _extract_mentions() -> Column:
    """Return a text's seeds and candidates sorted by position. Candidate spans have a null kind."""

    def build_mentions(matches: Column, kind: str | None, order: int) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                make_span(match, F.lit(kind), F.lit(order)).alias("span"),
                F.xxhash64(F.lower(match["value"])).alias("identifier"),
                _extract_context_patterns(match).alias("patterns"),
            ),
        )

    def is_identifier(token: Column) -> Column:
        value = token["value"]
        return (F.length(value) >= MIN_IDENTIFIER_LENGTH) & value.rlike(
            IDENTIFIER_CHAR_PATTERN
        )

    def extract_from_text(text: Column) -> Column:
        seeds = [
            build_mentions(rule.matches(text), rule.kind, i)
            for i, rule in enumerate(SEED_RULES)
        ]
        candidates = F.filter(
            find_matches(text, _NO_PLAIN_WORD + TOKEN_PATTERN), is_identifier
        )
        mentions = F.sort_array(
            F.concat(*seeds, build_mentions(candidates, None, len(seeds)))
        )
        return let(mentions, _drop_candidates_overlapping_seeds)

    # Every seed and candidate has an identifier character, so a cheap prefilter skips most texts.
    return let(
        F.when(
            text_or_empty().rlike(IDENTIFIER_CHAR_PATTERN), text_or_empty()
        ).otherwise(""),
        extract_from_text,
    )


def _drop_candidates_overlapping_seeds(mentions: Column) -> Column:
    def filter_mentions(max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            span = mention["span"]
            next_span = F.get(mentions, i + 1)["span"]
            overlaps = (F.get(max_ends, i - 1) > span["start"]) | (
                next_span["start"] < span["end"]
            )
            return span["kind"].isNotNull() | ~overlaps.eqNullSafe(True)

        return F.filter(mentions, should_keep)

    ends = F.transform(mentions, lambda mention: mention["span"]["end"])
    return let(prefix_scan(ends, F.greatest), filter_mentions)


def _extract_context_patterns(match: Column) -> Column:
    """Extract the two words before a match, a leading label like ``fax:``, and two words after."""
    left_context = F.lower(F.right(match["before"], F.lit(CONTEXT_LENGTH)))
    right_context = F.lower(F.left(match["after"], F.lit(CONTEXT_LENGTH)))
    pattern_specs = [
        ("%s _", left_context, r"(?<!\p{L})(\p{L}++[\x20-]++\p{L}++)[^\p{L}\n]{0,4}\z"),
        ("%s: _", left_context, r"(?<!\p{L})(\p{L}++)\x20?[:=#][^\p{L}\n]{0,3}\z"),
        ("_ %s", right_context, r"\A[^\p{L}\n.]{0,3}(\p{L}++\x20++\p{L}++)"),
    ]
    patterns = [
        F.when(
            context.rlike(regex),
            F.format_string(template, F.regexp_extract(context, regex, 1)),
        )
        for template, context, regex in pattern_specs
    ]
    return F.filter(F.array(*patterns), lambda pattern: pattern.isNotNull())


def _bootstrap_trusted_patterns(
    edges: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    """Return the trusted patterns with their ``kind`` and ``confidence``.

    Iterates until the number of trusted patterns stops changing or ``max_iterations`` is reached.
    """
    graph = materialize(
        edges.groupBy("pattern", "identifier").agg(
            F.min("span.kind").alias("seed_kind")
        ),
        "pattern-graph",
    )
    seeds = graph.dropna().selectExpr("identifier", "seed_kind AS kind", "1D AS belief")
    beliefs, trusted_count = seeds, 0
    for _ in range(max(1, thresholds.max_iterations)):
        trusted_patterns = materialize(
            _score_patterns(graph, beliefs, thresholds), "trusted-patterns"
        )
        previous_count = trusted_count
        trusted_count = trusted_patterns.count()
        if trusted_count == previous_count:
            break
        beliefs = seeds.unionByName(_score_identifiers(graph, trusted_patterns))
    return trusted_patterns


def _score_patterns(
    graph: DataFrame, beliefs: DataFrame, thresholds: TrustThresholds
) -> DataFrame:
    max_beliefs = beliefs.groupBy("identifier").agg(
        F.expr("max(struct(belief, kind)) AS best")
    )
    return (
        split_join(
            graph, max_beliefs.select("identifier", "best.*"), "identifier", "left"
        )
        .groupBy("pattern", "kind")
        .agg(
            F.expr("round(sum(belief), 9) AS belief"), F.expr("count(*) AS identifiers")
        )
        .groupBy("pattern")
        .agg(
            F.expr("max(struct(belief, identifiers, kind)) AS best"),
            F.expr("max(belief) / (sum(identifiers) + 1) AS confidence"),
        )
        .filter(F.col("best.identifiers") >= thresholds.min_identifiers)
        .filter(F.col("confidence") >= thresholds.min_confidence)
        .select("pattern", "best.kind", "confidence")
    )


def _score_identifiers(graph: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Score each identifier and kind as the noisy-OR of its trusted patterns' confidences."""
    return (
        split_join(graph, trusted_patterns, "pattern")
        .groupBy("identifier", "kind")
        .agg(F.expr("round(1 - exp(sum(log1p(-confidence))), 9) AS belief"))
    )
