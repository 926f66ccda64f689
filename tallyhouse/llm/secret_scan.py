"""Scan texts for credentials, using a trigram index to prefilter the candidates for each rule.

A rule without required trigrams runs on every text. Candidates are joined to the texts as a bitset
of bounded size, so texts are never shuffled.

Null text is treated as empty. Every row gets its own result: a null or duplicate id can only add
candidate rows. Texts are indexed and searched without truncation, and extra columns are never read.
Matches of different rules may overlap, and are all reported. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import trigrams
from tallyhouse.llm.bitsets import bit_mask, with_bitset_words, word_index
from tallyhouse.llm.spans import Rule, make_span
from tallyhouse.llm.texts import text_or_empty

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6


def _has_min_value_length(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
    )


BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, _has_min_value_length),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_KEY_LABEL = r"[A-Z\x20]{0,20}PRIVATE KEY-----"
_KEY_LINES = r"(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
_KEY_UP_TO_END = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TOKEN_START = r"(?<![A-Za-z0-9_-])"

# Published formats of common credentials, detectable without a preceding keyword. Each has
# required trigrams. A truncated private key is matched through its last line of base64.
FORMAT_RULES = (
    Rule("private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_UP_TO_END}|{_KEY_LINES})"),
    Rule("github", _TOKEN_START + r"(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("google", _TOKEN_START + r"AIza[\w-]{35,}"),
    Rule("slack", _TOKEN_START + r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", _TOKEN_START + r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", _TOKEN_START + r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)
SECRET_RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start offset and then by rule order.

    ``index`` may be a precomputed :func:`trigrams.build_index` of these documents. Otherwise the
    postings that the rules need are built first.
    """
    rule_queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    index_queries = {
        name: query
        for name, query in rule_queries.items()
        if query != trigrams.MATCH_ALL
    }
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    if index_queries:
        if index is None:
            index = trigrams.build_index(
                texts, only=trigrams.list_query_trigrams(index_queries.values())
            )
        texts = with_bitset_words(
            texts,
            word_index(F.col("doc_id")),
            trigrams.find_candidates(index, index_queries),
        )

    def find_rule_spans(order: int, name: str) -> Column:
        rule, text = rules[order], F.col("text")
        if name in index_queries:
            text = F.when(
                F.col(name).bitwiseAND(bit_mask(F.col("doc_id"))) != 0, text
            ).otherwise("")
        return F.transform(
            rule.matches(text), lambda m: make_span(m, F.lit(rule.kind), F.lit(order))
        )

    spans = F.concat(
        *[find_rule_spans(order, name) for order, name in enumerate(rule_queries)]
    )
    # Wrap in a generator (explode) so downstream filters and projections can't rerun the search.
    return texts.select(
        "doc_id", F.explode(F.array(F.sort_array(spans))).alias("spans")
    )
