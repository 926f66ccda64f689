"""Test trigram queries and secret scanning against Python regexes. All credentials are fake."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bitsets, queries, trigrams
from tallyhouse.llm.secret_scan import FORMAT_RULES, SECRET_RULES, find_secrets
from tallyhouse.llm.spans import Rule
from tests.llm.corpora import (
    create_documents_df,
    read_corpus,
    reference_span_report,
    write_corpus,
)
from tests.support import get_executed_plan, sort_rows, rows_of

REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}

EXPECTED_TRIGRAM_QUERIES = {
    r"AKIA[A-Z0-9]{16,}": [["aki", "kia"]],
    r"gh[po]_\w+": [["gho", "ho_"], ["ghp", "hp_"]],
    r"\bkeys?\s*=\s*(abc|defg)+": [["abc", "key"], ["def", "efg", "key"]],
    r"x{5}(?!yyy)": [["xxx"]],
    r"[0-9a-f]{24,}": [[]],
    r"abc|d": [[]],
    r"(abc)*a[^b]c": [[]],
}


@pytest.mark.parametrize("pattern", EXPECTED_TRIGRAM_QUERIES)
def test_extracts_required_trigrams_from_pattern(pattern):
    assert (
        sorted(map(sorted, trigrams.build_trigram_query(pattern)))
        == EXPECTED_TRIGRAM_QUERIES[pattern]
    )


@pytest.mark.parametrize(
    "pattern", [r"abc\p{L}", r"ab[a-c&&[b]]", r"ab[c[d]]", r"ab\vc"]
)
def test_java_specific_regex_syntax_falls_back_to_full_scan(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


patterns = st.recursive(
    st.sampled_from(["abc", "Ab", "d", "[ab]", "[a-d]", "[^a]", ".", "cdef"]),
    lambda inner: (
        st.builds("{}{}".format, inner, inner)
        | st.builds("({}|{})".format, inner, inner)
        | st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        )
    ),
    max_leaves=6,
)


@settings(deadline=None)
@given(patterns, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="Aabcdef")).lower()
    assert any(
        all(t in text for t in required)
        for required in trigrams.build_trigram_query(pattern)
    )


def assert_finds_all_secrets(spark, data_dir):
    expected = sort_rows(
        reference_span_report(*row, REFERENCE_RULES) for row in read_corpus(data_dir)
    )
    assert rows_of(queries.secret_spans(spark, data_dir)) == expected


def test_spans_match_reference(spark, corpus):
    assert_finds_all_secrets(spark, corpus)


def test_spans_match_reference_on_random_fragments_with_folded_bitset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bitsets, "MAX_BROADCAST_WORDS", 16)
    fragments = [
        *"=:= \"'İK😀",
        "token",
        "API_key",
        "paſſwd",
        "Secret",
        "AKIA",
        "A1" * 4,
        "0f" * 6,
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 30)))) for i in range(3000)
    ]
    assert_finds_all_secrets(spark, write_corpus(tmp_path, rows))


def test_only_texts_with_all_trigrams_of_an_alternative_are_candidates(spark):
    documents_df = create_documents_df(
        spark, ["a TOKEN", "toke", "ken oke tok", None, "secret"]
    )
    query = trigrams.build_trigram_query(SECRET_RULES[0].pattern)
    candidates_df = trigrams.find_candidates(
        trigrams.build_index(documents_df), {"assign": query}
    )
    assert rows_of(candidates_df) == [(0, 0b10101)]


def test_prebuilt_index_returns_same_spans_without_python_udfs(spark, awkward_corpus):
    documents_df = queries.read_documents(spark, awkward_corpus)
    indexed_spans_df = find_secrets(
        documents_df, index=trigrams.build_index(documents_df)
    )
    assert rows_of(indexed_spans_df) == rows_of(find_secrets(documents_df))
    assert "Python" not in get_executed_plan(indexed_spans_df)


def test_unicode_case_insensitive_rule_matches_non_ascii_text(spark):
    spans_df = find_secrets(
        create_documents_df(spark, ["paſſwd"]), [Rule("word", "(?iu)passwd")]
    )
    assert [(span.start, span.end) for span in spans_df.first().spans] == [(0, 6)]


# Fake credentials for testing; none of them grants access to anything.
PRIVATE_KEY_PREFIX = "-----BEGIN RSA PRIVATE KEY-----\n" + "MadeUp00" * 8
FORMAT_SAMPLES = [
    ("private_key", PRIVATE_KEY_PREFIX + "\nAA==\n-----END RSA PRIVATE KEY-----"),
    (
        "private_key",
        PRIVATE_KEY_PREFIX.replace("\n", "\\n") + "\\n-----END RSA PRIVATE KEY-----",
    ),
    ("private_key", PRIVATE_KEY_PREFIX),
    ("github", "ghp_" + "MadeUp" * 6),
    ("github", "github_pat_" + "Made_Up" * 4),
    ("google", "AIza" + "Made-Up" * 5),
    ("slack", "xoxb-" + "Made-Up" * 2),
    ("stripe", "sk_live_" + "MadeUp" * 3),
    ("jwt", ".".join(["eyJ" + "MadeUp" * 2] * 3)),
    ("url_login", "://made:up@"),
]


def test_known_formats_add_spans_without_changing_counts_or_digest(spark, tmp_path):
    rows = [
        (i, f"😀 {sample} and token=madeup")
        for i, (_, sample) in enumerate(FORMAT_SAMPLES)
    ]
    expected = []
    for row, (kind, sample) in zip(rows, FORMAT_SAMPLES, strict=True):
        *report, base_spans = reference_span_report(*row, REFERENCE_RULES)
        expected.append((*report, f"{kind}:2:{2 + len(sample)},{base_spans}"))
    assert (
        rows_of(queries.secret_spans(spark, write_corpus(tmp_path, rows))) == expected
    )


def test_no_format_rule_requires_full_scan():
    assert trigrams.MATCH_ALL not in [
        trigrams.build_trigram_query(rule.pattern) for rule in FORMAT_RULES
    ]


def test_near_matches_of_any_length_are_not_flagged(spark):
    texts = [
        "-----BEGIN PUBLIC KEY----- https://host.example:8080/a@b xoxo-hugs-and-kisses ghp_short",
        "risk_live_" + "MadeUp" * 3,
        "eyJ" * 100_000 + ".eyJ",
        "://x:" * 100_000,
    ]
    assert [
        row.spans for row in find_secrets(create_documents_df(spark, texts)).collect()
    ] == [[]] * 4
