"""Test PII rules against Python regexes, and context-based detection. All identifiers are fake."""

import random
import re

from tallyhouse.llm import queries, spans
from tallyhouse.llm.personal_data import TrustThresholds, find_personal_data
from tests.llm.corpora import (
    create_documents_df,
    read_corpus,
    reference_span_report,
    write_corpus,
)
from tests.support import get_executed_plan, sort_rows, rows_of


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]++(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_finds_reference_spans(spark, data_dir):
    expected = sort_rows(
        reference_span_report(*row, REFERENCE_RULES) for row in read_corpus(data_dir)
    )
    actual = rows_of(queries.personal_data_spans(spark, data_dir))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert set(expected_row[-1].split(",")) - {""} <= set(actual_row[-1].split(","))


def test_rule_spans_match_reference(spark, corpus):
    assert_finds_reference_spans(spark, corpus)


def test_rule_spans_match_reference_on_random_fragments(spark, tmp_path):
    fragments = [*"@@...  -+_()aé😀\n", "a@b.c", "1.2", "255", "0256"]
    fragments += ["+1", "4111", "0000 0000", "55"]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for i in range(3000)
    ]
    assert_finds_reference_spans(spark, write_corpus(tmp_path, rows))


def get_last_document_spans(spark, texts, count, thresholds=TrustThresholds()):
    spans_df = find_personal_data(create_documents_df(spark, texts), thresholds)
    assert "Python" not in get_executed_plan(spans_df)
    rows = rows_of(spans_df.select("doc_id", spans.format_spans(spans_df["spans"])))
    return [formatted_spans for _, formatted_spans in rows[-count:]]


def test_trusted_patterns_detect_identifiers_missed_by_rules(spark):
    seeds = [f"Please call me on +1 555 555 01{i:02}." for i in range(9)]
    seeds += [f"E-mail: user{i}@example.org" for i in range(9)]
    seeds += [f"order number {i}00000 and order number 10.0.0.{i}" for i in range(9)]
    unseen = [
        "Do CALL ME ON (555) 555-0199 today",
        "mail: kim(at)example.org.",
        "call me on Wednesday",
        "order number 555-0199",
    ]
    assert get_last_document_spans(spark, seeds + unseen, 4) == [
        "phone:14:28",
        "email:6:24",
        "",
        "",
    ]


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    texts = [f"call me on +1 555 555 01{i:02}" for i in range(90)]
    texts += [
        f"{prefix} 555-010{i}"
        for i in range(8)
        for prefix in ("call me on", "my desk line")
    ]
    texts += ["my desk line 555-0199"]
    assert get_last_document_spans(
        spark, texts, 1, TrustThresholds(max_iterations=1)
    ) == [""]
    assert get_last_document_spans(spark, texts, 1) == ["phone:13:21"]


def test_duplicate_seeds_do_not_make_pattern_trusted(spark):
    texts = ["call me on +1 555 555 0100"] * 50 + ["call me on 555-0199"]
    assert get_last_document_spans(spark, texts, 2) == ["phone:11:26", ""]
