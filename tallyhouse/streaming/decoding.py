"""Decode the JSON payloads of order events and assign a rejection reason to invalid ones.

Parsing fields as strings cannot distinguish a missing key from a null or the number 1 from the
string "1", and it loses precision on long numbers. To avoid this, numbers and nulls are quoted and
prefixed with a marker before parsing. If a string could be mistaken for a marked value, or for
Spark's rendering of a boolean, array or object, all string values in that payload get a different
marker. A single parse can then distinguish these types.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    DATE_PATTERN,
    TIME_PATTERN,
    matches,
    read_money,
    read_uuid,
)

# The keys of an event's JSON object.
TEXT_FIELDS = ("event_type", "order_id", "customer_id")
EVENT_FIELDS = ("event_id", *TEXT_FIELDS, "total_value", "event_timestamp")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

BARE_MARK, TEXT_MARK = "#", "_"
AMBIGUOUS_SUBSTRINGS = (
    "\\",
    f'"{BARE_MARK}',
    f'"{TEXT_MARK}',
    '"[',
    '"{',
    '"true',
    '"false',
)

# Quote only well-formed values, so the rewrite cannot make a malformed payload valid.
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
NEXT_STRING_VALUE_PATTERN = (
    rf'(?s)\G((?:[^"]++|"{_STRING_BODY_PATTERN}"\s*+:)*+")({_STRING_BODY_PATTERN}")'
)
NEXT_UNQUOTED_VALUE_PATTERN = rf'(?s)\G((?:"{_STRING_BODY_PATTERN}"|[^"\dn-]++)*+)(null|{_NUMBER_PATTERN})(?!\s*+:)'


def decode(messages: DataFrame, optional_fields: Sequence[str] = ()) -> DataFrame:
    """Add the six event fields and a rejection ``reason``, which is null for valid messages.

    ``optional_fields`` lists extra keys to extract; each is null unless its value is a string.
    Supports streaming and batch DataFrames and preserves the other columns of ``messages``.
    """
    ts_sql = _string_field_sql("event_timestamp")
    is_ts_sql = matches(ts_sql, f"{DATE_PATTERN}T{TIME_PATTERN}Z?")
    amount_sql = f"if(startswith(json.total_value, '{BARE_MARK}'), substr(json.total_value, 2), NULL)"
    fields = [*EVENT_FIELDS, *optional_fields]
    typed_df = _with_json_object(messages, fields).selectExpr(
        "*",
        f"{read_uuid(_string_field_sql('event_id'))} AS event_id",
        *[
            f"{_string_field_sql(field)} AS {field}"
            for field in (*TEXT_FIELDS, *optional_fields)
        ],
        f"{read_money(amount_sql)} AS total_value",
        f"if({is_ts_sql}, try_cast(btrim({ts_sql}, 'Z') AS TIMESTAMP_NTZ), NULL) AS event_timestamp",
    )
    event_struct = F.expr(
        f"struct({', '.join(fields)}, {_rejection_reason_sql()} AS reason)"
    )
    return _inline_struct(typed_df, event_struct, keep=messages.columns)


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep the valid ones, including duplicates."""
    return decode(messages).filter("reason IS NULL").drop("reason", "payload")


def _with_json_object(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the rewritten payload into a ``json`` struct, or null if it is not a single object.

    Spark ignores content after the first JSON value. To detect it, the payload is wrapped in an
    array between two sentinel objects that cannot occur in a rewritten payload.
    """
    payload = F.col("payload")
    is_ambiguous = reduce(operator.or_, map(payload.contains, AMBIGUOUS_SUBSTRINGS))
    marked = F.when(
        is_ambiguous,
        F.regexp_replace(payload, NEXT_STRING_VALUE_PATTERN, f"$1{TEXT_MARK}$2"),
    )
    quoted = F.regexp_replace(
        marked.otherwise(payload), NEXT_UNQUOTED_VALUE_PATTERN, f'$1"{BARE_MARK}$2"'
    )
    sentinel = f'{{"event_id":"{BARE_MARK}"}}'
    fields_ddl = ", ".join(f"{field}: STRING" for field in fields)
    envelope = F.from_json(
        F.concat(
            F.lit('{"objects":[' + sentinel + ","), quoted, F.lit("," + sentinel + "]}")
        ),
        f"objects ARRAY<STRUCT<{fields_ddl}>>, unparsed STRING",
        STRICT_JSON_OPTIONS,
    )
    has_sentinels = " AND ".join(
        f"get(objects, {i}).event_id = '{BARE_MARK}'" for i in (0, 2)
    )
    return _inline_struct(messages, envelope).selectExpr(
        *messages.columns,
        f"if(unparsed IS NULL AND {has_sentinels}, objects[1], NULL) AS json",
    )


def _string_field_sql(field: str) -> str:
    value = f"json.{field}"
    return f"""CASE WHEN startswith({value}, '{TEXT_MARK}') THEN substr({value}, 2)
                    WHEN left({value}, 1) NOT IN ('{BARE_MARK}', '[', '{{')
                     AND {value} NOT IN ('true', 'false') THEN {value} END"""


def _rejection_reason_sql() -> str:
    def parse_failed_sql(field: str) -> str:
        return f"{field} IS NULL AND json.{field} != '{BARE_MARK}null'"

    has_missing_field = " OR ".join(f"json.{field} IS NULL" for field in EVENT_FIELDS)
    return f"""
        CASE WHEN json IS NULL THEN 'not_json_object'
             WHEN {has_missing_field} THEN 'missing_field'
             WHEN event_id IS NULL THEN 'bad_event_id'
             WHEN {parse_failed_sql("total_value")} THEN 'bad_total_value'
             WHEN {parse_failed_sql("event_timestamp")} THEN 'bad_event_timestamp'
             WHEN {" OR ".join(map(parse_failed_sql, TEXT_FIELDS))} THEN 'bad_text_field' END"""


def _inline_struct(
    df: DataFrame, struct: Column, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Expand the fields of ``struct`` into columns using a generator.

    With a plain projection, predicate pushdown would copy the whole expression into every filter
    on those columns.
    """
    return df.select(*keep, F.inline(F.array(struct)))
