"""Strict CSV parsing that preserves every value exactly as delivered.

Spark's CSV reader is too permissive for a raw layer: it skips blank lines, accepts a file that is
truncated inside quotes and normalizes line endings within values. In multiline mode it also reads
each file in a single task. This module splits records with built-in string functions instead:
a comma or newline is a delimiter only if it follows an even number of quotes.

Two stray quotes would merge all lines between them into one record, so a multiline record is
*malformed* unless each quoted value spans its entire field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# Possessive quantifiers prevent backtracking and stack overflows on long values.
RECORD_PATTERN = r'(?!\z)((?:[^"\n]++|"[^"]*+(?:"|\z))*+)(?:\n|\z)'
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
VALID_QUOTING_PATTERN = (
    rf'\A\uFEFF?+(?:(?:{QUOTED_TEXT_PATTERN}|[^",]*+)(?:,|\r?\z))*+\z'
)

SPLIT_KEYS = ("file", "split_start")
MALFORMED_RECORD_EXPRS = ("false AS is_header", "string(NULL) AS record")


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Split the ``text`` of whole files into data records, without a shuffle.

    Returns one ``record`` per row, skipping headers. The record is null if it is malformed or has
    an unclosed quote.
    """
    is_malformed = (
        f"contains(record, char(10)) AND record NOT RLIKE r'{VALID_QUOTING_PATTERN}'"
    )
    return _drop_headers(
        files.selectExpr(
            f"posexplode(regexp_extract_all(text, r'{RECORD_PATTERN}')) AS (position, record)"
        ).selectExpr(
            "position = 0 AS is_header", f"if({is_malformed}, NULL, record) AS record"
        )
    )


def assemble_records_from_lines(lines: DataFrame, field_count: int) -> DataFrame:
    """Build records like :func:`split_files_into_records`, using multiple tasks per large file.

    ``lines`` is Spark's text source with LF as its line separator. A task can't tell whether its
    input split starts inside quotes, so a first pass counts the quotes in each split. Splits with
    only single-line records are then read directly; the rest are materialized to concatenate their
    lines. A multiline record that doesn't have exactly ``field_count`` fields is also null.
    """
    numbered_df = lines.selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "monotonically_increasing_id() AS line",
        f"{_has_odd_quotes_sql('value')} AS flips",
        "value",
    )
    splits_df = materialize(_compute_quote_states(numbered_df), "csv-splits")
    is_header = """if(line BETWEEN first_line AND last_line, split_start = 0 AND line = first_line,
                      raise_error('the files were split differently when they were read again'))"""
    annotated_df = (
        numbered_df.join(splits_df, [*SPLIT_KEYS, "split_length"], "left")
        .withColumn("is_header", F.expr(is_header))
        .filter("never_closes IS NOT TRUE")
    )
    records_df = annotated_df.filter("spans_lines IS NOT TRUE").selectExpr(
        "is_header", "value AS record"
    )
    if not splits_df.filter("spans_lines AND NOT never_closes").isEmpty():
        keyed_lines_df = materialize(
            _with_record_starts(annotated_df.filter("spans_lines")), "csv-lines"
        )
        records_df = records_df.union(_concat_record_lines(keyed_lines_df, field_count))
    unclosed_df = splits_df.filter("never_closes AND split_start = 0").selectExpr(
        *MALFORMED_RECORD_EXPRS
    )
    return _drop_headers(records_df.union(unclosed_df))


def parse_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each ``record`` into ``columns`` by position.

    An empty field is null unless it is quoted. Adds a ``field_count`` column so that callers can
    detect schema mismatches; it is null for null records.
    """
    fields_df = records_df.selectExpr(
        f"""if(contains(record, '"'), regexp_extract_all(record || ',', r'{FIELD_PATTERN}'),
               split(record, ',')) AS fields"""
    )
    exprs = [
        f"{_unquote_sql(f'get(fields, {i})')} AS `{name}`"
        for i, name in enumerate(columns)
    ]
    return fields_df.selectExpr(*exprs, "array_size(fields) AS field_count")


def _has_odd_quotes_sql(text: str) -> str:
    return f"""((octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1)"""


def _unquote_sql(field: str) -> str:
    return f"""CASE WHEN contains({field}, '"')
                    THEN replace(regexp_replace({field}, r'{QUOTED_TEXT_PATTERN}', '$1'), '""', '"')
                    WHEN {field} != '' THEN {field} END"""


def _drop_headers(records_df: DataFrame) -> DataFrame:
    has_unclosed_quote = _has_odd_quotes_sql("record")
    return records_df.filter(
        f"NOT is_header OR {has_unclosed_quote} IS NOT FALSE"
    ).selectExpr(
        f"""CASE WHEN {has_unclosed_quote} THEN NULL
                 WHEN endswith(record, char(13)) THEN left(record, length(record) - 1)
                 ELSE record END AS record"""
    )


def _compute_quote_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per input split, with the quote state carried over from preceding splits."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_quoted = F.coalesce(F.sum("flips").over(preceding_window), F.lit(0)) % 2 == 1
    return (
        lines_df.groupBy(*SPLIT_KEYS, "split_length")
        .agg(
            F.expr("min(line) AS first_line"),
            F.expr("max(line) AS last_line"),
            F.expr("count_if(flips) AS flips"),
            F.expr("max(struct(split_start, line)) FILTER (WHERE flips) AS last_flip"),
        )
        .select(
            *SPLIT_KEYS,
            "split_length",
            "first_line",
            "last_line",
            starts_quoted.alias("starts_quoted"),
            (starts_quoted | (F.col("flips") > 0)).alias("spans_lines"),
            F.max("last_flip").over(preceding_window).alias("open_record"),
            (F.sum("flips").over(file_window) % 2 == 1).alias("never_closes"),
        )
    )


def _with_record_starts(lines_df: DataFrame) -> DataFrame:
    """Add the start position of each line's record, which may be in an earlier split."""
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("line")
    preceding_flips = F.count_if("flips").over(split_window) - F.col("flips").cast(
        "int"
    )
    record_start = F.max(F.expr("if(continues, NULL, struct(split_start, line))")).over(
        split_window
    )
    return (
        lines_df.withColumn(
            "continues", (preceding_flips % 2 == 1) != F.col("starts_quoted")
        )
        .withColumn("record_start", F.coalesce(record_start, "open_record"))
        .select(
            *SPLIT_KEYS,
            "line",
            "record_start",
            "is_header",
            "continues",
            "flips",
            "value",
        )
    )


def _concat_record_lines(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Validate multiline records by aggregation, then concatenate the lines of valid ones only."""
    record_keys = ["file", "record_start"]
    is_multiline = F.expr("continues OR flips")
    # Balance each line's quotes so that it can be validated independently.
    balanced_line = (
        """if(continues, '"', '') || value || if(continues != flips, '"', '')"""
    )
    delimiter_count = f"regexp_count({balanced_line} || ',', r'{FIELD_PATTERN}') - 1"
    validation_df = (
        lines_df.filter(is_multiline)
        .groupBy(record_keys)
        .agg(
            F.expr(
                f"""every(({balanced_line}) RLIKE r'{VALID_QUOTING_PATTERN}')
                    AND (bool_or(is_header) OR sum({delimiter_count}) + 1 = {field_count}) AS is_sound"""
            ),
            F.expr("bool_or(is_header) AS is_header"),
        )
    )
    multiline_df = (
        split_join(
            lines_df.filter(is_multiline),
            validation_df.filter("is_sound AND NOT is_header"),
            record_keys,
        )
        .groupBy(record_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(split_start, line, value))) AS lines"
            )
        )
        .selectExpr("false AS is_header", "array_join(lines.value, char(10)) AS record")
    )
    single_line_df = lines_df.filter(~is_multiline).selectExpr(
        "is_header", "value AS record"
    )
    return single_line_df.union(multiline_df).union(
        validation_df.filter("NOT is_sound").selectExpr(*MALFORMED_RECORD_EXPRS)
    )
