"""Tests for lossless CSV parsing with both whole-file and split reads."""

import random

import pytest

from tallyhouse.sources import csv
from tallyhouse.sources.csv import parse_records
from tallyhouse.sources.deliveries import (
    MAX_WHOLE_FILE_BYTES,
    find_extracts,
    read_records,
    get_source_name,
)
from tallyhouse.sources.scratch import materialize
from tests.support import sort_rows, rows_of, settings, write_files


@pytest.fixture(params=["whole", "in splits"])
def read(request, spark, tmp_path):
    max_bytes = MAX_WHOLE_FILE_BYTES if request.param == "whole" else 0

    def read_csv_texts(*texts, split_bytes=16):
        folder = write_files(
            tmp_path, {f"t.csv/{i}": text for i, text in enumerate(texts)}
        )
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
        with settings(spark, split_conf):
            (extract,) = find_extracts(spark, folder)
            return rows_of(
                parse_records(read_records(spark, extract, 2, max_bytes), ["a", "b"])
            )

    return read_csv_texts


def test_values_are_preserved_exactly(read):
    text = '﻿"one\nheader",B\r\n,""\r\n"say ""hi"", ok", NULL \n"a\r\n\nb\rc",back\\'
    assert read(text) == sort_rows(
        [(None, "", 2), ('say "hi", ok', " NULL ", 2), ("a\r\n\nb\rc", "back\\", 2)]
    )


def test_field_count_reflects_short_long_and_blank_records(read):
    assert [row[2] for row in read("h\n\n1\n2,b,c\n")] == [1, 1, 3]


def test_unterminated_quote_is_flagged_in_record_or_header(read):
    assert read('h\n1,"cut\nshort', '"cut,header\n1,2\n') == [(None, None, None)] * 2


def test_stray_quotes_across_splits_yield_malformed_record_not_multiline_value(read):
    padding = "2,b\n" * 100
    mid_field_csv = f'h\n1,5" disk\n{padding}3,3" disk\n4,d\n'
    early_close_csv = f'h\n1,"a\n{padding}3,"c\n'
    bad_header_csv = f'a",b\n{padding}3,c"\n'
    actual = read(mid_field_csv, early_close_csv, bad_header_csv, split_bytes=100)
    assert actual == [(None, None, None)] * 3 + [("4", "d", 2)]


def test_multiline_record_with_extra_fields_has_field_count_mismatch(read):
    ((*_, field_count),) = read('h\n1,"a\n' + "2,b\n" * 20 + '3",c\n')
    assert field_count != 2


def test_only_splits_with_multiline_values_are_materialized(
    spark, tmp_path, monkeypatch
):
    materialized = {}
    monkeypatch.setattr(
        csv,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )
    text = "h\n" + '1,"a"\n' * 500 + '2,"b\nc"\n' + "3,d\n" * 500
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        (extract,) = find_extracts(spark, write_files(tmp_path, {"t.csv": text}))
        assert read_records(spark, extract, 2, max_whole_file_bytes=0).count() == 1001
    assert materialized["csv-lines"].count() < 250


def test_empty_and_header_only_files_yield_no_records(read):
    assert read("a,b", "a,b\r\n", "﻿", "\n", "") == []


def test_reads_long_value_with_escaped_quotes(read):
    value = 'a"\n,' * 50_000
    text = 'h\n1,"' + value.replace('"', '""') + '"\n'
    assert read(text, split_bytes=30_000) == [("1", value, 2)]


def test_random_rows_round_trip(read):
    rng = random.Random(5)

    def generate_value():
        text = "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", " ", "é", "😀", "ab"], k=4)
        )
        return rng.choice([None, "", "plain", "plain", text, text * 20])

    def encode_field(text):
        if text is None:
            return ""
        return text if text == "plain" else '"' + text.replace('"', '""') + '"'

    files = [
        [(generate_value(), generate_value()) for _ in range(size)]
        for size in (1, 20, 150)
    ]
    texts = [
        "a,b"
        + "".join(
            rng.choice(["\n", "\r\n"]) + ",".join(map(encode_field, row))
            for row in rows
        )
        for rows in files
    ]
    assert read(*texts, split_bytes=97) == sort_rows(
        (*row, 2) for rows in files for row in rows
    )


def test_large_and_small_files_of_one_extract_are_combined(spark, tmp_path):
    files = {
        "t.csv/1": "h\n1,a\n",
        "t_dataset.csv": "h\n" + "2,b\n" * 9,
        "u.csv": "h\n3,c\n",
    }
    counts = {
        extract.table_name: read_records(
            spark, extract, 2, max_whole_file_bytes=20
        ).count()
        for extract in find_extracts(spark, write_files(tmp_path, files))
    }
    assert counts == {"t": 10, "u": 1}


def test_find_extracts_matches_csv_extension_and_counts_files(spark, tmp_path):
    names = [
        "t.csv/1",
        "t.csv/2",
        "t.csv/_SUCCESS",
        "t_dataset.csv",
        "_u.csv",
        "v:[1]*.csv/1",
    ]
    folder = write_files(tmp_path, dict.fromkeys([*names, "w.CSV", "x.csv.tmp"], ""))
    actual = [
        (extract.table_name, extract.files) for extract in find_extracts(spark, folder)
    ]
    assert actual == [("_u", 1), ("t", 3), ("v:[1]*", 1)]


def test_missing_delivery_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_extracts(spark, str(tmp_path / "mistyped"))


def test_get_source_name_strips_extension_and_dataset_suffix():
    assert get_source_name("raw_orders_dataset.csv") == "raw_orders"
    assert get_source_name("raw_category_translation.csv") == "raw_category_translation"
