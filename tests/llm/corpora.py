"""Helpers to build and read small test corpora. All addresses and credentials are fake."""

import random
import re
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

from tallyhouse.sql_definitions import build_sql_definition
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row word bits hash block cells size origin target rate copies kept keep_id score lang_pred "
    "best node own n_shingles component_id spans mentions ids coded start n_tokens n_bytes weight "
    "count col text_sha256 digest trigram rule_0 _key_hash with.dot"
).split()

# Edge-case fragments for normalisation, pre-tokenisation and special token handling.
TRICKY_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　\0'.,<|>1aAsSẹ́́İßΣ中😀가",
    *[
        "  ",
        "'ll",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
tricky_texts = st.lists(
    st.sampled_from(TRICKY_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


def generate_text(num_words, seed):
    """Generate random text with few repeated words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "co",
        "de",
        "en",
        "for",
        "ing",
        "lu",
        "mi",
        "no",
        "ra",
        "st",
        "th",
    ]
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


def replace_words(text, *positions):
    """Replace the words at the given positions."""
    words = text.split(" ")
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_rows():
    """Return rows with nulls, empty and long texts, exact and near duplicates, and repeated rows."""
    base_text = generate_text(200, seed=1)
    long_text = generate_text(30_000, seed=2)
    pii_text = "😀 a.b@c.example x@y.z_w@v.u 10.0.0.255 1.2.3.256"
    pii_text += " 4111 1111 1111 1111 +1 (555) 555-0100"
    secret_text = f"É PassWord = 'hunter22' token=short AKIA{'A1' * 8}"
    secret_text += f" api_key:{'0f' * 12} akia{'A1' * 8}"
    return [
        (1, base_text, "en", "web"),
        (2, base_text, "en", "books"),
        (2, base_text, "en", "books"),
        (3, replace_words(base_text, 50), None, "web"),
        (4, base_text.upper().replace(" ", "\t\n"), "en", None),
        (5, None, "en", "web"),
        (6, "", "de", "Web"),
        (7, " \n\t ", None, "ünï"),
        (8, "12 345 !!!", "en", "😀"),
        (9, "zwei Wörter", "de", "￮"),
        (10, "ZWEI  Wörter", "de", None),
        (11, "zwei WÖrter", "de", ""),
        (12, long_text, "en", "books"),
        (13, "a" * 70_000, "en", "web"),
        (14, "7" * 40_000, None, "web"),
        (
            15,
            "".join(random.Random(3).choices(TRICKY_FRAGMENTS, k=30_000)),
            "fr",
            "web",
        ),
        (16, pii_text, "en", "mail"),
        (17, secret_text, "en", "code"),
        (18, f"{pii_text} {secret_text}\n" * 500, "en", "code"),
        (-5, generate_text(80, seed=4), "en", "web"),
        (2**62, generate_text(80, seed=5) + secret_text, "en", "web"),
        (None, f"{generate_text(40, seed=6)} {pii_text} {secret_text}", "en", "web"),
        (None, None, None, None),
    ]


def write_corpus(data_dir, rows):
    """Write rows to Parquet, padding short rows with nulls and adding ``CLASHING_COLUMNS``."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_corpus(data_dir, *columns):
    """Read the given document columns as tuples, defaulting to ``doc_id`` and ``text``."""
    table = pq.read_table(f"{data_dir}/documents.parquet").select(
        columns or ["doc_id", "text"]
    )
    return [tuple(record.values()) for record in table.to_pylist()]


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def sha256_hex(text):
    """Return the SHA-256 hex digest of ``text``."""
    return sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer, text):
    """Return the reference tokenizer's token IDs for the full text."""
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_span_report(doc_id, text, rules):
    """Apply each rule's regex and validator; return the ID, match counts, digest and spans."""
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    counts = [
        sum(matched_rule == rule_index for _, matched_rule, _ in matches)
        for rule_index in range(len(rules))
    ]
    joined_spans = ",".join(span for *_, span in matches)
    return (doc_id, *counts, sha256_hex(joined_spans), joined_spans)


def assert_matches_sql(df, query_name, data_dir):
    """Assert that ``df`` matches the query's SQL definition, run on the corpus in DuckDB."""
    with duckdb.connect() as connection:
        source_sql = f"read_parquet('{data_dir}/documents.parquet')"
        connection.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text FROM {source_sql}"
        )
        expected = connection.sql(build_sql_definition(query_name))
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
