"""Text tokenization, normalization and SQL literal escaping."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters and their ASCII equivalents, matched by position.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED_LETTERS = "aaaaaeeeeiiiiooooouuuucn"


def tokenize_words(*text_cols: str) -> Column:
    """Tokenize the text columns into lowercase words with accents stripped.

    Customers may spell the same word with precomposed accents, combining accents or no accents.
    """
    lowercased = F.lower(F.upper(F.concat_ws(" ", *text_cols)))
    unaccented = F.translate(
        F.regexp_replace(lowercased, r"\p{M}+", ""),
        ACCENTED_LETTERS,
        UNACCENTED_LETTERS,
    )
    return F.regexp_extract_all(unaccented, F.lit(r"\p{L}+"), 0)


def plain_word(word: str) -> str:
    """Lowercase a word and strip its accents to match :func:`tokenize_words` output."""
    return word.lower().translate(str.maketrans(ACCENTED_LETTERS, UNACCENTED_LETTERS))


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
