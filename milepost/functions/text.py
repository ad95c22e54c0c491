"""Tokenization and label normalization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, lower, nullif, regexp_extract_all, trim

from milepost.functions.numbers import ColumnOrName

# A word is a run of ASCII letters, digits and underscores; anything else separates words.
WORD_PATTERN = r"\w+"


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules, so the result is independent of JVM locale (e.g. Turkish)."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase words, preserving their order."""
    return regexp_extract_all(lower_case(text), lit(WORD_PATTERN), 0)


def normalize_label(text: ColumnOrName) -> Column:
    """Lowercase and trim a manually entered label, returning null if the result is empty."""
    return nullif(trim(lower_case(text)), lit(""))
