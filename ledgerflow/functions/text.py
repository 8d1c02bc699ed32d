"""Missing-value tokens and whitespace cleaning for raw statement fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that statement loaders treat as missing values (the pandas defaults). Comparison
# is exact: case and surrounding spaces matter.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Every Unicode whitespace character, with the information separators U+001C to U+001F that
# Python's str.split() also treats as whitespace; as text, and as a pattern for runs of them.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def is_missing(raw: Column) -> Column:
    """True when a raw field is absent, empty or a missing-value token."""
    return raw.isNull() | raw.isin(*NULL_TOKENS)


def present(raw: Column) -> Column:
    """The raw field, or NULL when it counts as missing."""
    return F.when(~is_missing(raw), raw)


def normalize_whitespace(text: Column) -> Column:
    """Trim and collapse all whitespace runs to one ASCII space; keep case and other text."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_RUN, " "))


def clean_text(raw: Column) -> Column:
    """A TEXT field as stored: NULL if missing, else whitespace-normalised."""
    return normalize_whitespace(present(raw))
