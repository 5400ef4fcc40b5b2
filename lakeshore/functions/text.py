"""String column expressions: whitespace, tokens, patterns and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space, tabs and line breaks included.
WHITESPACE = r"\s+"
WHITESPACE_CHARACTERS = " \t\n\x0b\f\r"


def strip_whitespace(c: Column) -> Column:
    """Remove white space of any kind (tabs too) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE_CHARACTERS))


def tokens(c: Column) -> Column:
    """Split stripped text on runs of white space; blank text gives []."""
    stripped = strip_whitespace(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WHITESPACE))


def token(tokens_col: Column, index: int) -> Column:
    """Token at a 0-based index from the front, or from the back when negative; null if absent."""
    if index >= 0:
        return F.get(tokens_col, index)
    return F.try_element_at(tokens_col, F.lit(index))


def join_middle(tokens_col: Column, start: int, from_end: int) -> Column:
    """Tokens from ``start`` (0-based) up to but excluding the last ``from_end``, joined by one space."""
    length = F.size(tokens_col) - F.lit(start + from_end)
    middle = F.when(length > 0, F.slice(tokens_col, start + 1, length)).otherwise(F.array().cast("array<string>"))
    return F.array_join(middle, " ")
