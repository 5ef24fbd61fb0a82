"""Column expressions that validate and split text fields, JVM-side and codegen-friendly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

ASCII_DIGITS = "0123456789"


def is_ascii_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits (no sign, no spaces).

    Deleting the ten digits with ``translate`` and testing for an empty rest is exact and much
    cheaper than a regular expression.
    """
    return F.coalesce((c != "") & (F.translate(c, ASCII_DIGITS, "") == ""), F.lit(False))


def digits_as_bigint(c: Column) -> Column:
    """The value of an ASCII-digit text, NULL unless it is digits within BIGINT range."""
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def tab_fields(column: str) -> Column:
    """Split a text column on TAB after dropping trailing empty fields, as Java's ``String.split`` does."""
    return F.split(F.expr(f"trim(TRAILING '\\t' FROM `{column}`)"), "\t", -1)


def space_words(text: Column) -> Column:
    """Split on single spaces, keeping empty words so that doubled or edge spaces are visible."""
    return F.split(text, " ", -1)


def is_one_or_two_words(words: Column) -> Column:
    """True for an array of one or two non-empty words."""
    n = F.size(words)
    first = F.get(words, 0)
    second = F.get(words, 1)
    return F.coalesce(
        (n <= 2) & (first != "") & ((n == 1) | (second != "")),
        F.lit(False),
    )
