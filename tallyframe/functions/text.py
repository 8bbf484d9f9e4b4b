"""Parsing helpers for raw text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"


def latin1_text(raw: Column) -> Column:
    """Decode line bytes as Latin-1, so every byte is one character."""
    return F.decode(raw, "ISO-8859-1")


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the end of a line, left by CRLF line ends."""
    return F.regexp_replace(text, r"\r\z", "")


def split_all(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty and trailing empty fields."""
    return F.split(text, re.escape(separator), -1)


def is_decimal(text: Column) -> Column:
    """True when the text is one or more ASCII digits (leading zeros allowed)."""
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def decimal_value(text: Column, type_name: str = "bigint") -> Column:
    """The number of a digits-only text, null when the text is not such a number or overflows."""
    return F.when(is_decimal(text), text.try_cast(type_name))


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line, null past the end."""
    return F.get(fields, position)


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_once(df: DataFrame) -> DataFrame:
    """Pass the rows through a one-row generator so parsed columns are computed once.

    The optimizer pushes a filter below the projections that compute its
    columns and copies their expressions into the condition; with string
    splitting and regular expressions that means parsing each line several
    times. A filter on a generator's output stays above it.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
