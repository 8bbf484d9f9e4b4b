"""Normalisation of game-order values stored with or without CSV quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(value: Column) -> Column:
    """Remove one leading and one trailing double quote, each only if present."""
    first = F.startswith(value, F.lit('"')).cast("int")
    last = (F.endswith(value, F.lit('"')) & (F.length(value) > first)).cast("int")
    return F.substring(value, first + 1, F.length(value) - first - last)


def strip_quote_pair(value: Column) -> Column:
    """Remove a double quote at both ends, only when the value is quoted at both ends."""
    pair = (F.startswith(value, F.lit('"')) & F.endswith(value, F.lit('"')) & (F.length(value) > 1)).cast("int")
    return F.substring(value, pair + 1, F.length(value) - pair * 2)


def trim_spaces(value: Column) -> Column:
    return F.btrim(value, F.lit(" "))


def unquoted(value: Column) -> Column:
    """Quotes removed and surrounding spaces trimmed; case kept."""
    return trim_spaces(strip_quotes(value))


def unquoted_pair(value: Column) -> Column:
    """One surrounding pair of quotes removed, then surrounding spaces trimmed."""
    return trim_spaces(strip_quote_pair(value))


def normalized(value: Column) -> Column:
    """Quotes removed, spaces trimmed, lower case: the spelling-insensitive form."""
    return F.lower(unquoted(value))


def normalized_literal(text: str) -> str:
    """The same normalisation applied to a Python string parameter."""
    if text.startswith('"'):
        text = text[1:]
    if text.endswith('"'):
        text = text[:-1]
    return text.strip(" ").lower()
