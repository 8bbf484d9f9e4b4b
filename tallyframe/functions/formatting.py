"""Fixed-width report text and line encodings.

Padding uses ``format_string`` because it widens a field for a longer value,
where ``lpad`` would cut digits off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_key(movie_id: Column) -> Column:
    """'MovieID: ' and the id right-aligned in 4 characters, never truncated."""
    return F.format_string("MovieID: %4d", movie_id)


def movie_value(rating_count: Column) -> Column:
    """The count right-aligned in 4 characters and ' ratings.' (plural even for 1)."""
    return F.format_string("%4d ratings.", rating_count)


def genre_key(name: Column, genre_id: Column) -> Column:
    """'Genre: ', the name left-aligned in 11, ' with ID: ', the id right-aligned in 2."""
    return F.format_string("Genre: %-11s with ID: %2d is rated:", name, genre_id)


def genre_value(rating_count: Column) -> Column:
    """The total right-aligned in 5 characters and ' times.'."""
    return F.format_string("%5d times.", rating_count)


def json_scalar(value: Column) -> Column:
    """A value encoded as one JSON value: strings quoted and escaped, numbers bare.

    ``to_json`` only takes containers, so the value is wrapped in a one-element
    array and the brackets are taken off again.
    """
    wrapped = F.to_json(F.array(value))
    return _strip_brackets(wrapped)


def _strip_brackets(text: Column) -> Column:
    return F.substring(text, F.lit(2), F.length(text) - 2)


def key_value_line(key: Column, value: Column) -> Column:
    """One output line: key as JSON, a tab, value as JSON."""
    return F.concat(json_scalar(key), F.lit("\t"), json_scalar(value))


def tuple_line(*columns: Column) -> Column:
    """'(' + fields joined by commas + ')', a null field printed as nothing, nothing quoted."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
