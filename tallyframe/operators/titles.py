"""Catalog entries of one film under different ids or spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.ratings import catalog_titles
from tallyframe.session import checkpointed

# Letters that carry accents, and the plain letters they stand for.
_ACCENTED = {
    chr(code): base for code in range(0xC0, 0x2000)
    if len(parts := unicodedata.normalize("NFD", chr(code))) > 1 and (base := parts[0]).isalpha()
    and all(unicodedata.combining(mark) for mark in parts[1:])
}

MOST_EDITS = 2
# One edit is allowed for every so many characters of the longer title.
CHARACTERS_PER_EDIT = 10


def plain_form(title: Column) -> Column:
    """Lower case without accents; all but letters and digits become single spaces, ends trimmed."""
    text = F.translate(F.lower(title), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.btrim(F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), r"[^\p{L}\p{Nd}]+", " "))


def matching_forms(forms: DataFrame) -> DataFrame:
    """Pairs of different plain forms, ``form`` and ``other``, that match; the shorter comes first.

    Forms are compared only where they can match: of a title cut into three parts, two edits
    leave one part whole, so the other title holds that part, moved by two places at most.
    The parts are many times the catalog, which their estimated size does not tell, so they
    are merged: a broadcast would pass all of them through Spark's driver.
    """
    forms = forms.select(
        "form", F.length("form").alias("size"), F.regexp_replace("form", r"\P{Nd}", "").alias("digits"))
    # The shorter title is cut into parts; the longer one looks for them.
    cut = forms.where(F.col("size") >= CHARACTERS_PER_EDIT - 1).select(
        "form", "size", "digits", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part"))
    parts = MOST_EDITS + 1
    begin = F.floor(F.col("size") * F.col("part") / parts).cast("int")
    end = F.floor(F.col("size") * (F.col("part") + 1) / parts).cast("int")
    cut = cut.select("form", "size", "digits", "part", F.substring("form", begin + 1, end - begin).alias("piece"))
    longer = forms.where(F.col("size") >= CHARACTERS_PER_EDIT).select(
        F.col("form").alias("other"), F.col("size").alias("other_size"), "digits",
        F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("shorter_by"),
    ).select("*", (F.col("other_size") - F.col("shorter_by")).alias("size")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part"),
    ).select("*", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("moved"))
    longer = longer.select(
        "other", "other_size", "digits", "size", "part", (begin + F.col("moved")).alias("at"), (end - begin).alias("length"),
    ).where((F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.col("other_size"))).select(
        "other", "other_size", "digits", "size", "part", F.substring("other", F.col("at") + 1, F.col("length")).alias("piece"))
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.col("other_size") / CHARACTERS_PER_EDIT))
    return cut.join(longer.hint("merge"), ["digits", "size", "part", "piece"]).where("form <> other").select(
        "form", "other", allowed.alias("allowed")).distinct().where(
        F.levenshtein("form", "other", MOST_EDITS).between(0, F.col("allowed")))


def catalog_title_matches(movies: DataFrame) -> DataFrame:
    """Movie ids that are the same film as another id, with the film's smallest id and its number of ids.

    Two titles match if their plain forms hold the same digits in the same order and one becomes
    the other by at most two edits, and at most one per ten characters of the longer form; films
    are chains of matching ids. An empty form matches nothing.
    """
    titles = movies.where("movie_id is not null").select("movie_id", plain_form(F.col("title")).alias("form")).where("form <> ''")
    titles = checkpointed(titles.distinct())
    near = matching_forms(titles.select("form").distinct())
    entries = checkpointed(titles.groupBy("form").agg(F.min("movie_id").alias("entry")))
    entries = entries.hint("merge")
    links = near.join(entries, "form").select(F.col("entry").alias("a"), "other").join(
        entries.select(F.col("form").alias("other"), F.col("entry").alias("b")).hint("merge"), "other").select("a", "b")
    links = links.union(titles.join(entries, "form").select("movie_id", "entry"))
    films = connected_components(links, "a", "b")
    sizes = films.groupBy("component").agg(F.count("*").alias("film_movies"))
    return films.join(sizes, "component").join(catalog_titles(movies), F.col("node") == F.col("movie_id")).select(
        "movie_id", F.col("component").alias("film_id"), "film_movies", "title")
