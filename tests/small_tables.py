"""Small hand-made tables with the edge cases of the rules, shared by the tests."""

from __future__ import annotations

from tallyframe.schemas import FLAG_COLUMNS, GENRE_NAMES, MOVIES_SCHEMA, RATINGS_SCHEMA


def movie_row(movie_id, genre_ids=(), title=None, flag_values=None):
    flags = [1 if i in genre_ids else 0 for i in range(len(FLAG_COLUMNS))]
    for i, v in (flag_values or {}).items():
        flags[i] = v
    return (movie_id, title or f"Movie {movie_id} (1990)", "01-Jan-1990", None,
            f"http://catalog.example.org/{movie_id}", *flags)


def catalog(spark, rows=None):
    rows = rows or [
        movie_row(2, (1, 5)),
        movie_row(7, (7,)),
        movie_row(10, (5, 18)),
        movie_row(30, ()),
        movie_row(12345, (1,)),
    ]
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def rating_log(spark, rows=None):
    rows = rows or [
        (1, 2, 4, 100), (1, 2, 4, 100),
        (1, 10, 3, 101), (2, 10, 5, 102), (3, 10, 1, 103),
        (4, 30, 2, 104),
        (5, 99, 5, 105),
        (6, 12345, 3, 106), (7, 12345, 2, 107),
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def genre_table(spark):
    return spark.createDataFrame(list(enumerate(GENRE_NAMES)), "genre_id int, name string")
