"""Registered SQL names answer queries, ignore case and can be rebound."""

from __future__ import annotations

from tallyframe.sources.tables import register_tables
from tests.small_tables import catalog, genre_table, rating_log


def test_names_answer_sql_in_any_case(spark):
    counts = {r.table_name: r.row_count for r in register_tables(
        spark, {"ratings": rating_log(spark), "movies": catalog(spark), "genres": genre_table(spark)}).collect()}
    assert counts == {"movie_ratings": 9, "movie_names": 5, "genres": 19}
    assert spark.sql("SELECT count(*) AS n FROM MOVIE_RATINGS WHERE movie_id = 10").first().n == 3
    assert spark.sql("SELECT title FROM Movie_Names WHERE movie_id = 7").first().title == "Movie 7 (1990)"


def test_rebinding_replaces_the_previous_table(spark):
    register_tables(spark, {"ratings": rating_log(spark)})
    register_tables(spark, {"ratings": rating_log(spark, [(1, 1, 1, 1)])})
    assert spark.sql("SELECT count(*) AS n FROM movie_ratings").first().n == 1
