"""Jobs over the catalog's genre flags and rating totals per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import approx, genres as G
from tallyframe.plans import sql_forms
from tallyframe.plans.common import computed_once, output_folder, tables
from tallyframe.schemas import FLAG_COLUMNS, WIDE_COUNT_COLUMNS
from tallyframe.sinks import csv as csv_sink


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (movie, genre) row per set flag of each catalog row."""
    (movies,) = tables(spark, data_dir, "movies")
    return G.movie_genre_pairs(movies)


def flag_any_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row marked with whether it has any genre."""
    (movies,) = tables(spark, data_dir, "movies")
    return G.flag_any_genre(movies)


def catalog_flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with unclean flags or no genre."""
    (movies,) = tables(spark, data_dir, "movies")
    return G.catalog_flag_anomalies(movies)


def repeated_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed more than once in the catalog."""
    (movies,) = tables(spark, data_dir, "movies")
    return G.repeated_catalog_ids(movies)


def movie_genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (movie, genre) pair with the movie's rating count."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.movie_genre_rating_counts(ratings, movies)


def genre_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per genre, once per genre of the rated movie."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.genre_rating_totals(ratings, movies)


def genres_by_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked by rating total."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.genres_by_rating_count(ratings, movies)


def label_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked genre totals with genre names."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.label_genres(G.genres_by_rating_count(ratings, movies))


def genre_report(spark: SparkSession, data_dir: str, bare: bool = False) -> DataFrame:
    """Ranked genre totals as fixed-width report text."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.genre_report(G.label_genres(G.genres_by_rating_count(ratings, movies)), bare=bare)


def genre_totals_wide(spark: SparkSession, data_dir: str, genres: int = 19) -> DataFrame:
    """One summed column per genre, split by whether the movie has any genre."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.genre_totals_wide(ratings, movies, genres)


def genre_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long against wide genre totals per genre id."""
    ratings, movies, genres = tables(spark, data_dir, "ratings", "movies", "genres")
    return G.genre_totals_reconciliation(ratings, movies, genres)


def genre_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters and rating total per genre."""
    ratings, movies, genres = tables(spark, data_dir, "ratings", "movies", "genres")
    return G.genre_rater_counts(ratings, movies, genres)


def cogroup_ratings_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, sorted rating values and genre ids side by side."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.cogroup_ratings_genres(ratings, movies)


def rater_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater and genre, the rater's ratings in the genre and their share."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return G.rater_genre_profile(ratings, movies)


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per genre."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return approx.approx_genre_raters(ratings, movies)


def _write_wide_csv(spark: SparkSession, data_dir: str, genres: int, job: str, out_dir: str | None) -> DataFrame:
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    wide = sql_forms.run_sql(
        spark, {"ratings": ratings, "movies": movies}, sql_forms.wide_genre_totals_spark_sql(genres)
    )
    result = computed_once(wide)
    csv_sink.write_csv(result, output_folder(spark, data_dir, job, out_dir), [("has_genre", F.desc)],
                       columns=G.wide_count_columns(genres))
    return result


def genre_totals_wide_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide genre totals, exported as CSV with the 19 count names as header."""
    return _write_wide_csv(spark, data_dir, 19, "genre_totals_wide_csv", out_dir)


def genre_totals_wide_18_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide genre totals without the action genre, exported as CSV with 18 count names."""
    return _write_wide_csv(spark, data_dir, 18, "genre_totals_wide_18_csv", out_dir)


# Reference SQL (DuckDB dialect, tables registered under their own names) that
# states each job's result independently of the code above; tests compare both.

_FLAG_LIST = "[" + ", ".join(FLAG_COLUMNS) + "]"

MOVIE_GENRE_PAIRS_SQL = "\nUNION ALL\n".join(
    f"SELECT movie_id, CAST({i} AS INTEGER) AS genre_id FROM movies WHERE {c} = 1"
    for i, c in enumerate(FLAG_COLUMNS)
)

FLAG_ANY_GENRE_SQL = f"""
SELECT movie_id, CASE WHEN {" OR ".join(f"{c} = 1" for c in FLAG_COLUMNS)} THEN 1 ELSE 0 END AS has_genre
FROM movies
"""

CATALOG_FLAG_ANOMALIES_SQL = f"""
WITH f AS (SELECT movie_id, {_FLAG_LIST} AS flags FROM movies),
     t AS (SELECT movie_id, NOT list_bool_or(list_transform(flags, lambda x: coalesce(x = 1, false))) AS no_genre,
                  list_transform(list_filter(range(19), lambda i: flags[i + 1] IS NULL OR flags[i + 1] NOT IN (0, 1)),
                                 lambda i: CAST(i AS INTEGER)) AS bad_flags
           FROM f)
SELECT movie_id, no_genre, bad_flags FROM t WHERE no_genre OR len(bad_flags) > 0
"""

REPEATED_CATALOG_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM movies GROUP BY ALL)
SELECT movie_id, CAST(sum(c) AS BIGINT) AS catalog_rows, count(*) AS distinct_rows
FROM d GROUP BY movie_id HAVING sum(c) >= 2
"""

MOVIE_GENRE_RATING_COUNTS_SQL = f"""
WITH p AS ({MOVIE_GENRE_PAIRS_SQL}),
     pc AS (SELECT movie_id, genre_id, count(*) AS pair_count FROM p GROUP BY ALL),
     rc AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT pc.movie_id, pc.genre_id, pc.pair_count, coalesce(rc.n, 0) AS rating_count
FROM pc LEFT JOIN rc ON pc.movie_id = rc.movie_id
"""

GENRE_RATING_TOTALS_SQL = f"""
WITH m AS ({MOVIE_GENRE_RATING_COUNTS_SQL})
SELECT genre_id, CAST(sum(pair_count * rating_count) AS BIGINT) AS rating_count FROM m GROUP BY genre_id
"""

LABELLED_GENRES_SQL = f"""
WITH t AS ({GENRE_RATING_TOTALS_SQL})
SELECT t.genre_id, g.name AS genre, t.rating_count FROM t LEFT JOIN genres g ON g.genre_id = t.genre_id
"""

GENRE_REPORT_SQL = f"""
WITH l AS ({LABELLED_GENRES_SQL})
SELECT genre_id, printf('Genre: %-11s with ID: %2d is rated:', genre, genre_id) AS key,
       printf('%5d times.', rating_count) AS value
FROM l
"""


def genre_totals_wide_sql(genres: int = 19, with_has_genre: bool = True) -> str:
    """Reference SQL of the wide genre totals: one summed column per genre."""
    keep = [i for i in range(len(FLAG_COLUMNS)) if genres == 19 or i != 1]
    test = " OR ".join(f"m.{FLAG_COLUMNS[i]} = 1" for i in keep)
    sums = ", ".join(f"CAST(sum(m.{FLAG_COLUMNS[i]}) AS BIGINT) AS {WIDE_COUNT_COLUMNS[i]}" for i in keep)
    return f"""
SELECT CASE WHEN {test} THEN 1 ELSE 0 END AS has_genre, {sums}
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
GROUP BY 1
"""


GENRE_TOTALS_WIDE_SQL = genre_totals_wide_sql(19)
GENRE_TOTALS_WIDE_18_SQL = genre_totals_wide_sql(18)

GENRE_TOTALS_RECONCILIATION_SQL = f"""
WITH long AS ({GENRE_RATING_TOTALS_SQL}),
     wide AS (SELECT * FROM ({GENRE_TOTALS_WIDE_SQL}) WHERE has_genre = 1),
     stacked AS (SELECT CAST(i AS INTEGER) AS genre_id,
                        [{", ".join(WIDE_COUNT_COLUMNS)}][i + 1] AS wide_count
                 FROM wide, range(19) AS r(i))
SELECT g.genre_id, g.name, coalesce(l.rating_count, 0) AS long_count, coalesce(s.wide_count, 0) AS wide_count,
       coalesce(s.wide_count, 0) - coalesce(l.rating_count, 0) AS difference
FROM genres g LEFT JOIN long l ON l.genre_id = g.genre_id LEFT JOIN stacked s ON s.genre_id = g.genre_id
"""

GENRE_RATER_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({MOVIE_GENRE_PAIRS_SQL})),
     reach AS (SELECT p.genre_id, count(DISTINCT r.user_id) AS n
               FROM ratings r JOIN p ON r.movie_id = p.movie_id GROUP BY p.genre_id),
     t AS ({GENRE_RATING_TOTALS_SQL})
SELECT t.genre_id, g.name, coalesce(reach.n, 0) AS rater_count, t.rating_count
FROM t LEFT JOIN reach ON reach.genre_id = t.genre_id LEFT JOIN genres g ON g.genre_id = t.genre_id
"""

COGROUP_RATINGS_GENRES_SQL = f"""
WITH rv AS (SELECT movie_id, list(rating ORDER BY rating ASC NULLS FIRST) AS ratings
            FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
     gv AS (SELECT movie_id, list(genre_id ORDER BY genre_id) AS genre_ids
            FROM ({MOVIE_GENRE_PAIRS_SQL}) GROUP BY movie_id)
SELECT coalesce(rv.movie_id, gv.movie_id) AS movie_id,
       coalesce(rv.ratings, CAST([] AS INTEGER[])) AS ratings,
       coalesce(gv.genre_ids, CAST([] AS INTEGER[])) AS genre_ids
FROM rv FULL OUTER JOIN gv ON rv.movie_id = gv.movie_id
"""

RATER_GENRE_PROFILE_SQL = f"""
WITH p AS ({MOVIE_GENRE_PAIRS_SQL}),
     r AS (SELECT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
     per_genre AS (SELECT r.user_id, p.genre_id, count(*) AS rating_count
                   FROM r JOIN p ON r.movie_id = p.movie_id GROUP BY ALL),
     totals AS (SELECT user_id, count(*) AS total FROM r GROUP BY user_id)
SELECT g.user_id, g.genre_id, g.rating_count, g.rating_count / t.total AS share
FROM per_genre g JOIN totals t ON g.user_id = t.user_id
"""
