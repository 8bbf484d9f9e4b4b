"""Jobs over raters as people and films as works, whatever accounts and catalog ids they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import raters, titles
from tallyframe.plans.common import tables
from tallyframe.schemas import FLAG_COLUMNS


def coordinated_raters(spark: SparkSession, data_dir: str, overlap: float = 0.8, min_movies: int = 5) -> DataFrame:
    """Groups of raters who rated nearly the same movies."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return raters.coordinated_raters(ratings, overlap, min_movies)


def rater_reach_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people each genre reaches per month, with exact totals."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return raters.rater_reach_cube(ratings, movies)


def catalog_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids that list the same film."""
    (movies,) = tables(spark, data_dir, "movies")
    return titles.catalog_title_matches(movies)


# Reference SQL (DuckDB dialect, tables registered under their own names).

COORDINATED_RATERS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
  n AS (SELECT user_id, count(*) AS movie_count FROM p GROUP BY user_id HAVING count(*) >= 5),
  s AS (SELECT a.user_id AS u, b.user_id AS v, count(*) AS shared
        FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL),
  links AS (SELECT u, v FROM s JOIN n x ON x.user_id = u JOIN n y ON y.user_id = v
            WHERE shared / (x.movie_count + y.movie_count - shared) >= 0.8),
  reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u)
SELECT u AS user_id, least(u, min(v)) AS group_id, count(DISTINCT v) AS group_raters, any_value(movie_count) AS movie_count
FROM reach JOIN n ON n.user_id = u GROUP BY u
"""

_GENRE_PAIRS = "\nUNION ".join(f"SELECT movie_id, {i} AS genre_id FROM movies WHERE {c} = 1" for i, c in enumerate(FLAG_COLUMNS))

RATER_REACH_CUBE_SQL = f"""
WITH g AS ({_GENRE_PAIRS}),
  r AS (SELECT user_id, movie_id, CAST(date_trunc('month', epoch_ms(rated_at * 1000)) AS DATE) AS month FROM ratings)
SELECT CAST(genre_id AS INTEGER) AS genre_id, month, count(DISTINCT user_id) AS rater_count
FROM r JOIN g USING (movie_id) GROUP BY GROUPING SETS ((genre_id, month), (genre_id))
UNION ALL SELECT NULL, month, count(DISTINCT user_id) FROM r GROUP BY GROUPING SETS ((month), ())
HAVING count(*) > 0
"""

CATALOG_TITLE_MATCHES_SQL = r"""
WITH RECURSIVE t AS (
    SELECT DISTINCT movie_id, trim(regexp_replace(lower(strip_accents(title)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS f
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL),
  links AS (SELECT DISTINCT a.movie_id AS u, b.movie_id AS v FROM t a JOIN t b
            ON a.f <> '' AND b.f <> '' AND regexp_replace(a.f, '\P{Nd}', '', 'g') = regexp_replace(b.f, '\P{Nd}', '', 'g')
            AND abs(length(a.f) - length(b.f)) <= 2
            AND levenshtein(a.f, b.f) <= least(2, greatest(length(a.f), length(b.f)) // 10)),
  reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u)
SELECT u AS movie_id, min(v) AS film_id, count(DISTINCT v) AS film_movies,
       (SELECT min(title) FROM movies m WHERE m.movie_id = u) AS title
FROM reach GROUP BY u HAVING count(DISTINCT v) > 1
"""
