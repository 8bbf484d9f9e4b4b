"""Jobs over the order in time of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import timelines
from tallyframe.plans.common import tables


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with what was known of its movie and its rater just before it."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return timelines.ratings_as_of(ratings)


def rating_sessions(spark: SparkSession, data_dir: str, pause: int = 30 * 60) -> DataFrame:
    """The visits in which raters gave their ratings, split by pauses of over ``pause`` seconds."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return timelines.rating_sessions(ratings, pause)


def rating_bursts(spark: SparkSession, data_dir: str, penalty: float = 20.0) -> DataFrame:
    """Days on which a movie begins to be rated clearly more or less often."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return timelines.rating_bursts(ratings, penalty)


# Reference SQL (DuckDB dialect, tables registered under their own names).

RATINGS_AS_OF_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN movie_id IS NULL THEN 0 ELSE count(v) OVER m END AS movie_ratings_before,
       CASE WHEN movie_id IS NOT NULL THEN avg(v) OVER m END AS movie_mean_before,
       count(v) OVER u AS rater_ratings_before, avg(v) OVER u AS rater_mean_before
FROM (SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS v FROM ratings)
WINDOW m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_SESSIONS_SQL = """
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS rating_count,
       count(DISTINCT movie_id) AS movie_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at, row ROWS UNBOUNDED PRECEDING) AS visit
      FROM (SELECT *, CASE WHEN rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at, row) <= 1800
                           THEN 0 ELSE 1 END AS opens
            FROM (SELECT *, row_number() OVER () AS row FROM ratings)))
GROUP BY user_id, visit
"""
