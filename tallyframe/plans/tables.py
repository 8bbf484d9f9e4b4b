"""Exposing the tables to SQL as movie_ratings, movie_names and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.common import tables
from tallyframe.sources.tables import register_tables as bind


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ratings as movie_ratings, movies as movie_names and genres as genres; count each."""
    ratings, movies, genres = tables(spark, data_dir, "ratings", "movies", "genres")
    return bind(spark, {"ratings": ratings, "movies": movies, "genres": genres})


# Reference SQL (DuckDB dialect): the row count behind each registered name.
REGISTERED_TABLE_COUNTS_SQL = """
SELECT 'movie_ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'movie_names', count(*) FROM movies
UNION ALL SELECT 'genres', count(*) FROM genres
"""
