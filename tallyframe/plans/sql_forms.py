"""The per-movie and per-genre questions as Spark SQL.

``{movie_ratings}`` and ``{movie_names}`` stand for the ratings and the catalog, which
``spark.sql`` takes as arguments of these names. The wide genre query counts
ratings per movie before joining the catalog, like its DataFrame counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.schemas import ACTION_GENRE_ID, FLAG_COLUMNS, WIDE_COUNT_COLUMNS
from tallyframe.sources.tables import SQL_NAMES

PER_MOVIE_COUNTS_SPARK_SQL = """
SELECT movie_id, count(movie_id) AS ratingcount
FROM {movie_ratings}
GROUP BY movie_id
"""


def wide_genre_totals_spark_sql(genres: int = 19) -> str:
    """One summed column per genre, grouped by whether the catalog row has any genre."""
    keep = [i for i in range(len(FLAG_COLUMNS)) if genres == 19 or i != ACTION_GENRE_ID]
    test = " OR ".join(f"m.{FLAG_COLUMNS[i]} = 1" for i in keep)
    sums = ",\n       ".join(
        f"CAST(sum(CAST(m.{FLAG_COLUMNS[i]} AS BIGINT) * c.n) AS BIGINT) AS {WIDE_COUNT_COLUMNS[i]}" for i in keep
    )
    return f"""
WITH counts AS (SELECT movie_id, count(*) AS n FROM {{movie_ratings}} GROUP BY movie_id)
SELECT CASE WHEN {test} THEN 1 ELSE 0 END AS has_genre,
       {sums}
FROM counts c LEFT JOIN {{movie_names}} m ON c.movie_id = m.movie_id
GROUP BY 1
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run ``sql`` with each ``{name}`` in it standing for the input of that SQL name.

    The session's own names stay as they are.
    """
    return spark.sql(sql, **{SQL_NAMES[role]: df for role, df in tables.items()})
