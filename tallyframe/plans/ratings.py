"""Jobs over the rating log (and the catalog where titles or membership matter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import approx, arrival, audience, fair_scores, model, recommendations, ratings as R
from tallyframe.plans import sql_forms
from tallyframe.plans.common import computed_once, output_folder, tables
from tallyframe.schemas import FLAG_COLUMNS
from tallyframe.sinks import csv as csv_sink
from tallyframe.sinks import text as text_sink


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie id, the null id a group of its own with count 0."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.rating_counts(ratings)


def movies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts per movie in numeric id order, the null id first."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.movies_by_id(ratings)


def movies_by_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts per movie, most rated first, ties by id."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.movies_by_rating_count(ratings)


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and rating of every rating row."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.project_ratings(ratings)


def movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width report lines of the per-movie counts, in id order."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.movie_report(ratings)


def rating_sums_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of rating values per movie, highest first."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.rating_sums_per_movie(ratings)


def distinct_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie counts with and without exact repeated rows."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.distinct_rating_counts(ratings)


def upsert_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the latest-rating table keyed by (user_id, movie_id) and write it.

    The table is computed from the whole input and replaces the previous one,
    so a rerun over the same input leaves it unchanged. Incremental merges of
    new batches use :func:`tallyframe.operators.ratings.merge_latest`.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    path = output_folder(spark, data_dir, "latest_ratings", out_dir)
    latest = R.latest_ratings(ratings)
    latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(latest.schema).parquet(path)


def latest_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie after each rater's latest rating: raters, rating sum and valid count."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.latest_rating_counts(ratings)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rater, most active first."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.user_activity(ratings)


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume per UTC calendar month."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.ratings_per_month(ratings)


def rating_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unusable rating rows by check."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.rating_value_checks(ratings)


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings stored after a rating with a later time, with their delay."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return arrival.late_ratings(ratings)


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return R.unknown_movie_ratings(ratings, movies)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies without any rating."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return R.unrated_movies(ratings, movies)


def top_movies_by_rating_count(spark: SparkSession, data_dir: str, k: int = 19) -> DataFrame:
    """The k most rated movies with their catalog titles."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return R.top_movies_by_rating_count(ratings, movies, k)


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalog title and flags; unknown movies keep null catalog columns."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return R.ratings_with_movies(ratings, movies)


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the number of ratings of each value 1 to 5 and of unusable values."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.rating_value_histogram(ratings)


def rating_averages_per_movie(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Mean valid rating per movie with its count, best first."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return R.rating_averages_per_movie(ratings, min_count)


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and rated movies per catalog release year."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return R.ratings_per_release_year(ratings, movies)


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie with the exact row count."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return approx.approx_raters_per_movie(ratings)


def approx_rating_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of ratings per movie."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return approx.approx_rating_count_quantiles(ratings)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least one percent of the ratings."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return approx.approx_heavy_movies(ratings)


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out (rater, movie) pairs scored by a factor model trained on the rest."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return model.rating_prediction_model(ratings)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rated movie, the k movies whose raters overlap most with its own."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return audience.similar_movies(ratings, k)


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every rater, the k unrated movies that a model of all ratings expects them to like most.

    The model's error on held-out ratings is written as one JSON line to ``out_dir``,
    next to the error of always predicting the mean.
    """
    (ratings,) = tables(spark, data_dir, "ratings")
    numbered = recommendations.numbered_ratings(ratings)
    recommendations.held_out_error(numbered).write.mode("overwrite").json(
        output_folder(spark, data_dir, "recommendation_error", out_dir))
    return recommendations.movie_recommendations(numbered, k)


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies by score, with harsh and lenient raters evened out and rarely rated movies held back."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return fair_scores.fair_movie_scores(ratings)


def _counts_with_lines(ratings: DataFrame) -> DataFrame:
    return R.movie_count_lines(R.known_movie_counts(ratings))


def movie_counts_by_id_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie counts in id order, written as 'key<TAB>value' JSON text lines."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return write_movie_counts_report(ratings, output_folder(spark, data_dir, "movie_counts_by_id_report", out_dir), ranked=False)


def movie_counts_ranked_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie counts, most rated first, written as 'key<TAB>value' JSON text lines."""
    (ratings,) = tables(spark, data_dir, "ratings")
    return write_movie_counts_report(ratings, output_folder(spark, data_dir, "movie_counts_ranked_report", out_dir), ranked=True)


def write_movie_counts_report(ratings: DataFrame, out_dir: str, ranked: bool) -> DataFrame:
    """Compute the per-movie report, write its text lines in order to ``out_dir`` and return it."""
    order = [F.desc("rating_count"), F.asc("movie_id")] if ranked else [F.asc("movie_id")]
    result = computed_once(_counts_with_lines(ratings).orderBy(*order))
    text_sink.write_key_value_text(result, out_dir)
    return result.orderBy(*order)


def write_key_value_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the movie report as JSON key/value text lines and read the lines back in order."""
    (ratings,) = tables(spark, data_dir, "ratings")
    path = output_folder(spark, data_dir, "movie_report_text", out_dir)
    text_sink.write_key_value_text(R.movie_report(ratings), path)
    return text_sink.read_lines(spark, path)


def _csv_counts(ratings: DataFrame) -> DataFrame:
    return sql_forms.run_sql(ratings.sparkSession, {"ratings": ratings}, sql_forms.PER_MOVIE_COUNTS_SPARK_SQL)


_BY_ID = [("movie_id", F.asc_nulls_first)]
_BY_COUNT = [("ratingcount", F.desc), ("movie_id", F.asc_nulls_first)]


def movie_counts_by_id_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie counts (null id included) in id order, exported as CSV with a header."""
    (ratings,) = tables(spark, data_dir, "ratings")
    result = computed_once(_csv_counts(ratings))
    csv_sink.write_csv(result, output_folder(spark, data_dir, "movie_counts_by_id_csv", out_dir), _BY_ID)
    return result.orderBy(F.asc_nulls_first("movie_id"))


def movie_counts_ranked_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie counts (null id included), most rated first, exported as CSV with a header."""
    (ratings,) = tables(spark, data_dir, "ratings")
    result = computed_once(_csv_counts(ratings))
    csv_sink.write_csv(result, output_folder(spark, data_dir, "movie_counts_ranked_csv", out_dir), _BY_COUNT)
    return result.orderBy(F.desc("ratingcount"), F.asc_nulls_first("movie_id"))


def write_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export per-movie counts as CSV and return the data rows read back from the files."""
    (ratings,) = tables(spark, data_dir, "ratings")
    path = output_folder(spark, data_dir, "movie_counts_csv", out_dir)
    csv_sink.write_csv(_csv_counts(ratings), path, _BY_ID)
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("ratingcount", T.LongType())])
    return csv_sink.read_csv(spark, path, schema).drop("line_order")


# Reference SQL (DuckDB dialect, tables registered under their own names) that
# states each job's result independently of the code above; tests compare both.

RATING_COUNTS_SQL = """
SELECT movie_id, count(movie_id) AS rating_count FROM ratings GROUP BY movie_id
"""

SIMILAR_MOVIES_SQL = """
WITH seen AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
sizes AS (SELECT movie_id, count(*) AS raters FROM seen GROUP BY movie_id),
common AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_raters
           FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT c.*, common_raters / (s.raters + o.raters - common_raters) AS similarity
           FROM common c JOIN sizes s USING (movie_id) JOIN sizes o ON o.movie_id = similar_movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank,
       similar_movie_id, common_raters, similarity
FROM scored QUALIFY rank <= 10
"""

PROJECTED_RATINGS_SQL = "SELECT movie_id, rating FROM ratings"

MOVIE_REPORT_SQL = """
SELECT movie_id, printf('MovieID: %4d', movie_id) AS key, printf('%4d ratings.', count(*)) AS value
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_COUNT_LINES_SQL = """
SELECT movie_id, count(*) AS rating_count,
       printf('MovieID: %4d', movie_id) AS key, printf('%4d ratings.', count(*)) AS value
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

RATING_SUMS_SQL = """
SELECT movie_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

DISTINCT_RATING_COUNTS_SQL = """
WITH d AS (SELECT user_id, movie_id, rating, rated_at, count(*) AS c
           FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL)
SELECT movie_id, count(*) AS rating_count, CAST(sum(c) AS BIGINT) AS raw_count FROM d GROUP BY movie_id
"""

LATEST_RATINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n
  FROM ratings WHERE movie_id IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at, n AS rating_rows FROM r WHERE rn = 1
"""

LATEST_RATING_COUNTS_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL})
SELECT movie_id, count(*) AS rater_count,
       CAST(sum(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS BIGINT) AS rating_sum,
       count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS valid_count
FROM latest GROUP BY movie_id
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""

RATINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(rated_at * 1000)) AS DATE) AS month, count(*) AS rating_count,
       count(DISTINCT movie_id) AS movie_count, count(DISTINCT user_id) AS rater_count
FROM ratings GROUP BY 1
"""

RATING_VALUE_CHECKS_SQL = """
SELECT 'total_rows' AS "check", count(*) AS "rows" FROM ratings
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'out_of_range', count(*) FROM ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings))
UNION ALL SELECT 'rerated_pairs', count(*) FROM (
    SELECT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2)
"""

UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS rating_count, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, count(*) AS catalog_rows, min(title) AS title
FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
GROUP BY movie_id
"""

TOP_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
     t AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n FROM c)
SELECT rank, r.movie_id, n AS rating_count, t.title FROM r LEFT JOIN t USING (movie_id) WHERE rank <= 19
"""

RATINGS_WITH_MOVIES_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, {", ".join("m." + c for c in FLAG_COLUMNS)}
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""

CSV_COUNTS_SQL = """
SELECT movie_id, count(movie_id) AS ratingcount FROM ratings GROUP BY movie_id
"""

MOVIE_REPORT_TEXT_SQL = """
SELECT row_number() OVER (ORDER BY movie_id) AS line_order,
       '"' || printf('MovieID: %4d', movie_id) || '"' || chr(9) || '"' || printf('%4d ratings.', count(*)) || '"' AS line
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT movie_id,
       count(CASE WHEN rating = 1 THEN 1 END) AS rated_1, count(CASE WHEN rating = 2 THEN 1 END) AS rated_2,
       count(CASE WHEN rating = 3 THEN 1 END) AS rated_3, count(CASE WHEN rating = 4 THEN 1 END) AS rated_4,
       count(CASE WHEN rating = 5 THEN 1 END) AS rated_5,
       count(CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 1 END) AS unusable,
       count(*) AS rating_count
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

RATING_AVERAGES_SQL = """
SELECT movie_id, count(*) AS valid_count, avg(rating) AS rating_avg
FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

RATINGS_PER_RELEASE_YEAR_SQL = """
WITH y AS (SELECT movie_id,
                  min(CASE WHEN regexp_full_match(release_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                           THEN CAST(substr(release_date, 8, 4) AS INTEGER) END) AS release_year
           FROM movies GROUP BY movie_id),
     c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT release_year, CAST(sum(n) AS BIGINT) AS rating_count, count(*) AS movie_count
FROM c JOIN y USING (movie_id) GROUP BY release_year
"""
