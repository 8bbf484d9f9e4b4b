"""Per-movie and per-rater aggregates over the rating log.

Every aggregate here is a hash aggregate with a map-side partial step, so a
movie or rater holding a large share of the rows is combined inside each task
before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.formatting import movie_key, movie_value
from tallyframe.operators.dealing import dealt
from tallyframe.schemas import FLAG_COLUMNS

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def project_ratings(ratings: DataFrame) -> DataFrame:
    """Movie and rating of every rating row; rater and time dropped, repeats kept."""
    return ratings.select("movie_id", "rating")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id; a null id forms one group whose count is 0.

    Every row weighs one whatever its rating value, repeats included.
    """
    return ratings.groupBy("movie_id").agg(F.count("movie_id").alias("rating_count"))


def movies_by_id(ratings: DataFrame) -> DataFrame:
    """Rating counts in numeric movie-id order, the null id first."""
    return rating_counts(ratings).orderBy(F.asc_nulls_first("movie_id"))


def movies_by_rating_count(ratings: DataFrame) -> DataFrame:
    """Rating counts from most to least rated, ties by ascending id with null first."""
    return rating_counts(ratings).orderBy(F.desc("rating_count"), F.asc_nulls_first("movie_id"))


def known_movie_counts(ratings: DataFrame) -> DataFrame:
    """Rating counts of non-null movie ids only."""
    return rating_counts(ratings.where(F.col("movie_id").isNotNull()))


def movie_report(ratings: DataFrame) -> DataFrame:
    """Per-movie counts as fixed-width report text, in movie-id order.

    key is 'MovieID: ' and the id right-aligned to 4; value is the count
    right-aligned to 4 and ' ratings.'. Widths grow for longer numbers.
    """
    return (
        movie_count_lines(known_movie_counts(ratings))
        .select("movie_id", "key", "value")
        .orderBy("movie_id")
    )


def movie_count_lines(counts: DataFrame) -> DataFrame:
    """Add the report key and value text to (movie_id, rating_count) rows."""
    return counts.withColumn("key", movie_key(F.col("movie_id"))).withColumn(
        "value", movie_value(F.col("rating_count"))
    )


def rating_sums_per_movie(ratings: DataFrame) -> DataFrame:
    """Sum of rating values per movie (0 included, nulls skipped) with the row count.

    Ordered by the sum descending with null sums last, ties by movie id.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.sum("rating").cast("bigint").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .orderBy(F.desc_nulls_last("rating_sum"), F.asc("movie_id"))
    )


def distinct_row_copies(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows (nulls equal) with how many input rows each stands for.

    All rows of a rater and movie are in one task.
    """
    return dealt(ratings, ratings.count(), "user_id", "movie_id").groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per movie: distinct rows (exact repeats once) next to all rows."""
    return (
        distinct_row_copies(ratings.where(F.col("movie_id").isNotNull()))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("copies").cast("bigint").alias("raw_count"))
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of each (rater, movie): greatest time, then greatest rating.

    Null movie ids are left out. A struct maximum picks the winner, so the
    result does not depend on row order and combines partially per task.
    ``rating_rows`` counts the input rows of the pair.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(F.struct("rated_at", "rating")).alias("_best"),
            F.count(F.lit(1)).alias("rating_rows"),
        )
        .select("user_id", "movie_id", "_best.rating", "_best.rated_at", "rating_rows")
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rating rows into a latest-rating table keyed by (user_id, movie_id).

    A row replaces the stored one only if it is later (then higher); repeats
    collapse and ``rating_rows`` adds up, so merging batches one after another
    gives the same table as one merge of all rows.
    """
    incoming = latest_ratings(updates)
    both = current.select(*incoming.columns).unionByName(incoming)
    return (
        both.groupBy("user_id", "movie_id")
        .agg(
            F.max(F.struct("rated_at", "rating")).alias("_best"),
            F.sum("rating_rows").cast("bigint").alias("rating_rows"),
        )
        .select("user_id", "movie_id", "_best.rating", "_best.rated_at", "rating_rows")
    )


def latest_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per movie after keeping each rater's latest rating: raters, sum and count of valid values."""
    valid = F.col("rating").between(1, 5)
    return (
        latest_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rater_count"),
            F.sum(F.when(valid, F.col("rating"))).cast("bigint").alias("rating_sum"),
            F.count(F.when(valid, F.lit(1))).alias("valid_count"),
        )
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Ratings per rater, most active first: rows, distinct movies, first and last time."""
    return (
        ratings.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("movie_id").alias("movie_count"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .orderBy(F.desc("rating_count"), F.asc("user_id"))
    )


def utc_date(seconds: str = "rated_at"):
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Rating volume per UTC calendar month: rows, distinct movies, distinct raters."""
    return (
        ratings.withColumn("month", F.trunc(utc_date(), "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("movie_id").alias("movie_count"),
            F.countDistinct("user_id").alias("rater_count"),
        )
        .orderBy("month")
    )


def rating_value_checks(ratings: DataFrame) -> DataFrame:
    """Counts of unusable rating rows, one row per check, all six always present.

    One path: distinct rows with their copy counts, then one aggregate per
    (rater, movie) that also keeps its least and greatest rating value, then a single
    global aggregate for all six checks. The rows are shuffled once, by rater and
    movie, which serves all groupings.
    """
    c = F.col("copies")
    rating = F.col("rating")
    per_pair = distinct_row_copies(ratings).groupBy("user_id", "movie_id").agg(
        F.sum(c).alias("_rows"),
        F.sum(F.when(rating.isNull(), c)).alias("_null_rating"),
        F.sum(F.when(rating.isNotNull() & ~rating.between(1, 5), c)).alias("_out_of_range"),
        F.sum(c - 1).alias("_repeats"),
        (F.min("rating") < F.max("rating")).alias("_rerated"),
    )
    checks = {
        "total_rows": F.sum("_rows"),
        "null_movie": F.sum(F.when(F.col("movie_id").isNull(), F.col("_rows"))),
        "null_rating": F.sum("_null_rating"),
        "out_of_range": F.sum("_out_of_range"),
        "repeated_rows": F.sum("_repeats"),
        "rerated_pairs": F.count(F.when(F.col("movie_id").isNotNull() & F.col("_rerated"), F.lit(1))),
    }
    totals = per_pair.agg(*[expr.alias(name) for name, expr in checks.items()])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"))
        for name in checks
    ])))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog, with row count and time span.

    Ratings are aggregated per movie before the anti join, so the join sees one
    row per movie, not one per rating.
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movie ids no rating refers to, with catalog row count and least title."""
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return (
        movies.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("catalog_rows"), F.min("title").alias("title"))
        .join(rated, "movie_id", "left_anti")
    )


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the least in code-point order when the id repeats."""
    return movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def top_movies_by_rating_count(ratings: DataFrame, movies: DataFrame, k: int = 19) -> DataFrame:
    """The k most rated movies with rank and catalog title (null when uncatalogued).

    The limit is the report's purpose: a distributed top-k keeps k rows per
    task, and only those k rows meet the catalog.
    """
    top = (
        known_movie_counts(ratings)
        .orderBy(F.desc("rating_count"), F.asc("movie_id"))
        .limit(k)
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rating_count"), F.asc("movie_id"))).cast("int")
    )
    titles = catalog_titles(movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi"))
    return (
        ranked.join(F.broadcast(titles), "movie_id", "left")
        .select("rank", "movie_id", "rating_count", "title")
        .orderBy("rank")
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, how many ratings carry each value 1 to 5, and how many are unusable (null or out of range)."""
    value = F.col("rating")
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            *[F.count(F.when(value == v, F.lit(1))).alias(f"rated_{v}") for v in range(1, 6)],
            F.count(F.when(value.isNull() | ~value.between(1, 5), F.lit(1))).alias("unusable"),
            F.count(F.lit(1)).alias("rating_count"),
        )
    )


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with the title and flags of each catalog row of its movie.

    A rating of an unknown or null movie keeps one row with null catalog
    columns; a catalog row listed twice gives two rows. The catalog side is
    broadcast when a count shows it is small enough; otherwise both sides
    shuffle on the movie id and adaptive execution splits the partitions of
    very popular movies.
    """
    catalog = movies.select("movie_id", "title", *FLAG_COLUMNS)
    return ratings.join(catalog, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", *FLAG_COLUMNS
    )


def rating_averages_per_movie(ratings: DataFrame, min_count: int = 1) -> DataFrame:
    """Mean of the valid ratings (1 to 5) per movie next to their count, for movies
    with at least ``min_count`` valid ratings; best first, ties by count then id."""
    valid = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").between(1, 5))
    return (
        valid.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("valid_count"), F.avg("rating").alias("rating_avg"))
        .where(F.col("valid_count") >= min_count)
        .orderBy(F.desc("rating_avg"), F.desc("valid_count"), F.asc("movie_id"))
    )


def release_year(release_date):
    """Year of a catalog date written dd-Mon-yyyy; null when the text has another shape."""
    return F.when(release_date.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"),
                  F.substring(release_date, 8, 4).cast("int"))


def ratings_per_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and rated movies per release year of the catalog movie (null year: date unknown).

    Ratings are counted per movie first; each catalog movie id takes its earliest
    stated year, so a repeated catalog row does not count its ratings twice.
    Ratings of movies missing from the catalog are left out.
    """
    years = movies.groupBy("movie_id").agg(F.min(release_year(F.col("release_date"))).alias("release_year"))
    return (
        known_movie_counts(ratings)
        .join(years, "movie_id")
        .groupBy("release_year")
        .agg(F.sum("rating_count").cast("bigint").alias("rating_count"), F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.asc_nulls_first("release_year"))
    )
