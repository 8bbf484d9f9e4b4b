"""Approximate distinct counts, quantiles and heavy hitters over the rating log.

Distinct raters use mergeable HyperLogLog sketches: one sketch per movie,
unioned per genre, so genre estimates never join raw ratings to genres.
With 2^12 registers the relative standard error is about 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.genres import movie_genre_pairs
from tallyframe.operators.ratings import known_movie_counts

SKETCH_LG_K = 12


def movie_rater_sketches(ratings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of rater ids per movie, with the exact row count."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("rating_count"))
    )


def approx_raters_per_movie(ratings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct raters per movie, next to the exact number of rating rows."""
    return movie_rater_sketches(ratings, lg_k).select(
        "movie_id", F.hll_sketch_estimate("sketch").alias("raters"), "rating_count"
    )


def approx_genre_raters(ratings: DataFrame, movies: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct raters per genre, from per-movie sketches unioned per genre."""
    members = movie_genre_pairs(movies).distinct()
    sketches = movie_rater_sketches(ratings, lg_k).select("movie_id", "sketch")
    return (
        sketches.join(members, "movie_id")
        .groupBy("genre_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("genre_id", F.hll_sketch_estimate("sketch").alias("raters"))
    )


QUANTILES = [0.5, 0.9, 0.99, 1.0]


def approx_rating_count_quantiles(ratings: DataFrame, probabilities: list[float] = QUANTILES,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the per-movie rating counts, plus the exact number of movies.

    ``percentile_approx`` keeps a bounded summary per task; with accuracy 10,000
    the rank error is at most 1/10,000 of the movies. The top quantile is the
    exact maximum.
    """
    counts = known_movie_counts(ratings)
    summary = counts.agg(
        F.percentile_approx("rating_count", probabilities, accuracy).alias("_q"),
        F.max("rating_count").alias("_max"),
        F.count(F.lit(1)).alias("movies"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("_q").alias("q"))
    return summary.select(F.inline(rows), "_max", "movies").select(
        F.col("p").cast("double"),
        F.when(F.col("p") >= 1.0, F.col("_max")).otherwise(F.col("q")).cast("bigint").alias("count_at"),
        "movies",
    )


def approx_heavy_movies(ratings: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Movies holding at least ``share`` of all ratings, found without counting every movie.

    A frequent-items sketch with the lower ``support`` proposes at most
    1/support candidate ids (it never misses an id above the support). A second
    pass counts the candidates and, in the same aggregate, all other rows as one
    group; that group is combined map-side, so it costs one row per task. The
    estimate is each candidate's counted share of the total.
    """
    known = ratings.where(F.col("movie_id").isNotNull()).select("movie_id")
    candidates = (
        known.stat.freqItems(["movie_id"], support)
        .select(F.explode("movie_id_freqItems").alias("movie_id"), F.lit(True).alias("_candidate"))
    )
    counted = (
        known.join(F.broadcast(candidates), "movie_id", "left")
        .groupBy(F.when(F.col("_candidate"), F.col("movie_id")).alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = F.sum("_n").over(Window.partitionBy())
    return (
        counted.select("movie_id", (F.col("_n") / total).alias("share_estimate"))
        .where(F.col("movie_id").isNotNull() & (F.col("share_estimate") >= share))
    )
