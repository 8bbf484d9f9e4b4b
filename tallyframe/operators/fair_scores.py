"""Movie scores that do not depend on who happened to rate a movie."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.dealing import ROWS_PER_TASK
from tallyframe.operators.ratings import latest_ratings
from tallyframe.session import checkpointed


def fair_movie_scores(ratings: DataFrame, restraint: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """Rated movies by score, with harsh and lenient raters evened out.

    Each rating is explained as the overall mean plus one number for its rater and one for
    its movie. The numbers are those with the smallest squared error plus ``restraint``
    times the sum of their squares, which holds movies with few ratings near the mean. Only
    each rater's latest rating of a movie counts, and only if it is 1 to 5.

    The raters' numbers follow from the movies', so conjugate gradients solve for the
    movies alone; every step passes sums once to the raters and back, and only totals
    reach the driver. The ratings themselves stay where they are: one copy lies by movie,
    one by rater. No eigenvalue of the equations lies below ``restraint``, so the size
    of what is left unexplained bounds the error: the search ends when no score can be off
    by more than ``tolerance``.
    """
    pairs = checkpointed(latest_ratings(ratings).where(F.col("rating").between(1, 5)).select("user_id", "movie_id", "rating"))
    mean, number = pairs.agg(F.coalesce(F.avg("rating"), F.lit(0.0)), F.count("*")).first()
    # Fewer tasks than a join has by default would make it move the ratings again.
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(number / ROWS_PER_TASK))
    by_movie, by_rater = (checkpointed(pairs.select("user_id", "movie_id").repartition(tasks, key).sortWithinPartitions(key))
                          for key in ("movie_id", "user_id"))

    def through_raters(values: DataFrame) -> DataFrame:
        """Per movie, what its raters' numbers take up of ``value`` given per rating."""
        raters = values.groupBy("user_id").agg((F.sum("value") / (F.count("*") + restraint)).alias("share"))
        return by_rater.join(raters, "user_id").groupBy("movie_id").agg(F.sum("share").alias("taken"))

    movies = pairs.groupBy("movie_id").agg(F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating"))
    weight = F.col("rating_count") + restraint
    left = F.col("rating_count") * (F.col("mean_rating") - mean) - F.col("taken")
    state = checkpointed(
        movies.join(through_raters(pairs.withColumn("value", F.col("rating") - mean)), "movie_id")
        .select("movie_id", "rating_count", "mean_rating", F.lit(0.0).alias("effect"), left.alias("left"), (left / weight).alias("step")))

    def sizes(table: DataFrame) -> tuple[float, float]:
        squared = F.col("left") * F.col("left")
        return tuple(table.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in (squared, squared / weight)]).first())

    unexplained, weighted = sizes(state)
    while unexplained ** 0.5 > restraint * tolerance:
        taken = through_raters(by_movie.join(state.select("movie_id", F.col("step").alias("value")), "movie_id"))
        moved = checkpointed(state.join(taken, "movie_id").withColumn("change", weight * F.col("step") - F.col("taken")).drop("taken"))
        length = weighted / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns({
            "effect": F.col("effect") + length * F.col("step"), "left": F.col("left") - length * F.col("change")}).drop("change")
        before = weighted
        unexplained, weighted = sizes(moved)
        state = moved.withColumn("step", F.col("left") / weight + weighted / before * F.col("step"))
    return state.select("movie_id", "rating_count", "mean_rating", (F.col("effect") + mean).alias("score")).orderBy(
        F.desc("score"), "movie_id")
