"""Raters as groups of people: accounts that act alike, and how many people a genre reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.dealing import dealt
from tallyframe.operators.genres import movie_genre_pairs
from tallyframe.operators.ratings import utc_date
from tallyframe.session import checkpointed


def coordinated_raters(ratings: DataFrame, overlap: float = 0.8, min_movies: int = 5) -> DataFrame:
    """Groups of raters who rated nearly the same movies, one row per rater in a group.

    Two raters are linked if both rated at least ``min_movies`` different movies and the movies
    of both, divided by the movies of either, are at least ``overlap``; groups are
    connected by links.

    No link is missed and no two raters are compared without need. Raters with equal movies
    are one entry. Each entry lists its movies from the rarest to the most popular; two
    entries this alike must share a movie among the first few of both lists, and have similar
    sizes, so popular movies bring hardly anyone together. Only such pairs are compared in full.
    """
    pairs = ratings.where("movie_id is not null").select("user_id", "movie_id").distinct()
    raters = pairs.groupBy("movie_id").agg(F.count("*").alias("raters"))
    lists = pairs.join(raters, "movie_id").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("raters", "movie_id")))["movie_id"].alias("movies")).where(F.size("movies") >= min_movies)
    members = checkpointed(lists.select("user_id", F.size("movies").alias("movie_count"), "movies"))
    same = members.groupBy("movies").agg(F.min("user_id").alias("entry"), F.count("*").alias("entry_raters"))
    entries = checkpointed(same.select("entry", "movies", F.size("movies").alias("size")))

    # Sizes of linked entries differ by a factor of at most 1 / overlap, so they are in the
    # same or in neighbouring classes. The small slack keeps rounding from shortening lists.
    size_class = F.floor(F.log("size") / -F.log(F.lit(overlap)) + 1e-9) if overlap < 1 else F.col("size")
    kept = F.col("size") - F.ceil(F.col("size") * overlap - 1e-9) + 1
    rare = entries.select("entry", "size", size_class.alias("size_class"),
                          F.posexplode(F.slice("movies", F.lit(1), kept.cast("int"))).alias("at", "movie"))
    near = rare.select(F.col("entry").alias("other"), F.col("size").alias("other_size"), "movie", F.col("at").alias("other_at"),
                       F.explode(F.array(F.col("size_class"), F.col("size_class") + 1)).alias("size_class"))
    # Movies still to come in both lists bound what the two can share.
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at")) + F.least("at", "other_at")
    candidates = rare.join(near, ["movie", "size_class"]).where(
        ((F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other") < F.col("entry"))))
        & (F.col("other_size") >= F.col("size") * overlap - 1e-9)
        & (most >= (F.col("size") + F.col("other_size")) * overlap / (1 + overlap) - 1e-9)
    ).select("entry", "other").distinct()
    both = candidates.join(entries.select("entry", "movies"), "entry").join(
        entries.select(F.col("entry").alias("other"), F.col("movies").alias("other_movies")), "other")
    shared = F.size(F.array_intersect("movies", "other_movies"))
    links = both.where(shared / (F.size("movies") + F.size("other_movies") - shared) >= overlap).select("entry", "other")

    alike = members.join(same.where("entry_raters > 1").select("movies", "entry"), "movies").select("user_id", "entry")
    groups = connected_components(links.union(alike), "entry", "other")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_raters"))
    return groups.join(sizes, "component").join(members, F.col("node") == F.col("user_id")).select(
        "user_id", F.col("component").alias("group_id"), "group_raters", F.col("movie_count").cast("long").alias("movie_count"))


def rater_reach_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Exact number of different raters per genre and month, per genre, per month and overall.

    Raters are kept as bitmaps, one per 32,768 neighbouring ids, genre and month. A total
    combines the bitmaps of its parts, so a rater counts once in it and no rating is read
    again. Totals per month and overall include movies without a genre.
    """
    number = ratings.count()
    seen = dealt(ratings.select("user_id", "movie_id", F.trunc(utc_date(), "month").alias("month")), number, "movie_id", "user_id").distinct()
    genres = movie_genre_pairs(movies).distinct()
    members = seen.join(genres, "movie_id").select("user_id", "genre_id", "month").union(
        seen.select("user_id", F.lit(None).cast("int"), "month")).withColumn("bucket", F.bitmap_bucket_number("user_id"))
    # A bitmap is built in one task from the rows of its few raters, a rating having about three genres.
    bits = checkpointed(dealt(members, 3 * number, "bucket", "genre_id", "month").groupBy("bucket", "genre_id", "month").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("raters")))
    whole = bits.groupBy("bucket", "genre_id").agg(F.bitmap_or_agg("raters").alias("raters"))
    counted = bits.select("genre_id", "month", "raters").union(
        whole.select("genre_id", F.lit(None).cast("date"), "raters"))
    return counted.groupBy("genre_id", "month").agg(F.sum(F.bitmap_count("raters")).alias("rater_count"))
