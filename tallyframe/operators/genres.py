"""Genre membership from catalog flags and rating totals per genre.

Catalog rows carry one 0/1 flag per genre. A genre id is the flag's zero-based
position. Ratings are always counted per movie first, and only those per-movie
counts meet the catalog, so the fan-out to genres works on one row per movie
and genre instead of one per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.formatting import genre_key, genre_value
from tallyframe.operators.ratings import known_movie_counts
from tallyframe.schemas import ACTION_GENRE_ID, FLAG_COLUMNS, GENRE_NAMES, WIDE_COUNT_COLUMNS


def flags(skip: tuple[int, ...] = ()) -> Column:
    """The 19 flag columns as one array, in genre-id order (optionally with some left out)."""
    return F.array(*[F.col(c) for i, c in enumerate(FLAG_COLUMNS) if i not in skip])


def _any_set(array: Column) -> Column:
    """True when some element equals 1; nulls and other values never count."""
    return F.exists(array, lambda f: F.coalesce(f == 1, F.lit(False)))


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """One (movie_id, genre_id) row per flag equal to 1; a repeated catalog row repeats its pairs."""
    return (
        movies.select("movie_id", F.posexplode(flags()).alias("genre_id", "flag"))
        .where(F.col("flag") == 1)
        .select("movie_id", F.col("genre_id").cast("int"))
    )


def flag_any_genre(movies: DataFrame, skip: tuple[int, ...] = ()) -> DataFrame:
    """Each catalog row's movie id with has_genre = 1 if any flag equals 1, else 0."""
    return movies.select("movie_id", has_genre(skip).alias("has_genre"))


def has_genre(skip: tuple[int, ...] = ()) -> Column:
    return F.when(_any_set(flags(skip=skip)), F.lit(1)).otherwise(F.lit(0))


def catalog_flag_anomalies(movies: DataFrame) -> DataFrame:
    """Catalog rows with a flag that is null or not 0/1, or with no genre at all.

    bad_flags lists the genre ids of the unclean flags in ascending order.
    """
    ids = F.sequence(F.lit(0), F.lit(len(FLAG_COLUMNS) - 1))
    bad = F.filter(ids, lambda i: F.coalesce(~F.get(F.col("_flags"), i).isin(0, 1), F.lit(True)))
    return (
        movies.select("movie_id", flags().alias("_flags"))
        .select("movie_id", (~_any_set(F.col("_flags"))).alias("no_genre"), bad.alias("bad_flags"))
        .where(F.col("no_genre") | (F.size("bad_flags") > 0))
    )


def repeated_catalog_ids(movies: DataFrame) -> DataFrame:
    """Movie ids listed more than once, with their row count and distinct row count."""
    copies = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("movie_id")
        .agg(F.sum("_n").cast("bigint").alias("catalog_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("catalog_rows") >= 2)
    )


def movie_genre_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each (movie, genre) pair with how often it is listed and the movie's rating count (0 if unrated)."""
    pairs = movie_genre_pairs(movies).groupBy("movie_id", "genre_id").agg(
        F.count(F.lit(1)).alias("pair_count")
    )
    counts = known_movie_counts(ratings)
    return (
        pairs.join(counts, "movie_id", "left")
        .select("movie_id", "genre_id", "pair_count",
                F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"))
    )


def rows_per_movie(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id (``_n``), the null id included; the shared first step of the genre totals."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))


def genre_rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per genre, a rating counting once for each genre (and catalog copy) of its movie."""
    return long_totals(rows_per_movie(ratings), movies)


def long_totals(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre totals from per-movie row counts: each (movie, genre) pair row, repeats
    included, meets its movie's count (a null id meets nothing); one sum per genre."""
    return (
        movie_genre_pairs(movies)
        .join(per_movie, "movie_id", "left")
        .groupBy("genre_id")
        .agg(F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("rating_count"))
    )


def genres_by_rating_count(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre totals ranked from most to least rated, ties by genre id."""
    return genre_rating_totals(ratings, movies).orderBy(F.desc("rating_count"), F.asc("genre_id"))


def genre_name(genre_id: Column, names: list[str] = GENRE_NAMES) -> Column:
    """Name of a genre id by zero-based position in the list; null outside it."""
    return F.get(F.array(*[F.lit(n) for n in names]), genre_id)


def label_genres(totals: DataFrame, names: list[str] = GENRE_NAMES) -> DataFrame:
    """Add the genre name next to each genre id, keeping the row order."""
    return totals.select("genre_id", genre_name(F.col("genre_id"), names).alias("genre"), "rating_count")


def genre_report(labelled: DataFrame, bare: bool = False) -> DataFrame:
    """Fixed-width report text for labelled genre totals, order kept.

    key = 'Genre: ' + name left-aligned to 11 + ' with ID: ' + id right-aligned to 2
    + ' is rated:'; value = total right-aligned to 5 + ' times.'. With ``bare`` the
    key is the id and the value the total, as plain decimal text.
    """
    if bare:
        key = F.col("genre_id").cast("string")
        value = F.col("rating_count").cast("string")
    else:
        key = genre_key(F.col("genre"), F.col("genre_id"))
        value = genre_value(F.col("rating_count"))
    return labelled.select("genre_id", key.alias("key"), value.alias("value"))


def genre_totals_wide(ratings: DataFrame, movies: DataFrame, genres: int = 19) -> DataFrame:
    """One summed column per genre over every rating paired with each catalog row of its movie.

    Rows are split by has_genre (any flag of the pair equal to 1). A rating of an
    unknown or null movie pairs with nothing and falls under has_genre 0 with
    null flags. Each sum adds the flag values themselves, so a flag of 2 adds 2,
    and is null when its group holds no non-null flag. With ``genres=18`` the
    action genre is left out of both the test and the columns.

    Ratings are first counted per movie id, so the join and the sums run over
    one row per movie and catalog row, weighted by that count.
    """
    return wide_totals(rows_per_movie(ratings), movies, genres)


def wide_totals(per_movie: DataFrame, movies: DataFrame, genres: int = 19) -> DataFrame:
    """Wide genre totals from per-movie row counts (see :func:`genre_totals_wide`)."""
    skip = (ACTION_GENRE_ID,) if genres == 18 else ()
    catalog = movies.select("movie_id", *FLAG_COLUMNS).where(F.col("movie_id").isNotNull())
    paired = per_movie.join(catalog, "movie_id", "left")
    keep = [i for i in range(len(FLAG_COLUMNS)) if i not in skip]
    sums = [
        F.sum(F.col(FLAG_COLUMNS[i]).cast("bigint") * F.col("_n")).alias(WIDE_COUNT_COLUMNS[i])
        for i in keep
    ]
    return paired.groupBy(has_genre(skip).alias("has_genre")).agg(*sums)


def wide_count_columns(genres: int = 19) -> list[str]:
    skip = (ACTION_GENRE_ID,) if genres == 18 else ()
    return [c for i, c in enumerate(WIDE_COUNT_COLUMNS) if i not in skip]


def genre_totals_reconciliation(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Long and wide genre totals side by side for every genre id, with their difference.

    The two agree on clean catalogs; a flag of 2 counts in the wide sums only.
    Both start from the same per-movie counts, so the ratings are read once.
    """
    per_movie = rows_per_movie(ratings)
    long = long_totals(per_movie, movies)
    wide = wide_totals(per_movie, movies).where(F.col("has_genre") == 1)
    stacked = wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("genre_id"), F.col(c).alias("wide_count"))
        for i, c in enumerate(WIDE_COUNT_COLUMNS)
    ])))
    return (
        genres.select("genre_id", "name")
        .join(long, "genre_id", "left")
        .join(stacked, "genre_id", "left")
        .select(
            "genre_id", "name",
            F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("long_count"),
            F.coalesce(F.col("wide_count"), F.lit(0)).cast("bigint").alias("wide_count"),
        )
        .withColumn("difference", F.col("wide_count") - F.col("long_count"))
        .orderBy("genre_id")
    )


def genre_rater_counts(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct raters per genre next to its rating total, from one pass over the ratings.

    Ratings meet the genre membership with its multiplicity (a catalog row listed
    twice counts its ratings twice) where they are read. One aggregate per genre then
    counts distinct raters and sums the weighted rows, combined before the shuffle;
    a zero row per genre keeps genres whose movies are all unrated.
    """
    membership = movie_genre_pairs(movies).groupBy("movie_id", "genre_id").agg(F.count(F.lit(1)).alias("_m"))
    hits = ratings.join(membership, "movie_id").select("genre_id", "user_id", F.col("_m").alias("_w"))
    present = membership.select("genre_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(0).cast("bigint").alias("_w"))
    per_genre = hits.unionByName(present).groupBy("genre_id").agg(
        F.countDistinct("user_id").alias("rater_count"),
        F.sum("_w").cast("bigint").alias("rating_count"),
    )
    return per_genre.join(genres.select("genre_id", "name"), "genre_id", "left").select(
        "genre_id", "name", "rater_count", "rating_count"
    )


def cogroup_ratings_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, its sorted rating values and sorted genre ids side by side.

    A movie with only ratings or only genres keeps an empty list on the other
    side. Rating values are first counted per (movie, value), which holds a
    handful of rows per movie, and each list is rebuilt from those counts, so no
    task gathers raw rating rows of a popular movie.
    """
    value_counts = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_list(F.struct("rating", "_n"))).alias("_vc"))
        .select("movie_id", F.flatten(F.transform(
            "_vc", lambda v: F.array_repeat(v["rating"], v["_n"].cast("int"))
        )).alias("ratings"))
    )
    genre_counts = (
        movie_genre_pairs(movies)
        .groupBy("movie_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_list(F.struct("genre_id", "_n"))).alias("_gc"))
        .select("movie_id", F.flatten(F.transform(
            "_gc", lambda v: F.array_repeat(v["genre_id"], v["_n"].cast("int"))
        )).alias("genre_ids"))
    )
    empty = F.array().cast("array<int>")
    return value_counts.join(genre_counts, "movie_id", "full").select(
        "movie_id",
        F.coalesce(F.col("ratings"), empty).alias("ratings"),
        F.coalesce(F.col("genre_ids"), empty).alias("genre_ids"),
    )


def genre_totals_from_records(records: DataFrame) -> DataFrame:
    """Ratings per genre from tagged raw lines, in one pass over the lines.

    ``records`` are tagged lines (``record_type``, ``movie_id``, ``fields``).
    Rating lines contribute one rating to their movie; each catalog line
    contributes its genres, one per flag whose text is exactly ``1``, so a
    catalog line listed twice counts twice. One aggregate per movie counts its
    ratings and, per genre, its catalog entries holding that genre (combined
    map-side, so a popular movie costs one row per task); a final aggregate
    multiplies and sums per genre. Genres held only by unrated movies appear
    with 0; ratings of uncatalogued movies add nothing.
    """
    is_rating = F.col("record_type") == "rating"
    is_entry = F.col("record_type") == "metadata"
    # Invalid lines fall in the null movie group and count nowhere; filtering them
    # out first would make the optimizer repeat the line parsing inside the filter.
    per_movie = records.groupBy("movie_id").agg(
        F.count(F.when(is_rating, F.lit(1))).alias("_ratings"),
        *[
            F.count(F.when(is_entry & (F.get(F.col("fields"), 5 + i) == "1"), F.lit(1))).alias(f"_e{i}")
            for i in range(len(FLAG_COLUMNS))
        ],
    )
    totals = per_movie.agg(*[
        F.struct(
            F.lit(i).alias("genre_id"),
            F.sum(F.col(f"_e{i}") * F.col("_ratings")).cast("bigint").alias("rating_count"),
            F.sum(f"_e{i}").alias("entries"),
        ).alias(f"_t{i}")
        for i in range(len(FLAG_COLUMNS))
    ])
    return (
        totals.select(F.inline(F.array(*[F.col(f"_t{i}") for i in range(len(FLAG_COLUMNS))])))
        .where(F.col("entries") > 0)
        .select("genre_id", "rating_count")
    )


def rater_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rater and genre: the rater's ratings of movies with that genre and
    their share of all the rater's ratings (non-null movie ids).

    A rating counts once for each genre (and catalog copy) of its movie, so a
    rater's shares can add up to more than 1. Ratings meet the genre membership
    where they are read; only counts per rater and genre, and per rater, are shuffled.
    """
    rated = ratings.where(F.col("movie_id").isNotNull())
    membership = movie_genre_pairs(movies).groupBy("movie_id", "genre_id").agg(F.count(F.lit(1)).alias("_m"))
    per_genre = (
        rated.join(membership, "movie_id")
        .groupBy("user_id", "genre_id")
        .agg(F.sum("_m").cast("bigint").alias("rating_count"))
    )
    totals = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"))
    return per_genre.join(totals, "user_id").select(
        "user_id", "genre_id", "rating_count", (F.col("rating_count") / F.col("_total")).alias("share")
    )
