"""Core jobs agree with their reference SQL on small random tables full of ties,
nulls, repeated rows, repeated catalog ids, unclean flags and unknown movies."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.plans import genres, orders, ratings
from tallyframe.schemas import FLAG_COLUMNS, GENRE_NAMES, ORDER_COLUMNS
from tests.compare import assert_same

JOBS = [
    (ratings.rating_counts, ratings.RATING_COUNTS_SQL),
    (ratings.distinct_rating_counts, ratings.DISTINCT_RATING_COUNTS_SQL),
    (ratings.upsert_latest_ratings, ratings.LATEST_RATINGS_SQL),
    (ratings.latest_rating_counts, ratings.LATEST_RATING_COUNTS_SQL),
    (ratings.rating_value_checks, ratings.RATING_VALUE_CHECKS_SQL),
    (ratings.unknown_movie_ratings, ratings.UNKNOWN_MOVIE_RATINGS_SQL),
    (ratings.unrated_movies, ratings.UNRATED_MOVIES_SQL),
    (ratings.top_movies_by_rating_count, ratings.TOP_MOVIES_SQL),
    (genres.genre_rating_totals, genres.GENRE_RATING_TOTALS_SQL),
    (genres.movie_genre_rating_counts, genres.MOVIE_GENRE_RATING_COUNTS_SQL),
    (genres.genre_totals_wide, genres.GENRE_TOTALS_WIDE_SQL),
    (genres.genre_totals_wide_18_csv, genres.GENRE_TOTALS_WIDE_18_SQL),
    (genres.genre_totals_reconciliation, genres.GENRE_TOTALS_RECONCILIATION_SQL),
    (genres.genre_rater_counts, genres.GENRE_RATER_COUNTS_SQL),
    (genres.cogroup_ratings_genres, genres.COGROUP_RATINGS_GENRES_SQL),
    (genres.catalog_flag_anomalies, genres.CATALOG_FLAG_ANOMALIES_SQL),
    (orders.order_counts, orders.ORDER_COUNTS_SQL),
    (orders.orders_into_target, orders.ORDERS_INTO_TARGET_SQL),
    (orders.orders_into_target_normalized, orders.ORDERS_INTO_TARGET_NORMALIZED_SQL),
    (orders.target_spelling_variants, orders.TARGET_SPELLING_VARIANTS_SQL),
]


def random_tables(folder: str, seed: int) -> None:
    """Write made-up ratings, catalog, genres and game orders drawn from ``seed``."""
    rnd = random.Random(seed)
    movie_ids = list(range(1, 25))
    rating_rows = []
    for _ in range(400):
        movie = rnd.choice(movie_ids + [99, 100, None])
        rating = rnd.choice([1, 2, 3, 4, 5, 0, None])
        rating_rows.append((rnd.randint(1, 15), movie, rating, rnd.randint(1, 40)))
    rating_rows += rnd.sample(rating_rows, 40)
    pq.write_table(pa.table({
        "user_id": pa.array([r[0] for r in rating_rows], pa.int64()),
        "movie_id": pa.array([r[1] for r in rating_rows], pa.int64()),
        "rating": pa.array([r[2] for r in rating_rows], pa.int32()),
        "rated_at": pa.array([r[3] for r in rating_rows], pa.int64()),
    }), f"{folder}/ratings.parquet")

    movies = []
    for movie in rnd.sample(movie_ids, 18) + [50]:
        flags = [rnd.choice([0, 0, 0, 1, 1, 2, None]) if rnd.random() < 0.5 else 0 for _ in FLAG_COLUMNS]
        row = {"movie_id": movie, "title": rnd.choice(["B", "A", "Ç", "a"]) + str(movie),
               "release_date": "01-Jan-1990", "video_release_date": None, "url": f"u{movie}"}
        row.update(dict(zip(FLAG_COLUMNS, flags)))
        movies.append(row)
    movies += [dict(m) for m in rnd.sample(movies, 3)]
    columns = {c: [m[c] for m in movies] for c in movies[0]}
    types = {"movie_id": pa.int64(), "title": pa.string(), "release_date": pa.string(),
             "video_release_date": pa.string(), "url": pa.string()}
    pq.write_table(pa.table({c: pa.array(v, types.get(c, pa.int32())) for c, v in columns.items()}),
                   f"{folder}/movies.parquet")
    pq.write_table(pa.table({"genre_id": pa.array(range(19), pa.int32()), "name": pa.array(GENRE_NAMES)}),
                   f"{folder}/genres.parquet")

    spellings = ['"Holland"', "Holland", '"holland"', '"Holland "', '"Kiel"', "Kiel", '""', None]
    places = ['"Ruhr"', "Ruhr", '"Spain (NC)"', '"Spain"', None]
    order_rows = [
        [rnd.choice(['"1"', '"2"', None]), f'"{i}"', '"MOVE"', rnd.choice(places), rnd.choice(spellings),
         '""', rnd.choice(['"1"', '"0"']), '""', '"1"']
        for i in range(300)
    ]
    pq.write_table(pa.table({c: pa.array([r[i] for r in order_rows], pa.string()) for i, c in enumerate(ORDER_COLUMNS)}),
                   f"{folder}/game_orders.parquet")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_core_jobs_on_random_tables(spark, scratch_dir, seed):
    random_tables(scratch_dir, seed)
    for job, sql in JOBS:
        assert_same(job(spark, scratch_dir), scratch_dir, sql)
