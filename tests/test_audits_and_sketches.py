"""Late arrivals against a brute-force scan; sketch-based estimates against exact counts;
the rating model against held-out ratings."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyframe.operators import approx, arrival
from tallyframe.operators import genres as G
from tallyframe.operators import ratings as R


def test_late_ratings_match_a_running_maximum(spark, scratch_dir):
    # Made-up rating times, mostly rising, with some rows arriving late.
    rnd = random.Random(5)
    times, t = [], 1_000_000
    for _ in range(5000):
        t += rnd.randint(0, 100)
        times.append(t - (rnd.randint(0, 5000) if rnd.random() < 0.05 else 0))
    table = pa.table({
        "user_id": pa.array([i % 50 for i in range(5000)], pa.int64()),
        "movie_id": pa.array([None if i % 97 == 0 else i % 30 for i in range(5000)], pa.int64()),
        "rating": pa.array([i % 5 + 1 for i in range(5000)], pa.int32()),
        "rated_at": pa.array(times, pa.int64()),
    })
    path = f"{scratch_dir}/ratings.parquet"
    pq.write_table(table, path, row_group_size=300)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        planned = arrival.late_ratings(spark.read.parquet(path), range_rows=700)
        # Read in other splits than it was planned with.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        late = planned.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    one_range = arrival.late_ratings(spark.read.parquet(path)).collect()
    assert sorted(one_range, key=str) == sorted(late, key=str)
    expected, best = {}, None
    for i, ts in enumerate(times):
        if best is not None and best > ts:
            expected[i + 1] = (ts, best - ts)
        best = ts if best is None else max(best, ts)
    assert {r.arrival_no: (r.rated_at, r.seconds_late) for r in late} == expected
    assert len(expected) > 50


def test_raters_per_movie_estimates(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    exact = {r.movie_id: (r.n, r.rows) for r in ratings.where("movie_id is not null").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = {r.movie_id: (r.raters, r.rating_count) for r in approx.approx_raters_per_movie(ratings).collect()}
    assert got.keys() == exact.keys()
    for movie, (n, rows) in exact.items():
        est, count = got[movie]
        assert count == rows
        assert abs(est - n) <= max(0.08 * n, 2 if n < 25 else 0)


def test_genre_raters_estimates(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    exact = {r.genre_id: r.rater_count for r in G.genre_rater_counts(
        ratings, movies, spark.read.parquet(f"{odd}/genres.parquet")).collect() if r.rater_count > 0}
    got = {r.genre_id: r.raters for r in approx.approx_genre_raters(ratings, movies).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[g] - n) <= 0.08 * n for g, n in exact.items())


def test_rating_count_quantiles(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    counts = sorted(r.rating_count for r in R.known_movie_counts(ratings).collect())
    rows = {r.p: (r.count_at, r.movies) for r in approx.approx_rating_count_quantiles(ratings).collect()}
    n = len(counts)
    for p, (value, movies) in rows.items():
        assert movies == n
        if p == 1.0:
            assert value == counts[-1]
        else:
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_movies(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    known = ratings.where("movie_id is not null")
    total = known.count()
    share = {r.movie_id: r.n / total for r in known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.movie_id: r.share_estimate for r in approx.approx_heavy_movies(ratings).collect()}
    assert {m for m, s in share.items() if s >= 0.01} <= got.keys()
    assert all(share[m] >= 0.005 and -0.001 <= got[m] - share[m] <= 0.005 for m in got)


def test_late_ratings_keep_large_ids_beside_missing_ones(spark, scratch_dir):
    big = 2**53 + 1
    rows = [(1, big, 3, 100), (big, None, 4, 50), (2, big, None, 60)]
    path = f"{scratch_dir}/ratings.parquet"
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").coalesce(1).write.parquet(path)
    late = arrival.late_ratings(spark.read.parquet(path)).orderBy("arrival_no").collect()
    assert [tuple(r) for r in late] == [(2, big, None, 4, 50, 100, 50), (3, 2, big, None, 60, 100, 40)]
