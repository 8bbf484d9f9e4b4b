"""Row order, report text and edge cases of the rating and genre jobs on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.operators import genres as G
from tallyframe.operators import ratings as R
from tallyframe.schemas import WIDE_COUNT_COLUMNS
from tests.small_tables import catalog, genre_table, movie_row, rating_log


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_movies_by_id_sorts_numerically_with_null_first(spark):
    ratings = rating_log(spark).unionByName(spark.createDataFrame([(9, None, 3, 1)], rating_log(spark).schema))
    assert pairs(R.movies_by_id(ratings), "movie_id", "rating_count") == [
        (None, 0), (2, 2), (10, 3), (30, 1), (99, 1), (12345, 2)]


def test_movies_by_rating_count_breaks_ties_by_id(spark):
    assert pairs(R.movies_by_rating_count(rating_log(spark)), "movie_id", "rating_count") == [
        (10, 3), (2, 2), (12345, 2), (30, 1), (99, 1)]


def test_movie_report_pads_without_truncating(spark):
    rows = {r.movie_id: (r.key, r.value) for r in R.movie_report(rating_log(spark)).collect()}
    assert rows[12345] == ("MovieID: 12345", "   2 ratings.")
    assert rows[2] == ("MovieID:    2", "   2 ratings.")
    assert rows[30] == ("MovieID:   30", "   1 ratings.")


def test_genres_ranked_and_unrated_genre_kept(spark):
    ranked = G.genres_by_rating_count(rating_log(spark), catalog(spark))
    assert pairs(ranked, "genre_id", "rating_count") == [(5, 5), (1, 4), (18, 3), (7, 0)]


def test_genre_report_lines(spark):
    ranked = G.genres_by_rating_count(rating_log(spark), catalog(spark))
    report = G.genre_report(G.label_genres(ranked)).collect()
    assert (report[0].key, report[0].value) == ("Genre: comedy      with ID:  5 is rated:", "    5 times.")
    assert report[-1].key == "Genre: documentary with ID:  7 is rated:"
    bare = G.genre_report(G.label_genres(ranked), bare=True).collect()
    assert (bare[0].key, bare[0].value) == ("5", "5")


def test_label_genres_out_of_range_is_null(spark):
    totals = spark.createDataFrame([(3, 1), (19, 2), (-1, 3)], "genre_id int, rating_count bigint")
    assert pairs(G.label_genres(totals), "genre_id", "genre") == [(3, "animation"), (19, None), (-1, None)]


def test_wide_totals_split_by_any_genre(spark):
    wide = {r.has_genre: r.asDict() for r in G.genre_totals_wide(rating_log(spark), catalog(spark)).collect()}
    assert wide[1]["action_count"] == 4 and wide[1]["comedy_count"] == 5 and wide[1]["western_count"] == 3
    assert wide[1]["documentary_count"] == 0
    assert all(wide[0][c] == 0 for c in WIDE_COUNT_COLUMNS)


def test_wide_totals_all_null_when_only_unknown_movies_lack_genres(spark):
    ratings = rating_log(spark).where(F.col("movie_id") != 30)
    wide = {r.has_genre: r.asDict() for r in G.genre_totals_wide(ratings, catalog(spark)).collect()}
    assert all(wide[0][c] is None for c in WIDE_COUNT_COLUMNS)


def test_wide_totals_18_moves_action_only_movies(spark):
    wide = {r.has_genre: r.asDict() for r in G.genre_totals_wide(rating_log(spark), catalog(spark), 18).collect()}
    assert "action_count" not in wide[1]
    # Movie 12345 has only action, so its two ratings fall under has_genre 0.
    assert wide[0]["comedy_count"] == 0 and wide[1]["comedy_count"] == 5


def test_flag_two_and_duplicate_rows(spark):
    movies = catalog(spark, [movie_row(2, (1, 5)), movie_row(2, (1, 5)), movie_row(10, (5,), flag_values={18: 2})])
    ratings = rating_log(spark)
    long = dict(pairs(G.genre_rating_totals(ratings, movies), "genre_id", "rating_count"))
    assert long == {1: 4, 5: 4 + 3}
    recon = {r.genre_id: (r.long_count, r.wide_count, r.difference)
             for r in G.genre_totals_reconciliation(ratings, movies, genre_table(spark)).collect()}
    assert recon[18] == (0, 6, 6)
    assert recon[1] == (4, 4, 0)
    anomalies = G.catalog_flag_anomalies(movies).collect()
    assert [(r.movie_id, r.no_genre, r.bad_flags) for r in anomalies] == [(10, False, [18])]


def test_cogroup_keeps_one_sided_movies(spark):
    rows = {r.movie_id: (r.ratings, r.genre_ids) for r in G.cogroup_ratings_genres(rating_log(spark), catalog(spark)).collect()}
    assert rows[7] == ([], [7])
    assert rows[99] == ([5], [])
    assert rows[10] == ([1, 3, 5], [5, 18])
    assert 30 in rows and rows[30] == ([2], [])


def test_latest_rating_wins_by_time_then_value(spark):
    ratings = rating_log(spark, [
        (1, 5, 3, 200), (1, 5, 4, 100), (1, 5, None, 200), (1, 5, 2, 200), (2, 5, 0, 50), (2, None, 5, 1)])
    latest = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.rating_rows)
              for r in R.latest_ratings(ratings).collect()}
    assert latest == {(1, 5): (3, 200, 4), (2, 5): (0, 50, 1)}
    counts = R.latest_rating_counts(ratings).collect()
    assert [(r.movie_id, r.rater_count, r.rating_sum, r.valid_count) for r in counts] == [(5, 2, 3, 1)]


def test_merging_in_batches_equals_one_merge(spark):
    ratings = rating_log(spark, [(1, 5, 3, 200), (1, 5, 4, 100), (1, 5, 4, 100), (2, 5, 1, 50), (1, 5, 5, 200)])
    whole = R.latest_ratings(ratings)
    empty = spark.createDataFrame([], whole.schema)
    step = R.merge_latest(R.merge_latest(empty, ratings.where("rated_at = 200")), ratings.where("rated_at <> 200"))
    assert sorted(step.collect()) == sorted(whole.collect())


def test_value_checks(spark):
    ratings = rating_log(spark, [(1, 1, 5, 1), (1, 1, 5, 1), (1, 1, 3, 2), (2, None, None, 3), (3, 4, 0, 4)])
    checks = dict(pairs(R.rating_value_checks(ratings), "check", "rows"))
    assert checks == {"total_rows": 5, "null_movie": 1, "null_rating": 1, "out_of_range": 1,
                      "repeated_rows": 1, "rerated_pairs": 1}


def test_top_movies_titles_and_rank(spark):
    movies = catalog(spark, [movie_row(10, (5,), title="Zeta"), movie_row(10, (5,), title="Alpha é")])
    top = R.top_movies_by_rating_count(rating_log(spark), movies, k=3).collect()
    assert [(r.rank, r.movie_id, r.rating_count, r.title) for r in top] == [
        (1, 10, 3, "Alpha é"), (2, 2, 2, None), (3, 12345, 2, None)]
