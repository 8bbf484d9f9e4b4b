"""Fair movie scores against a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.operators.fair_scores import fair_movie_scores
from tallyframe.plans import ratings as jobs
from tests.small_tables import rating_log


def solved(rows, restraint=5.0):
    latest = {}
    for user, movie, rating, at in rows:
        if movie is not None:
            pair = user, movie
            latest[pair] = max(latest.get(pair, (-1, -1)), (at, -1 if rating is None else rating))
    pairs = [(u, m, rating) for (u, m), (_, rating) in latest.items() if 1 <= rating <= 5]
    users, movies = (sorted({p[i] for p in pairs}) for i in (0, 1))
    u = np.searchsorted(users, [p[0] for p in pairs])
    m = np.searchsorted(movies, [p[1] for p in pairs]) + len(users)
    values = np.array([p[2] for p in pairs], float)
    size = len(users) + len(movies)
    equations = np.diag(np.bincount(u, minlength=size) + np.bincount(m, minlength=size) + restraint)
    np.add.at(equations, (u, m), 1)
    np.add.at(equations, (m, u), 1)
    rest = values - values.mean()
    right = np.bincount(u, rest, size) + np.bincount(m, rest, size)
    scores = values.mean() + np.linalg.solve(equations, right)[len(users):]
    return {movie: ((m == i + len(users)).sum(), values[m == i + len(users)].mean(), scores[i]) for i, movie in enumerate(movies)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_solve_the_equations(spark, folder):
    from tests.conftest import data_root

    data = str(data_root() / folder)
    expected = solved([tuple(r) for r in spark.read.parquet(f"{data}/ratings.parquet").select(
        "user_id", "movie_id", "rating", "rated_at").collect()])
    got = jobs.fair_movie_scores(spark, data).collect()
    assert len(got) == len(expected)
    for row in got:
        assert (row.rating_count, row.mean_rating, row.score) == pytest.approx(expected[row.movie_id], abs=2e-6)
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_a_harsh_rater_does_not_lower_a_movie_much(spark):
    # Made up: raters 1 to 20 like everything, raters 21 to 40 nothing; each film is equally good.
    rows = [(u, m, 5 if u <= 20 else 2, 0) for u in range(1, 41) for m in range(100, 140)]
    rows += [(u, 1, 5, 0) for u in range(1, 21)] + [(u, 2, 2, 0) for u in range(21, 41)]
    scores = {r.movie_id: r for r in fair_movie_scores(rating_log(spark, rows)).collect()}
    assert scores[1].mean_rating - scores[2].mean_rating == 3
    assert abs(scores[1].score - scores[2].score) < 0.4


def test_without_usable_ratings_there_is_no_score(spark):
    assert fair_movie_scores(rating_log(spark, [(1, None, 4, 0), (1, 2, 0, 0), (2, 2, None, 0)])).collect() == []
