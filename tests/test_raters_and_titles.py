"""Groups of raters, reach of genres and matching titles against reference SQL and planted cases."""

from __future__ import annotations

import random

import pytest

from tallyframe.operators.raters import coordinated_raters, rater_reach_cube
from tallyframe.operators.titles import catalog_title_matches, matching_forms
from tallyframe.plans import audience as jobs
from tests.compare import assert_same
from tests.small_tables import catalog, movie_row, rating_log

CASES = [
    (jobs.coordinated_raters, jobs.COORDINATED_RATERS_SQL), (jobs.rater_reach_cube, jobs.RATER_REACH_CUBE_SQL),
    (jobs.catalog_title_matches, jobs.CATALOG_TITLE_MATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_reference_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("overlap, min_movies", [(0.8, 5), (0.5, 2), (0.9, 1), (1.0, 3)])
def test_planted_groups_match_brute_force(spark, overlap, min_movies):
    draw, movies = random.Random(9), {}
    for leader in range(12):
        base = draw.sample(range(60), draw.choice([2, 4, 5, 9, 20]))
        for rater in range(6):
            changed = [m for m in base if draw.random() > 0.08] + draw.sample(range(60), draw.choice([0, 0, 1, 2]))
            movies[leader * 10 + rater] = set(changed)
    group = {u: u for u, m in movies.items() if len(m) >= min_movies}
    linked = [(a, b) for a in group for b in group if a < b and len(movies[a] & movies[b]) / len(movies[a] | movies[b]) >= overlap]
    for _ in group:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    in_links = {u for pair in linked for u in pair}
    sizes = {g: sum(group[u] == g for u in in_links) for g in group.values()}
    want = {(u, group[u], sizes[group[u]], len(movies[u])) for u in in_links}
    rows = [(u, m, draw.choice([None, 0, 4]), i) for u, seen in movies.items() for m in [*seen, None] for i in range(2)]
    assert {tuple(r) for r in coordinated_raters(rating_log(spark, rows), overlap, min_movies).collect()} == want


def test_reach_counts_people_not_ratings(spark):
    log = rating_log(spark, [(-5, 2, 3, 0), (-5, 2, 3, 0), (40000, 2, 3, 0), (-5, 10, 1, 40 * 86400), (7, 99, None, 0), (8, None, 2, 0)])
    got = {(r.genre_id, str(r.month)): r.rater_count for r in rater_reach_cube(log, catalog(spark)).collect()}
    assert got == {(None, "None"): 4, (None, "1970-01-01"): 4, (None, "1970-02-01"): 1, (1, "1970-01-01"): 2, (1, "None"): 2,
                   (5, "1970-01-01"): 2, (5, "1970-02-01"): 1, (5, "None"): 2, (18, "1970-02-01"): 1, (18, "None"): 1}


def test_spellings_of_one_film(spark):
    titles = {
        1: "The Señor of the River (1980)", 2: "THE SENOR OF THE RIVER, 1980", 3: "The Senior of the River (1980)",
        4: "The Senior of the Rivers! (1980)", 5: "The Senor of the River (1981)", 6: "Night", 7: "Nights", 8: "night...",
        9: "???", 10: "!!!", 11: "abcdefghi1", 12: "abcdefgh1", 13: "Rocky II 2", 14: "Rocky 2 II",
    }
    rows = [movie_row(i, title=title) for i, title in titles.items()] + [movie_row(8, title="a title of its own")]
    got = {r.movie_id: (r.film_id, r.film_movies, r.title) for r in catalog_title_matches(catalog(spark, rows)).collect()}
    assert got == {**{i: (1, 4, titles[i]) for i in range(1, 5)}, 6: (6, 2, "Night"), 8: (6, 2, "a title of its own"),
                   11: (11, 2, titles[11]), 12: (11, 2, titles[12])}


def test_parts_of_titles_are_not_broadcast(spark):
    pairs = matching_forms(spark.createDataFrame([("the quiet river 1980",), ("the quiet rivers 1980",)], "form string").coalesce(1))
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()
    assert [(r.form, r.other) for r in pairs.collect()] == [("the quiet river 1980", "the quiet rivers 1980")]
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()


def test_empty_tables(spark):
    log, movies = rating_log(spark).limit(0), catalog(spark).limit(0)
    assert coordinated_raters(log).count() == rater_reach_cube(log, movies).count() == catalog_title_matches(movies).count() == 0
