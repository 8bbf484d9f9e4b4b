"""Recommendations leave out rated movies, cover everything else and follow planted tastes."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tallyframe.plans import ratings as jobs

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def test_every_rater_gets_unrated_movies_best_first(spark, odd, scratch_dir):
    table = spark.read.parquet(f"{odd}/ratings.parquet").where("movie_id is not null").collect()
    latest, seen = {}, defaultdict(set)
    for r in table:
        seen[r.user_id].add(r.movie_id)
        pair = r.user_id, r.movie_id
        latest[pair] = max(latest.get(pair, (-1, -1)), (r.rated_at, -1 if r.rating is None else r.rating))
    usable = {pair for pair, (_, rating) in latest.items() if 1 <= rating <= 5}
    movies = {m for _, m in usable}

    found = defaultdict(list)
    for r in jobs.movie_recommendations(spark, odd, out_dir=f"{scratch_dir}/error").collect():
        found[r.user_id].append((r.rank, r.movie_id, r.predicted_rating))
    assert found.keys() == {u for u, _ in usable if movies - seen[u]}
    for user, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(10, len(movies - seen[user])) + 1))
        assert len({r[1] for r in rows}) == len(rows) and not {r[1] for r in rows} & seen[user]
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))

    (line,) = [x for f in Path(scratch_dir, "error").glob("*.json") for x in f.read_text().splitlines()]
    error = json.loads(line)
    assert error["ratings"] > 1000 and error["model_error"] <= 1.1 * error["mean_error"]
