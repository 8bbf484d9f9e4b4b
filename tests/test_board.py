"""Distances, strengths and order patterns on the stored orders and on small made-up games."""

from __future__ import annotations

import math
import random

import pytest

from tallyframe.operators.board import order_patterns, province_distances, province_strength
from tallyframe.plans import board as jobs
from tallyframe.schemas import GAME_ORDERS_SCHEMA
from tests.compare import assert_same


def game_orders(spark, rows):
    """Rows of (game, unit, order, location, target, success, turn)."""
    return spark.createDataFrame([(g, u, o, a, b, '""', s, '""', t) for g, u, o, a, b, s, t in rows], GAME_ORDERS_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.province_distances, jobs.PROVINCE_DISTANCES_SQL), (jobs.order_patterns, jobs.ORDER_PATTERNS_SQL)])
def test_jobs_match_reference_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_distances_on_a_small_map(spark):
    draw, places = random.Random(2), "abcdefghijkl"
    steps = {(draw.choice(places), draw.choice(places)) for _ in range(18)} | {("x", "y")}
    rows = [('"1"', '"1"', draw.choice(['"MOVE"', "move "]), f'"{a}"', b.upper(), draw.choice(["1", '"1"']), "1") for a, b in steps]
    rows += [("1", "1", "MOVE", "y", "x", "0", "1"), ("1", "1", "MOVE", "a", None, "1", "1"), ("1", "1", "HOLD", "y", "a", "1", "1")]
    want = {}
    for start in {a for a, _ in steps}:
        seen, level, length = {start}, {start}, 0
        while level:
            length += 1
            level = {b for a, b in steps if a in level} - seen
            seen |= level
            want |= {(start, b): length for b in level}
    assert {(r[0], r[1]): r[2] for r in province_distances(game_orders(spark, rows * 2)).collect()} == want


def test_planted_strengths_are_recovered(spark):
    strength = {"weak": -1.0, "even": 0.0, "firm": 0.8, "fort": 2.0}
    rows = []
    for a in strength:
        for b in strength:
            if a != b:
                wins = round(2000 / (1 + math.exp(-(0.3 + strength[a] - strength[b]))))
                rows += [("1", "1", '"MOVE"', a, b, "1" if i < wins else "0", "1") for i in range(2000)]
    got = {r.province: r for r in province_strength(game_orders(spark, rows)).collect()}
    assert list(got) == ["fort", "firm", "even", "weak"]
    # Strengths are only known up to a shift, which the penalty settles: they add up to about h.
    shift = sum(strength.values()) / 4
    for name, s in strength.items():
        assert got[name].attacks == 6000
        assert abs(got[name].hold_rate - 1 / (1 + math.exp(0.3 - (s - shift)))) < 0.01


def test_strengths_are_the_lowest_point_of_the_total(spark, odd):
    import numpy as np

    from tests.compare import duck_rows

    _, counts = duck_rows(odd, f"""SELECT location, target, success, count(*) AS n FROM ({jobs._PLAIN_ORDERS})
        WHERE unit_order = 'move' AND success IN ('0', '1') AND location <> '' AND target <> '' AND location <> target GROUP BY ALL""")
    rows = list(counts)
    names = sorted({p for r in rows for p in r[:2]})
    x = np.zeros((len(rows), len(names) + 1))
    for i, (a, b, _, _) in enumerate(rows):
        x[i, 0], x[i, 1 + names.index(a)], x[i, 1 + names.index(b)] = 1, 1, -1
    y, n, w = np.array([int(r[2]) for r in rows]), np.array([r[3] for r in rows]), np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (n * (p - y)) + w)
    want = {name: 1 / (1 + math.exp(w[0] - w[1 + i])) for i, name in enumerate(names)}
    got = jobs.province_strength(spark, odd).collect()
    assert len(got) == len({r[1] for r in rows})
    assert all(abs(r.hold_rate - want[r.province]) < 1e-5 for r in got)


def test_patterns_of_one_unit(spark):
    orders = [("HOLD", 0, "1"), ("SUPPORT", 0, "2"), ("MOVE", 0, "2"), ("MOVE", 1, "4"), ("MOVE", 0, "4"), ("MOVE", 1, "x")]
    rows = [("7", "3", o, "a", "b", str(s), t) for o, s, t in orders]
    got = {tuple(r.pattern): (r.moves, r.succeeded) for r in order_patterns(game_orders(spark, rows)).collect()}
    assert got == {(): (2, 1), ("hold",): (2, 1), ("support",): (1, 1), ("move",): (1, 1), ("hold", "support"): (1, 1), ("hold", "move"): (1, 1)}


def test_repeats_and_nulls_do_not_change_patterns(spark):
    rows = [("7", None, "HOLD", "a", "b", None, "1"), ("7", None, "MOVE", "a", "b", None, "2"), ("7", None, '" move"', "a", "b", "1", "2"),
            ("7", None, "MOVE", "a", "b", "0", "3")]
    odd = [("7", None, None, "a", "b", "1", "2"), (None, None, "HOLD", "a", "b", "1", "2"), ("7", None, "HOLD", "a", "b", "1", None)]
    got = {tuple(r.pattern): (r.moves, r.succeeded, r.success_rate) for r in order_patterns(game_orders(spark, rows * 3 + odd)).collect()}
    assert got == {(): (2, 1, 0.5), ("hold",): (2, 1, 0.5), ("move",): (1, 0, 0.0), ("hold", "move"): (1, 0, 0.0)}


def test_empty_orders(spark):
    empty = game_orders(spark, [("1", "1", "HOLD", "a", "", "1", "1")])
    assert province_distances(empty).count() == province_strength(empty).count() == order_patterns(empty).count() == 0
