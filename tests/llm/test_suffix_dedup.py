"""Repeated strings against a search over all of them; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import suffix_dedup
from tallyframe.llm.suffix_dedup import deduplicated, suffix_order

from .rows import ODD_TEXTS, documents, made_up_text


def without_repeated_strings(texts, n=200):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i: i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - n + 1):
            if seen[text[i: i + n]] > 1:
                gone[i] += 1
                gone[i + n] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans))
    return out


def copies():
    draw = random.Random(11)
    shared = made_up_text(120, 50)
    texts = [made_up_text(draw.randint(1, 200), i) for i in range(40)]
    for i in range(80):
        size = draw.choice([190, 199, 200, 201, 203, 230, 400])
        start = draw.randrange(len(shared) - size)
        texts.append(draw.choice(["", "é", made_up_text(30, i)]) + shared[start: start + size] + draw.choice(["", "ß", made_up_text(30, -i - 1)]))
    base = made_up_text(150, 60)
    for i in range(60):  # near copies, each with a letter of its own somewhere
        at = draw.randrange(len(base))
        texts.append(base[:at] + chr(200 + i) + base[at:])
    texts += ["a" * size for size in (199, 200, 201, 700)] + ["ab" * 300, "line\n" * 90 + "end", texts[3], texts[3]]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("most_variants", [1000, 5])
def test_kept_text_matches_brute_force(spark, monkeypatch, most_variants):
    monkeypatch.setattr(suffix_dedup, "_MOST_VARIANTS", most_variants)
    texts = copies() + ODD_TEXTS
    got = {r.doc_id: tuple(r)[1:] for r in deduplicated(documents(spark, list(enumerate(texts)))).collect()}
    want = without_repeated_strings(texts)
    assert {i: (bytes(got[i][0]), *got[i][1:]) for i in got} == dict(enumerate(want))


def test_strings_that_only_follow_themselves(spark):
    line = made_up_text(20, 70)
    texts = ["a" * 201, "xy" * 110, (line[:90] + "\n") * 4, line[:60] * 5 + made_up_text(60, 71), made_up_text(90, 72), "b" * 200]
    got = {r.doc_id: (bytes(r.kept), *tuple(r)[2:]) for r in deduplicated(documents(spark, list(enumerate(texts)))).collect()}
    want = without_repeated_strings(texts)
    assert got == dict(enumerate(want)) and [w[2] > 0 for w in want] == [True] * 4 + [False] * 2


def test_suffix_order_matches_sorting():
    draw = np.random.default_rng(5)
    for size in range(1, 60):
        symbols = draw.integers(1, 4, size)
        assert suffix_order(symbols, size + 1).tolist() == sorted(range(size), key=lambda i: symbols[i:].tolist())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = made_up_text(60, 1)
    docs = documents(spark, [(4, text, 1), (4, text, 1), (None, made_up_text(70, 2), 2), (None, None, 3), (9, "x", 4)],
                     "doc_id long, text string, seed int")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in deduplicated(docs).collect()) == sorted(
        [(4, len(text), len(text), 1)] * 2 + [(0, len(made_up_text(70, 2)), 0, 0), (0, 0, 0, 0), (9, 1, 0, 0)])
    assert deduplicated(documents(spark, [])).count() == 0
