"""Repetitions inside texts against a search that tries every stretch; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tallyframe.llm.periodic_runs import CommonExtensions, runs_of_words, without_repetitions

from .rows import ODD_TEXTS, documents, made_up_text


def runs_by_hand(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    words = []
    while len(words) < draw.randint(0, 150):
        unit = [draw.choice("ab cd ef g".split()) for _ in range(draw.randint(1, 9))]
        words += (unit * draw.randint(1, 9))[: draw.randint(1, 60)]
    return words


def test_runs_match_brute_force(spark):
    draw = random.Random(8)
    texts = [draw.choice([" ", "\n", " \t"]).join(repetitive_words(draw)) for _ in range(400)] + ODD_TEXTS
    texts.append("same " * 5000 + made_up_text(3000, 1))
    rows = {r.doc_id: r for r in without_repetitions(documents(spark, list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_hand(words) if len(words) < 1000 else [tuple(r) for r in rows[number].runs]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[number].runs] == runs, text
        assert rows[number].text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in rows[len(texts) - 1].runs] == [(0, 5000, 1)]


def test_common_extensions_match_brute_force():
    draw = np.random.default_rng(3)
    for size in (1, 2, 14, 60, 300):
        numbers = np.append(draw.integers(1, 3, size) if size % 2 else np.tile([1, 2, 2], size)[:size], 0)
        a, b = (draw.integers(0, size + 1, 500) for _ in range(2))
        a, b = a[a != b], b[a != b]
        want = [next((k for k in range(size + 1) if max(x, y) + k > size or numbers[x + k] != numbers[y + k]), 0) for x, y in zip(a, b)]
        assert CommonExtensions(numbers).lengths(a, b).tolist() == want


def test_many_texts_at_once():
    words = np.array([1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1])
    assert runs_of_words(words, np.array([0, 6, 6, 13])).tolist() == [[0, 6, 1], [6, 13, 1]]
    assert runs_of_words(words[:0], np.zeros(1, int)).tolist() == []


def test_repeated_ids_other_columns_and_empty_tables(spark):
    docs = documents(spark, [(1, "a " * 8, 3, "x"), (1, "a " * 8, 3, "x"), (None, "b", 0, None)],
                     "doc_id long, text string, runs int, found string")
    assert sorted((r.doc_id or 0, r.text, len(r.runs)) for r in without_repetitions(docs).collect()) == [
        (0, "b", 0), (1, "a", 1), (1, "a", 1)]
    assert without_repetitions(documents(spark, [])).count() == 0
