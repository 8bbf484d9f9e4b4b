"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren tu sol va pe dri no qua sti".split()


def made_up_words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]


def made_up_text(n: int, seed: int) -> str:
    return " ".join(made_up_words(n, seed))


def documents(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(5)


# Null, empty, blank and symbol-only texts, a text of one word, a very long one, and
# one with uneven white space and letters beyond ASCII.
ODD_TEXTS = [None, "", " \t\n ", "!!! 123 ...", "word", made_up_text(60_000, 5), "  Über\tdas \n\n ñandú\x0b  été   fin "]
