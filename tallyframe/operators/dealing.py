"""Rows dealt to tasks of bounded size before they are grouped."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, number: int, *keys: str) -> DataFrame:
    """``rows``, of which there are about ``number``, dealt to tasks by the values of ``keys``.

    Grouping by these and further columns then needs no other shuffle, and the memory of a
    task does not grow with the table. That suits keys with few rows each: combining rows
    before the shuffle would hardly shrink them, but fill the memory of every task.
    """
    return rows.repartition(max(8, math.ceil(number / ROWS_PER_TASK)), *keys)
