"""Jobs that learn about the board from the moves of all games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import board
from tallyframe.plans.common import tables


def province_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many moves apart any two provinces are."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return board.province_distances(orders)


def province_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which provinces are hardest to enter, whatever the strength of those the moves came from."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return board.province_strength(orders)


def order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which orders of a unit in the turns before a move go with its success."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return board.order_patterns(orders)


# Reference SQL (DuckDB dialect, tables registered under their own names).

_PLAIN_ORDERS = "SELECT " + ", ".join(
    f"lower(trim(regexp_replace(regexp_replace({c}, '^\"', ''), '\"$', ''), ' ')) AS {c}"
    for c in ("game_id", "unit_id", "turn_num", "unit_order", "location", "target", "success")) + " FROM game_orders"

PROVINCE_DISTANCES_SQL = f"""
WITH RECURSIVE o AS ({_PLAIN_ORDERS}),
  steps AS (SELECT DISTINCT location AS a, target AS b FROM o
            WHERE unit_order = 'move' AND success = '1' AND location <> '' AND target <> ''),
  ways(a, b, n) AS (SELECT a, b, 1 FROM steps
                    UNION SELECT w.a, s.b, n + 1 FROM ways w JOIN steps s ON w.b = s.a WHERE n < (SELECT count(DISTINCT a) FROM steps))
SELECT a AS from_province, b AS to_province, min(n) AS moves FROM ways WHERE a <> b GROUP BY a, b
"""

ORDER_PATTERNS_SQL = f"""
WITH o AS (SELECT CAST(game_id AS BIGINT) AS game_id, unit_id, CAST(turn_num AS BIGINT) AS t, unit_order AS k, success
           FROM ({_PLAIN_ORDERS}) WHERE regexp_full_match(game_id, '[0-9]+') AND regexp_full_match(turn_num, '[0-9]+')),
  kinds AS (SELECT DISTINCT game_id, unit_id, t, k FROM o),
  m AS (SELECT game_id, unit_id, t, max(CASE WHEN success = '1' THEN 1 ELSE 0 END) AS ok FROM o WHERE k = 'move' GROUP BY ALL),
  p AS (SELECT game_id, unit_id, m.t, ok, [] AS pattern FROM m
        UNION SELECT game_id, unit_id, m.t, ok, [a.k] FROM m JOIN kinds a USING (game_id, unit_id) WHERE a.t BETWEEN m.t - 3 AND m.t - 1
        UNION SELECT game_id, unit_id, m.t, ok, [a.k, b.k] FROM m JOIN kinds a USING (game_id, unit_id) JOIN kinds b USING (game_id, unit_id)
              WHERE a.t >= m.t - 3 AND a.t < b.t AND b.t < m.t
        UNION SELECT game_id, unit_id, m.t, ok, [a.k, b.k, c.k] FROM m JOIN kinds a USING (game_id, unit_id)
              JOIN kinds b USING (game_id, unit_id) JOIN kinds c USING (game_id, unit_id)
              WHERE a.t = m.t - 3 AND b.t = m.t - 2 AND c.t = m.t - 1)
SELECT pattern, count(*) AS moves, CAST(sum(ok) AS BIGINT) AS succeeded, avg(ok) AS success_rate FROM p GROUP BY pattern
"""
