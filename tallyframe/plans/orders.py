"""Jobs over game orders, from the typed table or from the raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import game_orders as O
from tallyframe.plans.common import computed_once, output_folder, tables
from tallyframe.schemas import DEFAULT_TARGET, DEFAULT_TARGET_QUOTED, ORDER_COLUMNS
from tallyframe.sinks import text as text_sink
from tallyframe.sources import order_lines


def publish_clean_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean, typed orders table from the raw CSV lines.

    The orders go to ``<out>/orders``; of lines with equal values the first is kept. Every
    other line goes to ``<out>/rejected`` with its number, original text and reason.
    """
    (lines,) = tables(spark, data_dir, "order_lines")
    path = output_folder(spark, data_dir, "clean_orders", out_dir)
    judged = computed_once(order_lines.judged_orders(lines).withColumn("_row", F.monotonically_increasing_id()))
    values = [c for c in judged.columns if c not in ("line_no", "line", "rejection", "_row")]
    # Counting equal lines before the shuffle keeps a line repeated very often out of one task.
    first = computed_once(judged.where("rejection is null").groupBy(*values).agg(
        F.min(F.struct("line_no", "_row")).alias("_first")).select("_first.*", *values))
    judged.join(first.select("_row"), "_row", "left_anti").select(
        "line_no", "line", F.coalesce("rejection", F.lit("repeated")).alias("reason")).write.mode("overwrite").parquet(
        f"{path}/rejected")
    clean = first.drop("_row")
    clean.write.mode("overwrite").parquet(f"{path}/orders")
    return spark.read.schema(clean.schema).parquet(f"{path}/orders")


def filter_by_target(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Orders whose stored target equals ``target`` exactly."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.filter_by_target(orders, target)


def group_orders(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Orders into ``target`` as a sorted bag per (location, target)."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.group_orders(orders, target)


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (location, target) over the whole table."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.order_counts(orders)


def orders_into_target(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Orders into ``target`` per origin location, by location."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.orders_into_target(orders, target)


def orders_into_target_normalized(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Orders into ``target`` per origin with quotes, spaces and case ignored."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.orders_into_target_normalized(orders, target)


def distinct_game_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order rows with their copy counts."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.distinct_game_orders(orders)


def orders_per_game_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes and units per game and turn."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.orders_per_game_turn(orders)


def target_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored target spellings sharing a normalised form."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.target_spelling_variants(orders)


def order_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, failure and the most frequent failure reason per order type."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.order_outcomes_by_type(orders)


def orders_into_target_by_turn(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Orders into a province per turn, spellings normalised."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.orders_into_target_by_turn(orders, target)


def unit_order_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's orders in a game, turn by turn."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.unit_order_sequences(orders)


def contested_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces targeted by two or more units in the same game and turn."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.contested_provinces(orders)


def bounce_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders into each province and the share that bounced, hardest first."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.bounce_rate_by_province(orders)


def support_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success of supported against unsupported moves into the same province and turn."""
    (orders,) = tables(spark, data_dir, "game_orders")
    return O.support_effectiveness(orders)


def short_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines whose field count is not nine."""
    (lines,) = tables(spark, data_dir, "order_lines")
    return order_lines.short_order_rows(lines)


def read_game_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines parsed with quotes kept as data."""
    (lines,) = tables(spark, data_dir, "order_lines")
    return order_lines.read_game_orders(lines, keep_quotes=True)


def read_game_orders_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines parsed with ordinary quoting."""
    (lines,) = tables(spark, data_dir, "order_lines")
    return order_lines.read_game_orders(lines, keep_quotes=False)


def write_tuple_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the default target's per-origin counts as tuple lines and read them back in order."""
    (orders,) = tables(spark, data_dir, "game_orders")
    path = output_folder(spark, data_dir, "orders_into_target_tuples", out_dir)
    text_sink.write_tuple_text(O.orders_into_target(orders), path)
    return text_sink.read_lines(spark, path)


def _dump(spark: SparkSession, data_dir: str, keep_quotes: bool, job: str, out_dir: str | None) -> DataFrame:
    (lines,) = tables(spark, data_dir, "order_lines")
    orders = order_lines.read_game_orders(lines, keep_quotes=keep_quotes)
    target = DEFAULT_TARGET_QUOTED if keep_quotes else DEFAULT_TARGET
    result = computed_once(O.orders_into_target(orders, target))
    text_sink.write_tuple_text(result, output_folder(spark, data_dir, job, out_dir))
    return result.orderBy(F.asc_nulls_first("location"))


def orders_into_holland_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV lines with quotes kept: orders into "Holland" per origin, printed as tuples."""
    return _dump(spark, data_dir, True, "orders_into_holland_dump", out_dir)


def orders_into_holland_unquoted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV lines with ordinary quoting: orders into Holland per origin, printed as tuples."""
    return _dump(spark, data_dir, False, "orders_into_holland_unquoted", out_dir)


# Reference SQL (DuckDB dialect, tables registered under their own names) that
# states each job's result independently of the code above; tests compare both.

_ORDER_COLS = ", ".join(ORDER_COLUMNS)


def _norm(col: str) -> str:
    return f"lower(trim(regexp_replace(regexp_replace({col}, '^\"', ''), '\"$', ''), ' '))"


def _unquote(col: str) -> str:
    return f"trim(regexp_replace({col}, '^\"(.*)\"$', '\\1'), ' ')"


FILTERED_ORDERS_SQL = """SELECT * FROM game_orders WHERE target = '"Holland"'"""

GROUPED_ORDERS_SQL = f"""
SELECT location, target,
       list({{{", ".join(f"'{c}': {c}" for c in ORDER_COLUMNS)}}}
            ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in ORDER_COLUMNS)}) AS orders,
       count(*) AS order_rows
FROM ({FILTERED_ORDERS_SQL}) GROUP BY location, target
"""

ORDER_COUNTS_SQL = """
SELECT location, target, count(game_id) AS order_count FROM game_orders GROUP BY location, target
"""

ORDERS_INTO_TARGET_SQL = """
SELECT location, '"Holland"' AS target, count(game_id) AS order_count
FROM game_orders WHERE target = '"Holland"' GROUP BY location
"""

ORDERS_INTO_TARGET_NORMALIZED_SQL = f"""
SELECT {_norm("location")} AS location, count(game_id) AS order_count
FROM game_orders WHERE {_norm("target")} = 'holland' GROUP BY 1
"""

DISTINCT_GAME_ORDERS_SQL = f"""
SELECT {_ORDER_COLS}, count(*) AS copies FROM game_orders GROUP BY ALL
"""

ORDERS_PER_GAME_TURN_SQL = f"""
WITH n AS (
  SELECT CASE WHEN regexp_full_match({_unquote("game_id")}, '[0-9]+')
              THEN TRY_CAST({_unquote("game_id")} AS BIGINT) END AS game_id,
         CASE WHEN regexp_full_match({_unquote("turn_num")}, '[0-9]+')
              THEN TRY_CAST({_unquote("turn_num")} AS INTEGER) END AS turn_num,
         {_unquote("success")} = '1' AS ok, {_unquote("unit_id")} AS unit
  FROM game_orders)
SELECT game_id, turn_num, count(*) AS order_count, count(CASE WHEN ok THEN 1 END) AS succeeded,
       count(DISTINCT unit) AS unit_count
FROM n WHERE game_id IS NOT NULL AND turn_num IS NOT NULL GROUP BY game_id, turn_num
"""

TARGET_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT target, count(*) AS order_rows, {_norm("target")} AS normalized
           FROM game_orders WHERE target IS NOT NULL GROUP BY target),
     shared AS (SELECT normalized FROM s WHERE normalized <> '' GROUP BY normalized HAVING count(*) >= 2)
SELECT normalized, target, order_rows FROM s WHERE normalized IN (SELECT normalized FROM shared)
"""

_LINE = "regexp_replace(line, '\\r$', '')"

SHORT_ORDER_ROWS_SQL = f"""
SELECT line_no, CAST(len(string_split({_LINE}, ',')) AS INTEGER) AS field_count, {_LINE} AS line
FROM order_lines WHERE len(string_split({_LINE}, ',')) <> 9
"""

QUOTED_ORDER_FIELDS_SQL = f"""
WITH s AS (SELECT line_no, string_split({_LINE}, ',') AS f FROM order_lines)
SELECT line_no, {", ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(ORDER_COLUMNS))} FROM s
"""

ORDERS_INTO_HOLLAND_DUMP_SQL = f"""
SELECT location, target, count(game_id) AS order_count
FROM ({QUOTED_ORDER_FIELDS_SQL}) WHERE target = '"Holland"' GROUP BY location, target
"""

TUPLE_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY location ASC NULLS FIRST) AS line_order,
       '(' || coalesce(location, '') || ',' || target || ',' || CAST(order_count AS VARCHAR) || ')' AS line
FROM ({ORDERS_INTO_TARGET_SQL})
"""

ORDER_OUTCOMES_BY_TYPE_SQL = f"""
WITH s AS (SELECT upper({_unquote("unit_order")}) AS order_type, {_unquote("success")} = '1' AS ok,
                  CASE WHEN {_unquote("success")} <> '1' THEN {_unquote("reason")} END AS reason
           FROM game_orders),
     r AS (SELECT order_type, reason, count(*) AS n FROM s WHERE reason IS NOT NULL AND reason <> ''
           GROUP BY ALL),
     top AS (SELECT order_type, reason FROM (
               SELECT *, row_number() OVER (PARTITION BY order_type ORDER BY n DESC, reason) AS rn FROM r)
             WHERE rn = 1)
SELECT s.order_type, count(*) AS order_count, count(CASE WHEN ok THEN 1 END) AS succeeded,
       count(*) - count(CASE WHEN ok THEN 1 END) AS failed,
       count(DISTINCT CASE WHEN s.reason <> '' THEN s.reason END) AS failure_reasons,
       any_value(top.reason) AS top_failure_reason
FROM s LEFT JOIN top ON s.order_type IS NOT DISTINCT FROM top.order_type
GROUP BY s.order_type
"""

ORDERS_INTO_TARGET_BY_TURN_SQL = f"""
SELECT TRY_CAST({_unquote("turn_num")} AS INTEGER) AS turn_num, count(*) AS order_count,
       count(CASE WHEN {_unquote("success")} = '1' THEN 1 END) AS succeeded
FROM game_orders
WHERE {_norm("target")} = 'holland' AND regexp_full_match({_unquote("turn_num")}, '[0-9]+')
GROUP BY 1
"""

UNIT_ORDER_SEQUENCES_SQL = f"""
WITH s AS (
  SELECT CASE WHEN regexp_full_match({_unquote("game_id")}, '[0-9]+')
              THEN TRY_CAST({_unquote("game_id")} AS BIGINT) END AS game_id,
         {_unquote("unit_id")} AS unit_id,
         CASE WHEN regexp_full_match({_unquote("turn_num")}, '[0-9]+')
              THEN TRY_CAST({_unquote("turn_num")} AS INTEGER) END AS turn_num,
         {_unquote("unit_order")} AS unit_order, {_unquote("location")} AS location,
         {_unquote("target")} AS target, {_unquote("success")} = '1' AS succeeded
  FROM game_orders)
SELECT game_id, unit_id,
       CAST(row_number() OVER (PARTITION BY game_id, unit_id
                               ORDER BY turn_num, unit_order NULLS FIRST, location NULLS FIRST, target NULLS FIRST,
                                        succeeded NULLS FIRST) AS INTEGER) AS step,
       turn_num, unit_order, location, target, succeeded
FROM s WHERE game_id IS NOT NULL AND turn_num IS NOT NULL
"""

CONTESTED_PROVINCES_SQL = f"""
WITH s AS (
  SELECT CASE WHEN regexp_full_match({_unquote("game_id")}, '[0-9]+')
              THEN TRY_CAST({_unquote("game_id")} AS BIGINT) END AS game_id,
         CASE WHEN regexp_full_match({_unquote("turn_num")}, '[0-9]+')
              THEN TRY_CAST({_unquote("turn_num")} AS INTEGER) END AS turn_num,
         lower({_unquote("target")}) AS target, {_unquote("unit_id")} AS unit,
         {_unquote("success")} = '1' AS ok
  FROM game_orders)
SELECT game_id, turn_num, target, count(DISTINCT unit) AS units, count(*) AS order_count,
       count(CASE WHEN ok THEN 1 END) AS succeeded
FROM s
WHERE game_id IS NOT NULL AND turn_num IS NOT NULL AND target IS NOT NULL AND target <> ''
GROUP BY game_id, turn_num, target
HAVING count(DISTINCT unit) >= 2
"""

BOUNCE_RATE_BY_PROVINCE_SQL = f"""
WITH s AS (
  SELECT lower({_unquote("target")}) AS target,
         coalesce(NOT coalesce({_unquote("success")} = '1', false)
                  AND lower({_unquote("reason")}) = 'bounced', false) AS bounced
  FROM game_orders)
SELECT target, count(*) AS order_count, count(CASE WHEN bounced THEN 1 END) AS bounced,
       count(CASE WHEN bounced THEN 1 END) / count(*) AS bounce_rate
FROM s WHERE target IS NOT NULL AND target <> '' GROUP BY target
"""

SUPPORT_EFFECTIVENESS_SQL = f"""
WITH s AS (
  SELECT CASE WHEN regexp_full_match({_norm("game_id")}, '[0-9]+') THEN TRY_CAST({_norm("game_id")} AS BIGINT) END AS game,
         CASE WHEN regexp_full_match({_norm("turn_num")}, '[0-9]+') THEN TRY_CAST({_norm("turn_num")} AS BIGINT) END AS turn,
         {_norm("unit_order")} AS kind, {_norm("location")} AS location, {_norm("target")} AS target,
         {_norm("target_dest")} AS dest, coalesce({_norm("success")} = '1', false) AS ok
  FROM game_orders),
m AS (
  SELECT game, turn, target, ok, EXISTS (
    SELECT 1 FROM s h WHERE h.kind = 'support' AND h.game = s.game AND h.turn = s.turn
      AND h.target = s.location AND h.dest = s.target AND h.target <> '') AS supported
  FROM s WHERE kind = 'move' AND target <> '' AND game IS NOT NULL AND turn IS NOT NULL),
c AS (
  SELECT *, bool_or(supported) OVER w AND NOT bool_and(supported) OVER w AS met
  FROM m WINDOW w AS (PARTITION BY game, turn, target))
SELECT target AS province, count(DISTINCT CASE WHEN met THEN (game, turn) END) AS contests,
       count(CASE WHEN met AND supported THEN 1 END) AS supported_moves,
       count(CASE WHEN met AND NOT supported THEN 1 END) AS unsupported_moves,
       avg(CASE WHEN met AND supported THEN ok::INTEGER END) AS supported_rate,
       avg(CASE WHEN met AND NOT supported THEN ok::INTEGER END) AS unsupported_rate
FROM c GROUP BY 1
"""

# A field is either quoted, with any commas inside, or runs to the next comma.
CLEAN_ORDERS_SQL = """
WITH f AS (SELECT line_no, list_transform(
                    regexp_extract_all(regexp_replace(line, '\\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                    lambda x: nullif(trim(replace(regexp_replace(x, '^"(.*)"$', '\\1'), '""', '"'), ' '), '')) AS v
           FROM order_lines),
     t AS (SELECT line_no,
             CASE WHEN regexp_full_match(v[1], '[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS game_id,
             CASE WHEN regexp_full_match(v[2], '[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS unit_id,
             lower(v[3]) AS unit_order, lower(v[4]) AS location, lower(v[5]) AS target, lower(v[6]) AS target_dest,
             CASE v[7] WHEN '1' THEN true WHEN '0' THEN false END AS succeeded, v[8] AS reason,
             CASE WHEN regexp_full_match(v[9], '[0-9]+') THEN TRY_CAST(v[9] AS INTEGER) END AS turn_num FROM f)
SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM t
WHERE game_id IS NOT NULL AND unit_id IS NOT NULL AND unit_order IS NOT NULL AND succeeded IS NOT NULL AND turn_num IS NOT NULL
GROUP BY ALL
"""
