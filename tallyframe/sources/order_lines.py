"""Readers for the game-orders CSV, either as stored lines or as files.

Two modes exist. With quotes kept, a line is split at every comma, quote
characters stay part of the values (``"Holland"`` keeps its quotes) and a comma
inside quotes splits the field. Ordinary CSV quoting removes the quotes and keeps
quoted commas inside the field. In both modes fields past the ninth are dropped
and missing fields are null; an empty unquoted field is null.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import decimal_value, drop_trailing_cr, empty_as_null, field, split_all
from tallyframe.schemas import GAME_ORDERS_SCHEMA, ORDER_COLUMNS, ORDER_FIELDS

# Marks an unquoted empty field while parsing, so that it reads as null while an
# empty quoted field ("") reads as the empty string.
_NULL_MARK = "\u0001"


def _text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", drop_trailing_cr(F.col("line")))


def read_game_orders(lines: DataFrame, keep_quotes: bool = True) -> DataFrame:
    """Parse stored CSV lines ``(line_no, line)`` into the nine string columns.

    The header line, if present, is parsed as an ordinary row.
    """
    staged = _text(lines)
    if keep_quotes:
        parts = split_all(F.col("_text"), ",")
        cols = [empty_as_null(field(F.col("_p"), i)).alias(c) for i, c in enumerate(ORDER_COLUMNS)]
        return staged.select("line_no", parts.alias("_p")).select("line_no", *cols)
    record = F.from_csv(
        F.col("_text"), GAME_ORDERS_SCHEMA.simpleString(),
        {"nullValue": _NULL_MARK, "emptyValue": "", "escape": '"', "mode": "PERMISSIVE"},
    )
    return staged.select("line_no", record.alias("_r")).select("line_no", "_r.*")


def read_game_orders_csv(spark: SparkSession, path: str | list[str], keep_quotes: bool = True) -> DataFrame:
    """Read game-order CSV files into the nine string columns, header kept as data.

    ``keep_quotes`` turns quote handling off, so quote characters stay in the values.
    """
    reader = spark.read.schema(GAME_ORDERS_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
    if keep_quotes:
        reader = reader.option("quote", "")
    else:
        reader = reader.option("nullValue", _NULL_MARK).option("emptyValue", "").option("escape", '"')
    return reader.csv(path)


def judged_orders(lines: DataFrame) -> DataFrame:
    """Every stored line with its typed order and, in ``rejection``, why it cannot be used.

    Quotes are read as ordinary CSV quoting. Spaces around a value are dropped, empty
    values are null, and order, location and targets are in lower case. ``header`` marks a
    line whose game id reads ``game_id``, ``bad value`` one whose ids or turn are not
    decimal numbers, whose order is missing or whose success is neither 1 nor 0.
    """
    text = {c: empty_as_null(F.trim(c)) for c in ORDER_COLUMNS}
    # The original line travels beside its number through the parser.
    fields = read_game_orders(lines.select(F.struct("line_no", "line").alias("line_no"), "line"), keep_quotes=False)
    typed = fields.select(
        "line_no.*", text["game_id"].alias("_game"), decimal_value(text["game_id"]).alias("game_id"),
        decimal_value(text["unit_id"]).alias("unit_id"),
        *[F.lower(text[c]).alias(c) for c in ("unit_order", "location", "target", "target_dest")],
        F.when(text["success"] == "1", True).when(text["success"] == "0", False).alias("succeeded"),
        text["reason"].alias("reason"), decimal_value(text["turn_num"], "int").alias("turn_num"))
    missing = [F.col(c).isNull() for c in ("game_id", "unit_id", "unit_order", "succeeded", "turn_num")]
    return typed.withColumn(
        "rejection", F.when(F.col("_game") == "game_id", "header").when(reduce(or_, missing), "bad value")).drop("_game")


def short_order_rows(lines: DataFrame) -> DataFrame:
    """Lines whose comma-split field count is not nine, which a lenient loader pads or cuts.

    Fields are counted by splitting at every comma without quote handling; an
    empty line has one field.
    """
    staged = _text(lines)
    count = F.size(split_all(F.col("_text"), ","))
    return (
        staged.select("line_no", count.cast("int").alias("field_count"), F.col("_text").alias("line"))
        .where(F.col("field_count") != ORDER_FIELDS)
    )
