"""Line-oriented text outputs and reading them back in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.formatting import key_value_line, tuple_line
from tallyframe.functions.ordering import with_read_order


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column frame of text lines to ``path``, replacing the folder."""
    lines.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output folder with ``line_order`` from 1, in part-file order."""
    return with_read_order(spark.read.text(path), "line_order").select(
        "line_order", F.col("value").alias("line")
    )


def write_key_value_text(rows: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """One line per row: key as JSON, a tab, value as JSON (strings quoted, numbers bare).

    Row order is kept: pass a sorted frame to get sorted part files.
    """
    write_lines(rows.select(key_value_line(F.col(key), F.col(value)).alias("value")), path)


def write_plain_pairs(rows: DataFrame, path: str, key: str, value: str) -> None:
    """One line per row: the two values as plain text joined by a tab."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    write_lines(rows.select(line.alias("value")), path)


def write_tuple_text(rows: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """One '(a,b,c)' line per row, nulls printed as nothing, values neither quoted nor escaped."""
    cols: list[Column] = [F.col(c) for c in (columns or rows.columns)]
    write_lines(rows.select(tuple_line(*cols).alias("value")), path)
