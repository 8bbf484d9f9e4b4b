"""Reading raw text files gives the same records as reading the stored lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.sources import order_lines
from tests.compare import spark_rows


def write_text(df, column: str, path: str) -> None:
    """Write one text line per row in line order; binary values keep their bytes."""
    df.orderBy("line_no").select(F.col(column).cast("string").alias("value")).write.text(path)


def test_order_csv_files_read_like_stored_lines(spark, odd, scratch_dir):
    stored = spark.read.parquet(f"{odd}/order_lines.parquet")
    write_text(stored, "line", f"{scratch_dir}/orders")
    for keep_quotes in (True, False):
        from_files = order_lines.read_game_orders_csv(spark, f"{scratch_dir}/orders", keep_quotes=keep_quotes)
        by_table = order_lines.read_game_orders(stored, keep_quotes=keep_quotes).drop("line_no")
        assert spark_rows(from_files)[1] == spark_rows(by_table)[1]
