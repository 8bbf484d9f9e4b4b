"""CSV quoting and line ends, and jobs that leave each other's results alone."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import drop_trailing_cr
from tallyframe.plans import genres, orders, ratings
from tallyframe.sinks import csv as csv_sink
from tallyframe.sinks import text as text_sink
from tallyframe.sources.order_lines import read_game_orders, read_game_orders_csv

# Made-up order lines: doubled quotes, a backslash before a closing quote, a comma inside quotes.
QUOTED = ['"p ""q"" r","back\\","next",a,,"","x,y","1","7"', '"1","2","MOVE",x,y,z,1,"",3']
WANTED = [("p \"q\" r", "back\\", "next", "a", None, "", "x,y", "1", "7"), ("1", "2", "MOVE", "x", "y", "z", "1", "", "3")]


def test_quoted_fields_from_lines_and_files(spark, scratch_dir):
    stored = spark.createDataFrame(list(enumerate(QUOTED)), "line_no long, line string")
    got = read_game_orders(stored, keep_quotes=False).orderBy("line_no").drop("line_no").collect()
    assert [tuple(r) for r in got] == WANTED
    Path(scratch_dir, "orders.csv").write_text("\n".join(QUOTED) + "\n")
    assert [tuple(r) for r in read_game_orders_csv(spark, scratch_dir, keep_quotes=False).collect()] == WANTED


def test_only_one_carriage_return_is_dropped(spark):
    texts = ["a\r\r", "a\r\u0085", "a\r", "a", "\r\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, t string").orderBy("n")
    assert [r.t for r in rows.select(drop_trailing_cr(F.col("t")).alias("t")).collect()] == ["a\r", "a\r\u0085", "a", "a", "\r\n"]


def test_csv_quotes_are_doubled_and_read_back(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 'say "hi", \\ '), (2, None), (3, " x")], "id long, note string")
    csv_sink.write_csv(rows, f"{scratch_dir}/csv", [("id", F.asc)])
    text = "".join(p.read_text() for p in sorted(Path(scratch_dir, "csv").glob("part-*")))
    assert text == 'id,note\n1,"say ""hi"", \\ "\n2,\n3, x\n'
    back = csv_sink.read_csv(spark, f"{scratch_dir}/csv", rows.schema).orderBy("line_order").drop("line_order")
    assert back.collect() == rows.collect()


def test_lines_read_back_after_the_split_size_changes(spark, scratch_dir):
    text_sink.write_lines(spark.range(5000).select(F.format_string("line %d", "id").alias("value")).coalesce(1), f"{scratch_dir}/t")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        back = text_sink.read_lines(spark, f"{scratch_dir}/t")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        got = back.orderBy("line_order").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == [(i + 1, f"line {i}") for i in range(5000)]


@pytest.mark.parametrize("job", [
    ratings.upsert_latest_ratings, ratings.write_key_value_text, ratings.write_csv, orders.write_tuple_text,
     ratings.movie_counts_by_id_csv,
    genres.genre_totals_wide_csv,
])
def test_a_second_data_folder_leaves_the_first_result_readable(spark, sf001, odd, job):
    first = job(spark, sf001)
    rows = first.count()
    spark.range(3).createOrReplaceTempView("movie_ratings")
    job(spark, odd).count()
    assert first.count() == rows
    assert spark.table("movie_ratings").count() == 3
