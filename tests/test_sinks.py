"""Written files hold exactly the expected lines, in order across part files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ratings as R
from tallyframe.sinks import csv as csv_sink
from tallyframe.sinks import text as text_sink
from tallyframe.schemas import T
from tests.small_tables import rating_log


def file_lines(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


@pytest.fixture
def many_parts(spark):
    """Keep every shuffle partition, so small results still span several part files."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def many_movies(spark, n=500):
    rows = [(u, m, 3, m) for m in range(1, n + 1) for u in range(m % 4 + 1)]
    return rating_log(spark, rows)


def test_key_value_lines_in_order_across_parts(spark, scratch_dir, many_parts):
    report = R.movie_report(many_movies(spark)).repartition(8).orderBy("movie_id")
    text_sink.write_key_value_text(report, f"{scratch_dir}/kv")
    lines = file_lines(f"{scratch_dir}/kv")
    assert len(glob.glob(f"{scratch_dir}/kv/part-*")) > 1
    assert lines[0] == '"MovieID:    1"\t"   2 ratings."'
    assert lines[-1] == '"MovieID:  500"\t"   1 ratings."'
    assert len(lines) == 500
    back = text_sink.read_lines(spark, f"{scratch_dir}/kv").orderBy("line_order").collect()
    assert [r.line for r in back] == lines and [r.line_order for r in back] == list(range(1, 501))


def test_key_value_lines_escape_json(spark, scratch_dir):
    rows = spark.createDataFrame([('say "hi"', 5), ("tab\there", 6)], "key string, value bigint")
    text_sink.write_key_value_text(rows.orderBy("value"), f"{scratch_dir}/kv")
    assert file_lines(f"{scratch_dir}/kv") == ['"say \\"hi\\""\t5', '"tab\\there"\t6']


def test_csv_has_one_header_and_keeps_spaces(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(3, "  padded  "), (1, "a,b"), (2, 'say "x"'), (None, None)], "movie_id bigint, note string"
    ).repartition(4)
    path = f"{scratch_dir}/csv"
    csv_sink.write_csv(rows, path, [("movie_id", F.asc_nulls_first)])
    assert file_lines(path) == ["movie_id,note", ",", '1,"a,b"', '2,"say ""x"""', "3,  padded  "]
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("note", T.StringType())])
    back = csv_sink.read_csv(spark, path, schema).orderBy("line_order").collect()
    assert [(r.movie_id, r.note) for r in back] == [(None, None), (1, "a,b"), (2, 'say "x"'), (3, "  padded  ")]


def test_csv_counts_round_trip_and_rerun_replaces(spark, scratch_dir, many_parts):
    path = f"{scratch_dir}/counts"
    counts = R.rating_counts(many_movies(spark)).withColumnRenamed("rating_count", "ratingcount")
    csv_sink.write_csv(counts, path, [("ratingcount", F.desc), ("movie_id", F.asc_nulls_first)])
    lines = file_lines(path)
    assert lines[0] == "movie_id,ratingcount" and lines.count("movie_id,ratingcount") == 1
    assert lines[1] == "3,4" and len(lines) == 501
    assert len(glob.glob(f"{path}/part-*")) > 1
    csv_sink.write_csv(counts.where("movie_id <= 3"), path, [("movie_id", F.asc_nulls_first)])
    assert file_lines(path) == ["movie_id,ratingcount", "1,2", "2,3", "3,4"]


def test_tuple_lines(spark, scratch_dir):
    rows = spark.createDataFrame([(None, '"Holland"', 3), ('"Kiel"', '"Holland"', 0)],
                                 "location string, target string, order_count bigint")
    text_sink.write_tuple_text(rows.orderBy(F.asc_nulls_first("location")), f"{scratch_dir}/t")
    assert file_lines(f"{scratch_dir}/t") == ['(,"Holland",3)', '("Kiel","Holland",0)']


def test_read_lines_numbers_a_file_split_many_ways(spark, scratch_dir):
    # Made-up lines of varied length in one file, read as many small splits.
    path = f"{scratch_dir}/one"
    lines = [f"line {i} " + "x" * (i % 37) for i in range(5000)]
    os.makedirs(path)
    with open(f"{path}/part-00000.txt", "w", encoding="ascii") as handle:
        handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        frame = spark.read.text(path)
        assert frame.rdd.getNumPartitions() > 10
        back = text_sink.read_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_order, r.line) for r in back) == [(i + 1, t) for i, t in enumerate(lines)]
