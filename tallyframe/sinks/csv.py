"""CSV output with a single header line and untouched spaces.

Spark's CSV writer repeats the header in every part file and trims leading and
trailing spaces by default. Here each row is rendered with ``to_csv`` (spaces
kept; fields with commas or quotes are quoted, quotes inside doubled; null is an empty field), the
header is one more row sorted before all data, and the lines are written as
text, so the folder holds exactly one header line, first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.ordering import with_read_order

_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "escape": '"'}


def write_csv(rows: DataFrame, path: str, order: list[tuple[str, Callable[[str], Column]]],
              columns: list[str] | None = None) -> None:
    """Write ``columns`` of ``rows`` as CSV with one header line, rows sorted by ``order``.

    ``order`` lists (column, direction) pairs such as ``("movie_id", F.asc_nulls_first)``;
    the header sorts before every data row.
    """
    names = columns or rows.columns
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = rows.select(
        F.lit(1).alias("_section"),
        F.to_csv(F.struct(*[F.col(c) for c in names]), _CSV_OPTIONS).alias("value"),
        *[F.col(c).alias(k) for (c, _), k in zip(order, keys)],
    )
    header = rows.sparkSession.range(1).select(
        F.lit(0).alias("_section"),
        F.lit(",".join(names)).alias("value"),
        *[F.lit(None).cast(keyed.schema[k].dataType).alias(k) for k in keys],
    )
    sort_keys = [F.col("_section")] + [direction(k) for (_, direction), k in zip(order, keys)]
    keyed.unionByName(header).orderBy(*sort_keys).select("value").write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Data rows of a folder written by :func:`write_csv`, with ``line_order`` from 1.

    The first line is the header and is checked against the schema's names.
    """
    lines = with_read_order(spark.read.text(path), "line_order")
    expected = ",".join(schema.names)
    checked = lines.where(
        (F.col("line_order") > 1)
        | F.when(F.col("value") == expected, F.lit(False)).otherwise(
            F.raise_error(F.lit(f"CSV header differs from {expected}"))
        )
    )
    record = F.from_csv(F.col("value"), schema.simpleString(), {"nullValue": "", "escape": '"'})
    return checked.select((F.col("line_order") - 1).alias("line_order"), record.alias("_r")).select(
        "line_order", "_r.*"
    )
