"""Dense row numbers that follow the order rows were read in, without a global sort.

Each file split is read by one task, front to back, so within a split the value
of ``monotonically_increasing_id`` grows with the line position. Numbering a
split therefore needs only the number of rows in the splits before it, which a
small aggregate over (file, split start) gives. Rows are numbered from one saved
copy of the scan, so a later run that cuts the files differently changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed

_BLOCK_COLS = ["_file", "_block"]


def with_read_order(df: DataFrame, name: str = "line_order") -> DataFrame:
    """Add a 1-based number giving each row's position in (file path, offset) order.

    ``df`` must come straight from a file scan (text or Parquet) so that the
    hidden ``_metadata`` column is available and no shuffle sits in between.
    """
    tagged = checkpointed(
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_block", F.col("_metadata.file_block_start"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    blocks = tagged.groupBy(*_BLOCK_COLS).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.orderBy(*_BLOCK_COLS).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (
        # One row per split read (a million for 128 TB), so it can go to every task.
        tagged.join(F.broadcast(offsets), _BLOCK_COLS)
        .withColumn(name, F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1)
        .drop("_file", "_block", "_pos", "_first", "_offset", "_rows")
    )
