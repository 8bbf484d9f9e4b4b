"""Ratings that arrived after a rating with a later time.

Arrival order is the stored order: file path, then row position in the file.
A rating is late when some earlier-arriving rating carries a greater time; its
lateness is that greatest earlier time minus its own.

Each file is cut into ranges of a fixed number of rows, whatever splits Spark
reads it in. A window keeps the running maximum inside a range; one row per range
supplies the greatest time and the number of rows in all earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 1_000_000
_RANGE = ["_file", "_range"]


def late_ratings(ratings_scan: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Late ratings with their arrival number, the greatest earlier time and the delay in seconds.

    ``ratings_scan`` must be a direct Parquet scan of the rating log, whose
    hidden ``_metadata`` column gives file path and row position.
    """
    rows = ratings_scan.select(
        "user_id", "movie_id", "rating", "rated_at",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_range", F.floor(F.col("_row") / range_rows))
    earlier = Window.orderBy(*_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*_RANGE).agg(F.max("rated_at").alias("_max"), F.count(F.lit(1)).alias("_rows")).select(
        *_RANGE,
        F.max("_max").over(earlier).alias("_max_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
    )
    in_range = Window.partitionBy(*_RANGE).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("rated_at").over(in_range), "_max_before")
    return (
        rows.join(ranges, _RANGE).withColumn("latest_before", latest)
        .where(F.col("latest_before") > F.col("rated_at"))
        .select(
            (F.col("_rows_before") + F.col("_row") % range_rows + 1).alias("arrival_no"),
            "user_id", "movie_id", "rating", "rated_at", "latest_before",
            (F.col("latest_before") - F.col("rated_at")).alias("seconds_late"),
        )
    )
