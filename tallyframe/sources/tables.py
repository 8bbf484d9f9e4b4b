"""Typed Parquet tables and SQL names for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.schemas import GAME_ORDERS_SCHEMA, RATINGS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


_STREAM_SCHEMAS = {"ratings": RATINGS_SCHEMA, "game_orders": GAME_ORDERS_SCHEMA}


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """New files of table ``name`` below ``data_dir`` as a stream.

    Every ``<name>.parquet`` in the folder or any subfolder, however deep, is part of
    the table, whether it is one file or a folder of part files. New rows arrive as
    new part files or as new subfolders (for example one per delivery). Files and
    folders whose names begin with ``_`` or ``.`` count as unfinished and are not read.
    ``max_files`` limits the new files per batch; files of other tables below the folder
    are not opened, but count towards it, so they cost batches without rows.
    """
    reader = (
        spark.readStream.schema(_STREAM_SCHEMAS[name])
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The condition on the path selects files before any is opened.
    return reader.parquet(data_dir).where(F.col("_metadata.file_path").rlike(rf"/{name}\.parquet(/|$)"))


# SQL names under which SQL queries address these inputs.
SQL_NAMES = {"ratings": "movie_ratings", "movies": "movie_names", "genres": "genres"}


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Bind each input to its SQL name and report how many rows each name returns.

    Re-registering replaces the previous binding. Spark resolves view names
    without regard to case, so ``MOVIE_RATINGS`` answers as well.
    """
    counts = []
    for role, df in tables.items():
        name = SQL_NAMES.get(role, role)
        df.createOrReplaceTempView(name)
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result
