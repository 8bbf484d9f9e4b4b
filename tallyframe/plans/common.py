"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import checkpointed, shared_folder, source_tag
from tallyframe.sources.tables import load_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]


def output_folder(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> str:
    """The job's output folder: ``out_dir`` if given, else one below the shared
    location, of its own for each data folder."""
    return out_dir or shared_folder(spark, "outputs", job, source_tag(data_dir))


def computed_once(df: DataFrame) -> DataFrame:
    """Materialise a result in the shared checkpoint folder so that writing it and
    returning it do not compute it twice; partitioning and row order are kept."""
    return checkpointed(df)
