"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, data_dir)``, works on every document its
predecessor kept, and returns the documents that stay with all their columns;
the last one returns the packed pieces. The first stage gives each row a ``row_key`` of
its own, by which copies are removed: ids may repeat or be missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, exact_dedup, language_id, packing, simhash
from tallyframe.llm.queries import token_ranks
from tallyframe.session import shared_folder
from tallyframe.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter.

    Without any labelled document no language is known, and only those texts go. Each row
    gets its ``row_key``, which is fixed once the result is written.
    """
    model = language_id.fit(docs)
    if model.languages:
        known = language_id.language(F.col("text"), model)["lang"] != language_id.UNDETERMINED
    else:
        known = F.col("text").rlike(r"\p{L}")
    return docs.where(known).withColumn("row_key", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of rows with equal text, keep one with the smallest id."""
    copies = exact_dedup.content_groups(docs, key_column="row_key").where("not kept").select("row_key")
    return docs.join(copies, "row_key", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row with the smallest id."""
    copies = simhash.near_duplicate_groups(docs, key_column="row_key").where("not kept").select("row_key")
    return docs.join(copies, "row_key", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return docs.where(F.size(decontamination.leaks(F.col("text"), load_table(spark, data_dir, "benchmark"))) == 0)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.packed_pieces(docs, token_ranks())


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder; each stage's table is written and read again."""
    folder = shared_folder(spark, "corpus", uuid.uuid4().hex)
    docs = load_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage{number}"
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
