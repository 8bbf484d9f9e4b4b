"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, exact_dedup, html_text, language_id, packing, quality, simhash, substring_dedup, suffix_dedup, toxicity, warc
from tallyframe.llm.sampling import fold_of
from tallyframe.session import shared_folder
from tallyframe.sources.tables import load_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that start earlier in the corpus."""
    kept = substring_dedup.deduplicated(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur more than once."""
    kept = suffix_dedup.deduplicated(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_dedup.content_groups(load_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among the documents linked to it."""
    return simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_pieces(load_table(spark, data_dir, "documents"), token_ranks())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = decontamination.leaks(F.col("text"), load_table(spark, data_dir, "benchmark"))
    return load_table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("leak")).select(
        "doc_id", "leak.*")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages by a model that learned from four of five folds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(fold_of("doc_id", 5) != 0))
    return docs.select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), language_id.language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in a new shared folder and list the records read back."""
    folder = shared_folder(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(load_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"), "digest_valid")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return load_table(spark, data_dir, "pages").select(
        "page_id", "url", html_text.extracted(F.col("html")).alias("text"),
    ).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a model that learned from two of three folds of the labelled documents."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold_of("doc_id", 3) != 1))
    return docs.select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a model that learned from four of five folds of the labelled documents."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(fold_of("doc_id", 5) != 0))
    return docs.select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
