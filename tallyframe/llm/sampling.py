"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, chosen by a hash of ``key``.

    The choice depends on the keys only, so a repeated or resumed run picks the same rows.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) < int(share * _STEPS))


def fold_of(id_column: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds`` (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
                    size: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``size`` labelled documents; null texts count as empty.

    Labels are sampled first, so the side that is broadcast has a fixed size and
    the texts are filtered where they are read.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
    chosen = F.broadcast(bounded_sample(known, F.col("labelled_id"), size))
    return docs.select(F.col(id_column).alias("labelled_id"), F.coalesce(text_column, F.lit("")).alias("text")).join(
        chosen, "labelled_id").select("text", "label")
