"""The chained corpus stages on small tables with missing labels, repeated rows and missing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

from .rows import ODD_TEXTS, made_up_text


@pytest.fixture
def packed_ids(spark, scratch_dir):
    """Runs all stages over ``(doc_id, text, lang)`` rows and lists the id of each packed document."""
    def run(rows):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(
            f"{scratch_dir}/documents.parquet")
        spark.createDataFrame([(1, made_up_text(20, 900))], "item_id long, text string").write.parquet(
            f"{scratch_dir}/benchmark.parquet")
        packed = corpus_pipeline.run(spark, scratch_dir).where("start = 0").select("doc_id").collect()
        return sorted((r.doc_id for r in packed), key=lambda i: (i is None, i))
    return run


def test_documents_without_language_labels_are_kept(packed_ids):
    rows = [(i, made_up_text(40, i), None) for i in range(5)] + [(10 + i, text, None) for i, text in enumerate(ODD_TEXTS)]
    assert packed_ids([*rows, (30, "河水在夜里上涨", None)]) == [0, 1, 2, 3, 4, 14, 15, 16, 30]


def test_one_row_of_each_group_of_copies_is_kept(packed_ids):
    text = [made_up_text(400, i) for i in range(6)]
    rows = [(1, text[0]), (1, text[0]), (None, text[1]), (None, text[1]), (2, text[2]), (3, text[2]), (3, text[3]),
            (4, text[4]), (5, text[4] + " end"), (5, text[5]), (5, text[5] + " end"), (None, text[5])]
    assert packed_ids([(doc, words, "aa") for doc, words in rows]) == [1, 2, 3, 4, 5, None]
