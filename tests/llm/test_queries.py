"""Every value that the corpus queries derive from their operators: digests, folds and thresholds."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from tallyframe.llm import queries

from .rows import ODD_TEXTS, made_up_text

SHARED = made_up_text(60, 7)
TEXTS = [*ODD_TEXTS, f"{SHARED} one", f"two {SHARED}", f"two  {SHARED}", made_up_text(40, 8)]
HTML = [None, "<p>short</p>", "<p>short</p>", *[f"<html><body><p>{made_up_text(50, 9)} é</p></body></html>"] * 3]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS, 1)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    pages = [(i, f"http://example.org/{i}", html) for i, html in enumerate(HTML, 1)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_repeated_passages_digest_the_kept_words(spark, corpus):
    seen, expected = set(), {}
    for doc, text in enumerate(TEXTS, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i: i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc] = len(words), len(gone), sha256(kept.encode())
    got = queries.repeated_passages(spark, corpus).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected and len(got) == len(expected)


def test_exact_duplicates_digest_the_normalised_text(spark, corpus):
    plain = {doc: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc, text in enumerate(TEXTS, 1)}
    got = queries.exact_duplicates(spark, corpus).collect()
    expected = {}
    for doc, text in plain.items():
        group = [d for d, other in plain.items() if other == text]
        expected[doc] = group[0], len(group), doc == group[0], sha256(text.encode())
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected


def test_archived_pages_refer_to_the_first_equal_page(spark, corpus):
    got = {r.page_id: r for r in queries.archived_pages(spark, corpus).collect()}
    assert sorted(got) == list(range(1, len(HTML) + 1))
    for page, html in enumerate(HTML, 1):
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), sha256(payload))
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 4) if page > 4 else ("response", None))


def test_page_texts_count_code_points(spark, corpus):
    got = {r.page_id: r for r in queries.page_texts(spark, corpus).collect()}
    assert got[1].text == "" and got[4].text == f"{made_up_text(50, 9)} é"
    assert all(r.n_chars == len(r.text) and r.url == f"http://example.org/{page}" for page, r in got.items())


@pytest.mark.parametrize("query, folds, held_out, limit", [
    (queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3), (queries.languages, 5, 0, None)])
def test_scores_state_their_fold_and_threshold(spark, query, folds, held_out, limit):
    from tests.conftest import data_root

    data = str(data_root() / "sf0.001")
    got = query(spark, data).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect())
    for row in got:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        assert 0 <= row.score <= 1
        assert limit is None or row.predicted == int(row.score >= limit)
