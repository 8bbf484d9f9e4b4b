"""Web archives read back as written, and main texts of hand-made pages."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from tallyframe.llm.html_text import extracted, main_text
from tallyframe.llm.warc import page_number, read_archives, warc_member, warc_records, write_archives

PAGES = [
    (5, "http://a.example/ä b", "<p>" + "long enough " * 20), (2, None, "<p>" + "long enough " * 20),
    (9, "http://c.example", "<p>" + "long enough " * 20), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "", ""),
    (7, "u", "\r\n\r\n\0 é " * 50_000), (None, "u", "no id"),
]


def test_archives_return_every_page(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = f"{scratch_dir}/archives"
    write_archives(pages, folder)
    got = {r.id: r for r in read_archives(spark, folder).select(
        page_number("record_id").alias("id"), page_number("refers_to").alias("first"), "*").collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page_id in (5, 9):
            assert (row.record_type, row["first"], row.payload) == ("revisit", 2, None)
        else:
            assert (row.record_type, row["first"], row.digest_valid, bytes(row.payload)) == ("response", None, True, payload)


def test_archives_are_ordinary_gzip(spark, scratch_dir):
    folder = Path(scratch_dir) / "archives"
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), str(folder))
    (archive,) = folder.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == len(PAGES)


def test_damaged_archives_are_noticed():
    member = warc_member(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_records(memoryview(member[:-9])))
    (record,) = warc_records(memoryview(warc_member(1, "u", b"payload", "00", None) + b"\0"))
    assert record["digest_valid"] is False


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0


SENTENCE = "The river rose in the night and the bridge was closed for a week. "
PARTS = """<nav><ul><li><a href=x>Home</a><li><a href=y>All the news of today and of yesterday</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for you.</div>{main}
<aside>Read more about other rivers here.</aside><div id="comments"><p>What a long comment this is, said a reader of it.</p></div>
<form><label>Mail</label><input><button>Go</button></form><script>var a = "<p>";</script><footer>&copy; a site</footer>"""


def _page(main):
    return f"<!DOCTYPE html><html><head><title>T</title></head><body>{PARTS.format(main=main)}</body></html>"


@pytest.mark.parametrize("main, text", [
    (f"<article><header><h1>Flood &amp; bridge</h1></header><p>{SENTENCE}</p><p>{SENTENCE}<b>Bold<br>line</b></article>",
     f"Flood & bridge {SENTENCE}{SENTENCE}Bold line"),
    (f"<div class=wrap><div class=story><h2>Flood</h2><p>{SENTENCE * 3}<p>{SENTENCE * 2}</div></div>",
     f"Flood {SENTENCE * 5}".strip()),
    ("<article><p>un<i>brok</i>en\n  words</article>", "unbroken words"),
    ("", ""),
])
def test_main_text_leaves_out_the_rest(main, text):
    assert main_text(_page(main)) == text


STORY = f"<h2>Flood</h2><p>{SENTENCE * 6}</p><p>{SENTENCE * 5}</p>"
STORY_TEXT = f"Flood {SENTENCE * 11}".strip()


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><meta charset=utf-8><body><div>{STORY}</div></body></html>",
    f"<html><head><title>T</title><style>p {{}}</style><div>{STORY}</div></html>",
    _page(f"<form action=x><input type=hidden><div>{STORY}</div></form>"),
    _page(f'<div class="content-sidebar-wrap"><div>{STORY}</div><div class="sidebar"><p>Other rivers</p></div></div>'),
    _page(f'<div class="layout has-sidebar"><form id=f><article>{STORY}</article></form></div>'),
    _page(f'<article>{STORY}</article><div class="comments-area">'
          + f'<article class="comment-body"><p>{SENTENCE * 9}</p></article>' * 3 + "</div>"),
])
def test_elements_around_the_article_do_not_hide_it(page):
    assert main_text(page) == STORY_TEXT


LINKS = "".join(f"<li><a href=/{i}>Part {i} of the series</a>" for i in range(12))


@pytest.mark.parametrize("main, text", [
    (f"<article>{STORY}</article><article>{STORY}</article>", f"{STORY_TEXT} {STORY_TEXT}"),
    (f"<div><article>{STORY}</article></div><div><article><p>{SENTENCE * 4}</p></article></div>", f"{STORY_TEXT} {SENTENCE * 4}".strip()),
    (f"<main><ul>{LINKS}</ul><div>{STORY}</div></main>", STORY_TEXT),
    (f"<main>{STORY}<ul>{LINKS}</ul></main>", STORY_TEXT),
    (f"<div><ul>{LINKS}</ul><div>{STORY}</div></div>", STORY_TEXT),
    (f"<article><div>{STORY}</div><p>By <a href=x>A. Writer</a></p></article>", f"{STORY_TEXT} By A. Writer"),
    (f"<main><article>{STORY}</article></main><div><p>Sunny today.</p></div>", STORY_TEXT),
])
def test_density_decides_and_article_tags_only_help(main, text):
    assert main_text(_page(main)) == text


def test_pages_without_markup_or_with_very_deep_markup(spark):
    pages = [(1, None), (2, ""), (3, "plain text"), (4, "<div>" * 3000 + "deep down"), (5, "<p>a &lt; b < c &unknown; <")]
    rows = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", extracted(rows.html).alias("text")).collect()}
    assert got == {1: "", 2: "", 3: "plain text", 4: "deep down", 5: "a < b < c &unknown; <"}
