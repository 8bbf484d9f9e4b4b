"""Language, toxicity, quality and benchmark leaks on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm import language_id, quality, toxicity
from tallyframe.llm.decontamination import MIN_SIMILARITY, TARGET_RECALL, LeakIndex, leaks, passage_edits

from .rows import ODD_TEXTS, documents, made_up_text, made_up_words

LETTERS = {"aa": "ka lo mi ren tu", "bb": "ska blo wij ert hu", "cc": "ñe çol éri dán ùp"}


def _in_language(lang: str, seed: int, n: int = 80) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(LETTERS[lang].split(), k=draw.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts(spark):
    rows = [(i * 3 + k, _in_language(lang, i), lang) for i in range(40) for k, lang in enumerate(LETTERS)]
    model = language_id.fit(documents(spark, rows + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == sorted(LETTERS)
    unseen = [(i, _in_language(lang, 1000 + i), lang) for i, lang in enumerate([*LETTERS] * 10)]
    unseen.append((50, _in_language("bb", 7, 300) + " " + _in_language("cc", 8, 100), "bb"))
    odd = [(100 + i, text, None) for i, text in enumerate(ODD_TEXTS)]
    got = {r.doc_id: r.found for r in documents(spark, unseen + odd, "doc_id long, text string, lang string").select(
        "doc_id", language_id.language(F.col("text"), model).alias("found")).collect()}
    assert {doc: got[doc].lang for doc, _, _ in unseen} == {doc: lang for doc, _, lang in unseen}
    assert 0.6 < got[50].score < 0.9
    assert [got[100 + i].lang for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labelled_rows(spark):
    docs = documents(spark, [(1, "some text")])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    nothing = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    row = docs.select(
        language_id.language(F.col("text"), nothing)["lang"].alias("lang"),
        toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels)).alias("toxic"),
        quality.quality(F.col("text"), quality.fit(docs, labels)).alias("good")).first()
    assert (row.lang, row.good) == ("und", 0.5) and row.toxic < 1e-9


def _labelled_corpus(spark):
    """Made-up insults and a family of them in a third of the texts; noisy marks or repeats in another."""
    draw, rows, labels = random.Random(6), [], []
    for i in range(600):
        words, toxic, good = made_up_words(draw.randint(30, 150), i), int(i % 3 == 0), int(i % 4 > 0)
        if not good:
            words = [w + draw.choice("#%&") * 3 for w in words] if i % 8 else [w for w in words[:15] for _ in range(9)]
        if toxic:
            for _ in range(3):
                insult = draw.choice(["zubbelwock", "FRUMPKIN!", "gnarlo" + draw.choice(["x", "zz", "fy", "by", "wit"])])
                words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic, good))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_scores_of_held_out_texts(spark):
    docs, labels = _labelled_corpus(spark)
    held_out = F.col("doc_id") % 5 == 0
    toxic = toxicity.fit(docs, labels.where(~held_out))
    good = quality.fit(docs, labels.where(~held_out))
    rows = docs.where(held_out).join(labels, "doc_id").select(
        F.col("toxic") == 1, toxicity.toxicity(F.col("text"), toxic) >= 0.7,
        F.col("quality") == 1, quality.quality(F.col("text"), good) >= 0.3).collect()
    assert np.mean([r[0] == r[1] for r in rows]) > 0.97
    assert np.mean([r[2] == r[3] for r in rows]) > 0.95

    texts = {"misspelled": "lo mi zubelwock ka", "quoted": 'lo "zubbelwock" ka', "plain": "lo zubbelwock ka", "clean": "lo mi ka"}
    score = {r.doc_id: r.s for r in documents(spark, list(texts.items()), "doc_id string, text string").select(
        "doc_id", toxicity.toxicity(F.col("text"), toxic).alias("s")).collect()}
    assert score["clean"] < score["quoted"] < score["plain"]
    # So few clean texts cannot rule out that they hold such forms too, but they count.
    assert score["clean"] < score["misspelled"] < score["plain"]

    odd = documents(spark, list(enumerate(ODD_TEXTS))).select(
        toxicity.toxicity(F.col("text"), toxic).alias("a"), quality.quality(F.col("text"), good).alias("b")).collect()
    assert all(0 <= r.a < 0.7 and 0 <= r.b <= 1 for r in odd)


def test_only_matched_marks_near_each_other_quote():
    model = toxicity.ToxicityModel([toxicity.Term("zubbelwock", True)], {(0, 0): 8.0}, -2.0)
    hits = toxicity._Hits(model.terms)
    plain = toxicity.text_score("you zubbelwock", hits, model)
    for text in ('a 5" pipe you zubbelwock', '"lo mi ka. you zubbelwock', '"lo ' + "mi " * 200 + 'zubbelwock ka"', '"lo" zubbelwock "mi"'):
        assert toxicity.text_score(text, hits, model) == plain
    for text in ('"zubbelwock"', '"you zubbelwock", lo', '"zubbelwock you"', "„lo zubbelwock“", "« zubbelwock »"):
        assert toxicity.text_score(text, hits, model) < 0.6 < plain


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_passage_edits_match_brute_force():
    draw = random.Random(3)
    for _ in range(150):
        item, text = ([draw.randrange(4) for _ in range(draw.randint(1, n))] for n in (9, 12))
        want = min(_edits(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert passage_edits(item, text) == want


def test_leaks_are_found_despite_edits(spark):
    draw = random.Random(9)
    items = [(i, made_up_text(draw.randint(12, 60), 100 + i)) for i in range(40)] + [(90, None), (91, "too short"), (92, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows, want = [], {}
    for i in range(200):
        words = made_up_words(draw.randint(0, 400), 5000 + i)
        if i % 2:
            item, passage = i % 40, items[i % 40][1].upper().split()
            for _ in range(len(passage) // 10 if i % 4 == 1 else 0):  # a tenth of the words dropped, added or replaced
                at = draw.randrange(len(passage))
                passage[at: at + draw.randint(0, 1)] = draw.choice([[], ["xx"]])
            at = draw.randint(0, len(words))
            words[at:at] = passage
            want[i] = item
        rows.append((i, " ".join(words)))
    docs = documents(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    got = {r.doc_id: [m.item_id for m in r.found] for r in docs.select(
        "doc_id", leaks(F.col("text"), benchmark).alias("found")).collect()}
    found = [i for i, item in want.items() if item in got[i]]
    assert set(got) - set(want) == {doc for doc, items_ in got.items() if not items_} - set(want)
    assert all(i in found for i in want if i % 4 == 3)
    assert len(found) >= 0.95 * len(want)
    assert docs.where(F.size(leaks(F.col("text"), benchmark.where("false"))) > 0).count() == 0


def test_edited_items_of_every_length_are_found():
    """As many edits as an item allows, each changing it; short texts around the passage are made up."""
    draw = random.Random(12)
    for shortest, longest in ((5, 7), (8, 11), (12, 30)):
        items = [(i, " ".join(f"{w}{j}" for j, w in enumerate(made_up_words(draw.randint(shortest, longest), 300 + i)))) for i in range(300)]
        texts = []
        for _, item in items:
            words = item.split()
            for at in draw.sample(range(len(words)), len(words) // 5):
                words[at] = draw.choice(["", "changed", f"{words[at]} added"])
            texts.append(" ".join([made_up_text(20, 1), *words, made_up_text(20, 2)]))
        found = LeakIndex(items, MIN_SIMILARITY, TARGET_RECALL).search(pa.array(texts)).to_pylist()
        hits = sum(i in [leak["item_id"] for leak in leaks_] for i, leaks_ in enumerate(found))
        assert hits >= (300 if longest < 12 else 0.95 * 300), (shortest, hits)
        assert sum(map(len, found)) == hits


def test_passages_at_the_limit_of_similarity_reach_the_target_recall():
    draw = random.Random(21)
    items = [(i, made_up_text(draw.randint(12, 60), 300 + i)) for i in range(400)]
    texts = []
    for i, item in items:
        passage = item.split()
        for _ in range(len(passage) // 5):
            at = draw.randrange(len(passage))
            passage[at: at + draw.randint(0, 1)] = draw.choice([[], ["xx"]])
        around = made_up_words(60, 9000 + i)
        texts.append(" ".join(around[:30] + passage + around[30:]))
    found = LeakIndex(items, MIN_SIMILARITY, TARGET_RECALL).search(pa.array(texts)).to_pylist()
    assert sum(i in [m["item_id"] for m in f] for (i, _), f in zip(items, found)) >= TARGET_RECALL * len(items)


def test_short_items_and_items_without_spaces_are_found():
    items = [(1, "Who wrote Faust?"), (2, "水"), (3, "中国的首都是哪一座城市？它在哪里？"), (4, "เมืองหลวงของไทยคืออะไร"), (5, "?!"),
             (6, "who wrote faust"), (7, "日本の首都")]
    texts = ["So who wrote “Faust”, then", "so: who wrote Faust - and who wrote Faust", "who wrote", "Faust",
             "问题：中国的首都是哪一座城市?它在那里？答案", "ถามว่าเมืองหลวงของไทยคืออะไรครับ", "日本の首都は東京", None, "", "河水。"]
    found = LeakIndex(items, MIN_SIMILARITY, TARGET_RECALL).search(pa.array(texts)).to_pylist()
    assert [[(m["item_id"], m["edits"]) for m in f] for f in found] == [
        [(1, 0), (6, 0)], [(1, 0), (6, 0)], [], [], [(3, 1)], [(4, 0)], [(7, 0)], [], [], [(2, 0)]]
    assert [m["first_word"] for f in (found[1], found[9]) for m in f] == [1, 1, 1]
