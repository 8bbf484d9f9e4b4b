"""Toxicity of texts from a lexicon learned on labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import labelled_sample
from tallyframe.session import checkpointed

# Labelled documents that the lexicon is learned from.
TRAINING_DOCUMENTS = 20_000
WINDOW_WORDS = 40
# Part of its weight that a term keeps inside a quotation or report.
QUOTED_WEIGHT = 0.25

_PREFIX_LETTERS = (4, 12)
_CACHED_WORDS = 200_000
# Share of toxic texts assumed to hold some misspelled form of a given term.
_MISSPELLED = 0.005
# Words that a quotation may span; a mark without a partner so near quotes nothing.
_QUOTATION_WORDS = 60
_QUOTE = re.compile(r"(\")|([“”„])|([«»])")
_REPORTED = frozenset(
    "said says called calls wrote writes quoted quote reported reads word term phrase slur "
    "sagte nannte schrieb zitierte wort begriff dit appelé écrit cité mot terme dijo llamó escribió citó palabra".split())


class Term(NamedTuple):
    """A lexicon entry: a whole word, or the beginning that a family of words shares."""

    text: str
    whole: bool


class ToxicityModel(NamedTuple):
    terms: list[Term]
    weights: dict[tuple[int, int], float]  # by term number and edits
    prior: float  # log odds of a toxic text


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Finds the lexicon term within a few edits of a word, reading the word once.

    The Levenshtein automata of all terms run together over the lexicon's trie. A
    state is the set of trie nodes that can be reached with their edits; states
    and the steps between them are made when first needed and kept.
    """

    def __init__(self, terms: Iterable[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[tuple[int, bool, int]]] = [[]]
        self.budget = [0]
        for number, (text, whole) in enumerate(terms):
            node, edits = 0, allowed_edits(text)
            self.budget[0] = max(self.budget[0], edits)
            for letter in text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], edits)
            self.ends[node].append((number, whole, edits))
        self.letters = {letter for node in self.children for letter in node}
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({0: 0})

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(reached)
        for node in todo:
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.budget[child] and edits < reached.get(child, 9):
                    reached[child] = edits
                    todo.append(child)
        return frozenset(reached.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, edits in state:
            nexts = [(node, edits + 1)]  # a letter too many
            nexts += [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in nexts:
                if cost <= self.budget[to] and cost < reached.get(to, 9):
                    reached[to] = cost
        return self._closed(reached)

    def match(self, word: str) -> tuple[int, int] | None:
        """Number of the closest term and its edits."""
        state, best = self.start, None
        for place, letter in enumerate(word, 1):
            letter = letter if letter in self.letters else ""
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                break
            for node, edits in state:
                for number, whole, allowed in self.ends[node]:
                    if edits <= allowed and (not whole or place == len(word)) and (best is None or (edits, number) < best):
                        best = (edits, number)
            if best and not best[0]:
                break
        return best and (best[1], best[0])


class _Hits(dict):
    """Lexicon hit by word as written, for words seen so far up to a fixed number."""

    def __init__(self, terms: list[Term]):
        self.automaton = LexiconAutomaton(terms)

    def __missing__(self, word: str) -> tuple[int, int] | None:
        hit = self.automaton.match(_bare(word))
        if len(self) < _CACHED_WORDS:
            self[word] = hit
        return hit


def _bare(word: str) -> str:
    """The word without what is not a letter at its two ends."""
    a, b = 0, len(word)
    while a < b and not word[a].isalpha():
        a += 1
    while b > a and not word[b - 1].isalpha():
        b -= 1
    return word[a:b]


def _told(words: list[str]) -> bytearray:
    """For each word 1 if it stands in a quotation or just behind a word of reporting, else 0.

    A quotation lies between two marks of one kind: one before a word and one behind a word.
    """
    told, opened = bytearray(len(words)), {}
    for i, word in enumerate(words):
        if word in _REPORTED:
            for at in range(i + 1, min(i + 5, len(words))):
                told[at] = 1
        if word.isalnum():
            continue
        for mark in _QUOTE.finditer(word):
            before, after = (any(map(str.isalnum, part)) for part in (word[:mark.start()], word[mark.end():]))
            first = opened.get(mark.lastindex)
            if first is not None and i - first <= _QUOTATION_WORDS and (before or not after):
                told[first: i + 1] = b"\1" * (i + 1 - first)
                del opened[mark.lastindex]
            elif after or not before:
                opened[mark.lastindex] = i
    return told


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
        training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample of the labelled texts (label 1: toxic).

    Candidates are words and word beginnings found almost only in toxic texts, often
    enough to rule out chance among all candidates. From them the lexicon takes, again
    and again, the term that explains most toxic texts not yet explained, so words
    that merely repeat with copies of one text stay out. Misspelled forms get a
    weight of their own: one that clean texts contain as well counts little.
    """
    sample = checkpointed(
        labelled_sample(docs, labels, id_column, text_column, label_column, training_documents)
        .select("text", (F.col("label") == 1).alias("toxic")))
    n_toxic, n_clean = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel([], {}, -math.inf if not n_toxic else 0.0)
    terms = _lexicon(sample, n_toxic, n_clean)
    found = sample.mapInArrow(lambda batches: _sample_hits(batches, terms), "toxic boolean, term int, edits int")
    counts = {(r.term, r.edits, r.toxic): r["count"] for r in found.groupBy("term", "edits", "toxic").count().collect()}
    weights = {}
    for number, term in enumerate(terms):
        for edits in range(allowed_edits(term.text) + 1):
            in_toxic = counts.get((number, edits, True), 0) / n_toxic + (_MISSPELLED if edits else 0)
            in_clean = (counts.get((number, edits, False), 0) + 0.5) / n_clean
            weights[number, edits] = max(0.0, math.log(max(in_toxic, 1e-9) / in_clean))
    return ToxicityModel(terms, weights, math.log(n_toxic / n_clean))


def _lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> list[Term]:
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    words = sample.select(word, "toxic").groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_clean"))
    low, high = _PREFIX_LETTERS
    beginnings = F.when(F.length("word") >= low, F.transform(
        F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high))),
        lambda n: F.struct(F.substring("word", F.lit(1), n).alias("text"), F.lit(False).alias("whole"))))
    whole = F.array(F.struct(F.col("word").alias("text"), F.lit(True).alias("whole")))
    stems = words.where("word <> ''").select(
        F.explode(F.concat(whole, F.coalesce(beginnings, F.array().cast("array<struct<text:string,whole:boolean>>")))).alias("term"),
        "in_toxic", "in_clean").groupBy("term").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    # Seen so often in toxic texts alone by chance less than once in a hundred samples.
    n_candidates = 1e6
    needed = math.log(n_candidates * 100) / -math.log(n_toxic / (n_toxic + n_clean) + 1e-9)
    pure = stems.where((F.col("in_toxic") >= needed) & (F.col("in_clean") <= 0.02 * F.col("in_toxic")))
    terms = [Term(*r.term) for r in pure.select("term").collect()]
    holders: dict[Term, set[int]] = defaultdict(set)
    texts = sample.where("toxic").mapInArrow(lambda batches: _holders(batches, terms), "terms array<int>").collect()
    for i, row in enumerate(texts):
        for number in row.terms:
            holders[terms[number]].add(i)
    chosen = []
    while holders:
        # Of terms that explain the same texts, take the longest and prefer whole words.
        best = max(holders, key=lambda t: (len(holders[t]), len(t.text), t.whole, t.text))
        explained = holders.pop(best)
        if len(explained) < max(2, needed / 4):
            break
        chosen.append(best)
        holders = {t: left for t, texts_ in holders.items() if (left := texts_ - explained)}
    return chosen


def _holders(batches: Iterator[pa.RecordBatch], terms: list[Term]) -> Iterator[pa.RecordBatch]:
    """Numbers of the terms that each text holds exactly."""
    numbers = {term: i for i, term in enumerate(terms)}
    for batch in batches:
        found = []
        for text in batch.column(0).to_pylist():
            held = set()
            for word in set(re.split(r"[\W\d_]+", text.lower())):
                keys = [Term(word, True), *(Term(word[:n], False) for n in range(_PREFIX_LETTERS[0], len(word) + 1))]
                held.update(numbers[k] for k in keys if k in numbers)
            found.append(sorted(held))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["terms"])


def _sample_hits(batches: Iterator[pa.RecordBatch], terms: list[Term]) -> Iterator[pa.RecordBatch]:
    hits = _Hits(terms)
    for batch in batches:
        rows = [(toxic, *hit) for text, toxic in zip(*(c.to_pylist() for c in batch.columns))
                for hit in {hits[w] for w in set(text.lower().split())} if hit]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.bool_(), pa.int32(), pa.int32()))], ["toxic", "term", "edits"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; texts without a hit, empty and null ones get the lowest."""
    hits = []

    def score(texts: pa.Array) -> pa.Array:
        if not hits:
            hits.append(_Hits(model.terms))
        return pa.array([text_score(t.as_py() or "", hits[0], model) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)


def text_score(text: str, hits: _Hits, model: ToxicityModel) -> float:
    """Evidence of the worst window: each term counts once, less where it is only quoted."""
    words = text.lower().split()
    best = 0.0
    if any(map(hits.__getitem__, set(words))):
        found, told = [], _told(words)
        for i, word in enumerate(words):
            hit = hits[word]
            if hit and (weight := model.weights.get(hit, 0.0)):
                found.append((i, hit[0], weight * (QUOTED_WEIGHT if told[i] else 1.0)))
        first = 0
        inside: Counter = Counter()
        for i, number, weight in found:
            while found[first][0] <= i - WINDOW_WORDS:
                inside[found[first][1:]] -= 1
                first += 1
            inside[number, weight] += 1
            strongest: dict[int, float] = {}
            for (term, value), count in inside.items():
                if count:
                    strongest[term] = max(value, strongest.get(term, 0.0))
            best = max(best, sum(strongest.values()))
    return 1 / (1 + math.exp(min(700.0, -(model.prior + best))))
