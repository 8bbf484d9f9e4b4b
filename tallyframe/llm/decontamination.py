"""Finds passages of benchmark items in documents, edited copies included."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import Words, mixed, pieces, rolling_hashes, split_words, text_bytes

MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.95
# The walk needs so many words to meet again after an edit.
MIN_ITEM_WORDS = 8
# Shorter items are also cut into one piece more than they may have edits, so one piece stays whole.
PIECED_BELOW = 12
# Items that one pass over the documents searches for.
ITEMS_PER_PASS = 10_000

_SAMPLED_WORDS = 3
# Words between the places of an item at which walks begin.
_STRIDE = 4
_LEAK = "array<struct<item_id:long,first_word:long,edits:int,item_words:int>>"

# Words are compared in lower case and without punctuation.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)]
# Scripts written without spaces, where each character is a word, and punctuation beyond ASCII.
_UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
             r"|[\x{A0}\x{A1}\x{AB}\x{B7}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")


def leaks(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
          min_similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL) -> Column:
    """Array of the benchmark items that a text contains, empty if none.

    An item is contained if a passage differs from it in at most
    ``1 - min_similarity`` of the item's words (inserted, dropped or replaced).
    Each entry has ``item_id``, ``first_word`` (where the passage was found, counted
    in words), ``edits`` and ``item_words``. Items shorter than five words allow no edit
    at the default similarity. In scripts written
    without spaces each character counts as a word. Null texts contain nothing, and
    items without a word are not searched for.

    The items are the query set: they are read in blocks of ITEMS_PER_PASS, and
    every text is searched for each block inside the scan, without a shuffle.
    """
    items = benchmark.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long"), text_column).toLocalIterator()
    found = []
    while block := list(islice(items, ITEMS_PER_PASS)):
        index = LeakIndex(block, min_similarity, recall)
        found.append(F.arrow_udf(index.search, _LEAK)(text))
    return reduce(F.concat, found) if found else F.array().cast(_LEAK)


class LeakIndex:
    """Locality-sensitive index of item-sized word windows.

    A random walk reads a word sequence step by step; the word it stands on decides
    whether it moves on, so after an edit two walks soon read the same words again
    and edit distance becomes Hamming distance between the words read. Each
    table has a walk of its own and a key made of the words read at a few sampled
    steps. Equal windows always have equal keys; the number of tables follows from
    the recall wanted for windows at the limit of similarity. Until two walks meet
    again after an inserted or dropped word they differ, so each item is entered
    under walks from several places: one that begins behind an edit is not disturbed by it.
    """

    def __init__(self, items: list[tuple[int, str]], min_similarity: float, recall: float):
        self.min_similarity = min_similarity
        # The walk reads a word twice on average, so an edit spoils about one step in one.
        kept = min_similarity ** _SAMPLED_WORDS
        n_tables = math.ceil(math.log(1 - recall) / math.log(1 - kept)) if kept < 1 else 1
        words = _words(pa.array([t for _, t in items], pa.string()))
        self.items = [(i, words.hashes[a:b].tolist()) for (i, _), a, b in zip(items, words.bounds, words.bounds[1:])
                      if b > a]
        self.pieces = self._pieces()
        draw = np.random.Generator(np.random.PCG64(7))
        self.tables = []
        for _ in range(n_tables if any(len(item) >= MIN_ITEM_WORDS for _, item in self.items) else 0):
            factor = draw.integers(0, 2**64, dtype=np.uint64) | np.uint64(1)
            early = sorted(draw.choice(5, 2, replace=False).tolist())
            self.tables.append((factor, early, *self._keys(factor, early)))

    def _allowed(self, item: list[int]) -> int:
        return math.floor((1 - self.min_similarity) * len(item) + 1e-9)

    def _pieces(self) -> dict[int, tuple[np.ndarray, list[list[tuple[int, int]]]]]:
        """For each length of piece the sorted hashes of short items' pieces, and the item and place of each."""
        by_length: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, item) in enumerate(self.items):
            if len(item) < PIECED_BELOW:
                limits = np.linspace(0, len(item), self._allowed(item) + 2).astype(int).tolist()
                for a, b in zip(limits, limits[1:]):
                    if a < b:
                        by_length[b - a][int(rolling_hashes(np.array(item[a:b], np.uint64), b - a)[0])].append((number, a))
        return {n: (np.array(sorted(found), np.uint64), [found[key] for key in sorted(found)])
                for n, found in by_length.items()}

    def _keys(self, factor: np.uint64, early: list[int]):
        """Filter on the two early words, and for each window class the full keys and their items."""
        filter_, classes = np.zeros(1 << 20, bool), defaultdict(list)
        for number, (_, item) in enumerate(self.items):
            words = np.array(item, np.uint64)
            for first in _starts(len(words)):
                last = _last_step(len(words) - first)
                place, key = _walk(words, np.array([first]), factor, 0, early)
                filter_[key >> np.uint64(44)] = True
                _, key = _walk(words, place, factor, early[-1] + 1, [last], key)
                classes[last].append((int(key[0]), (number, first)))
        ordered = {last: sorted(keys) for last, keys in classes.items()}
        return filter_, {last: (np.array([k for k, _ in keys], np.uint64), [n for _, n in keys])
                         for last, keys in ordered.items()}

    def search(self, texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, piece in pieces(texts) if self.items else ():
            words = _words(piece)
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for row, start, number in self._candidates(words.hashes, words.bounds) | self._whole_pieces(words.hashes, words.bounds):
                item = self.items[number][1]
                allowed = self._allowed(item)
                a = max(int(words.bounds[row]), start - allowed)
                window = words.hashes[a: min(int(words.bounds[row + 1]), start + len(item) + allowed)].tolist()
                # Each edit changes one word at most, so enough words must be there at all.
                if sum(map(set(window).__contains__, item)) >= len(item) - allowed:
                    edits = passage_edits(item, window)
                    if edits <= allowed:
                        at = (edits, start - int(words.bounds[row]))
                        best[row, number] = min(at, best.get((row, number), at))
            for (row, number), (edits, place) in sorted(best.items()):
                item_id, item = self.items[number]
                found[first + row].append({"item_id": item_id, "first_word": place, "edits": edits,
                                           "item_words": len(item)})
        kind = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("edits", pa.int32()),
                          ("item_words", pa.int32())])
        return pa.array(found, pa.list_(kind))

    def _whole_pieces(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """Texts, window starts and items of which a piece is there unchanged."""
        found = set()
        for n, (keys, entries) in self.pieces.items():
            hashes = rolling_hashes(words, n)
            entry = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            places = np.flatnonzero(keys[entry] == hashes)
            rows = np.searchsorted(bounds, places, "right") - 1
            inside = places + n <= bounds[rows + 1]
            for row, place in zip(rows[inside].tolist(), places[inside].tolist()):
                found.update((row, max(int(bounds[row]), place - first), number) for number, first in entries[entry[place]])
        return found

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """Texts, window starts and items that share a key in some table."""
        found = set()
        for factor, early, filter_, classes in self.tables if len(words) else ():
            place, key = _walk(words, np.arange(len(words)), factor, 0, early)
            near = np.flatnonzero(filter_[key >> np.uint64(44)])
            for last, (keys, entries) in classes.items():
                _, full = _walk(words, place[near], factor, early[-1] + 1, [last], key[near])
                left, right = np.searchsorted(keys, full, "left"), np.searchsorted(keys, full, "right")
                for i in np.flatnonzero(left < right):
                    row = int(np.searchsorted(bounds, near[i], "right")) - 1
                    found.update((row, max(int(bounds[row]), int(near[i]) - first), number)
                                 for number, first in entries[left[i]: right[i]])
        return found


def _words(texts: pa.Array) -> Words:
    """Folded words of each text; characters of scripts written without spaces stand alone."""
    data, _ = text_bytes(texts)
    if len(data) and (data.max() >= 0xE0 or (data == 0xC2).any()):  # the first bytes of what the pattern looks for
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return split_words(texts, _FOLD)


def _starts(n_words: int) -> range:
    """Where the walks over an item begin."""
    return range(0, n_words - MIN_ITEM_WORDS + 1, _STRIDE)


def _last_step(n_words: int) -> int:
    """The last sampled step for windows of about ``n_words``: near their end, rounded to classes."""
    return int(1.25 * MIN_ITEM_WORDS * 1.5 ** math.floor(math.log(n_words / MIN_ITEM_WORDS, 1.5) + 1e-9))


def _walk(words: np.ndarray, place: np.ndarray, factor: np.uint64, step: int, sampled: list[int],
          key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Walk on from ``place`` at ``step`` to the last sampled step; the words read there make the key."""
    key = np.zeros(len(place), np.uint64) if key is None else key
    end = len(words) - 1
    for at in range(step, sampled[-1] + 1):
        read = words[np.minimum(place, end)]
        if at in sampled:
            key = mixed(key + read)
        place = place + ((read * factor >> np.uint64(63 - at % 48)) & np.uint64(1)).astype(np.int64)
    return place, key


def passage_edits(item: list[int], text: list[int]) -> int:
    """Fewest word edits that turn ``item`` into some passage of ``text``.

    Bit-parallel dynamic programming: one bit per word of the item.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for word in text:
        equal = where.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (~(diagonal | up) & full), up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (~(diagonal | right_up) & full), right_up & diagonal
        best = min(best, edits)
    return best
