"""Passages that repeat the same words over and over, and texts without the repetitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import Words, pieces, split_words

# A run repeats its period at least this often and has at least this many words.
MIN_REPEATS = 4
MIN_WORDS = 6

# Every number is a difference of two members modulo _STEP, so of any two places, some
# common distance ahead, both are covered.
_STEP, _COVER = 13, (0, 1, 3, 9)
# Grid points looked at together.
_GRID_ROWS = 1 << 21
_RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def without_repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without repetitions and the ``runs`` found, one row per input row.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch of words
    that repeats its first ``period`` words at least four times over at least six words
    and cannot be extended; ``runs`` lists ``start``, ``length`` and ``period`` by start,
    then period. Of each run only the first ``period`` words stay, unless another run
    covers them; the words that stay are joined by one space. Null and blank texts give an empty
    text without runs. Ids are passed through, missing or repeated ones too.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        _search, f"doc_id long, text string, runs {_RUNS_TYPE}")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column(1)):
            words = split_words(texts)
            runs = runs_of_words(words.hashes, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), _kept_text(words, runs), _as_lists(runs, words.bounds)],
                ["doc_id", "text", "runs"])


def runs_of_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs of several texts at once as rows (start, end, period), sorted; places count over all texts.

    ``words`` holds one number per word, equal for equal words; text i has the words
    bounds[i] to bounds[i + 1]. For every period q, a run of four periods contains four
    neighbouring points of the grid 0, q, 2q, ...; where these agree, the common
    extensions of two neighbours to both sides give the run.
    """
    left, period = (np.concatenate(parts) for parts in zip((np.zeros(0, int),) * 2, *_equal_grid_points(words, bounds)))
    if not len(left):
        return np.zeros((0, 3), np.int64)
    # Only texts with such points are indexed; each ends in a separator of its own.
    texts = np.unique(np.searchsorted(bounds, left, "right") - 1)
    lengths = bounds[texts + 1] - bounds[texts]
    shift = np.cumsum(lengths + 1) - lengths - bounds[texts]
    inside = np.repeat(np.arange(len(texts)), lengths)
    _, names = np.unique(words[np.arange(len(inside)) + np.repeat(bounds[texts] - np.cumsum(lengths) + lengths, lengths)],
                         return_inverse=True)
    joined = np.zeros(len(names) + len(texts) + 1, np.int64)
    joined[np.arange(len(names)) + inside + 1] = names + len(texts) + 1
    joined[np.append(0, np.cumsum(lengths + 1))] = np.arange(len(texts) + 1)
    forward, backward, last = CommonExtensions(joined), CommonExtensions(joined[::-1]), len(joined) - 1

    runs = []
    for first in range(0, len(left), _GRID_ROWS):
        q = period[first: first + _GRID_ROWS]
        moved = shift[np.searchsorted(texts, np.searchsorted(bounds, left[first: first + _GRID_ROWS], "right") - 1)]
        a = left[first: first + _GRID_ROWS] + moved
        start = a - backward.lengths(last - a + 1, last - a - q + 1)
        end = a + q + forward.lengths(a, a + q)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
        runs.append(np.unique(np.stack([start - moved, end - moved, q], 1)[long], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a period give the same stretch; the smallest comes first.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _equal_grid_points(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points of the grids, and their periods, that equal the next three points."""
    lengths = np.diff(bounds)
    periods = lengths // MIN_REPEATS
    ends = np.cumsum(periods)
    total = int(ends[-1]) if len(ends) else 0
    first = 0
    while first < total:
        last = min(total, first + _GRID_ROWS // 8)
        row = np.arange(first, last)
        text = np.searchsorted(ends, row, "right")
        q = row - (ends[text] - periods[text]) + 1
        points = (lengths[text] - 1) // q - 2
        before = np.cumsum(points) - points
        # Small periods have most points: such a stretch of periods is cut again.
        for begin, end in _stretches(points):
            size = points[begin:end]
            grid = np.arange(int(size.sum())) - np.repeat(before[begin:end] - before[begin], size)
            step = np.repeat(q[begin:end], size)
            at = np.repeat(bounds[text[begin:end]], size) + grid * step
            for ahead in (1, 2, 3):
                same = np.flatnonzero(words[at + (ahead - 1) * step] == words[at + ahead * step])
                at, step = at[same], step[same]
            yield at, step
        first = last


def _stretches(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    ends, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + _GRID_ROWS, "right")))
        yield begin, end
        begin = end


class CommonExtensions:
    """Longest common extensions of any two places of a sequence of numbers.

    Suffixes are sorted only where a difference cover samples them. Two places are
    compared number by number until both are sampled, at most 12 steps ahead; from
    there the answer is the smallest common prefix between the two in sorted order, read
    from a sparse table. The sequence must end in a number that occurs once.
    """

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.numbers = np.append(numbers, np.full(2 * _STEP, -1))
        covered = np.zeros(_STEP, bool)
        covered[list(_COVER)] = True
        places = np.arange(n + _STEP)
        self.sampled = places[covered[places % _STEP]]
        ahead = np.arange(_STEP)
        both = covered[(ahead[:, None, None] + ahead) % _STEP] & covered[
            (ahead[:, None, None] + ahead[:, None] + ahead) % _STEP]
        self.to_sample = both.argmax(2)  # by the first place, then by the distance to the second

        # Names of blocks of 1, 2, 4 and 8 numbers everywhere, then of 13, 26, ... at samples.
        blocks, length = [np.unique(self.numbers, return_inverse=True)[1]], 1
        while length < 8:
            blocks.append(_named(blocks[-1], _shifted(blocks[-1], length)))
            length *= 2
        rank = _named(blocks[3], _shifted(blocks[3], _STEP - 8))[self.sampled]
        order_of = np.full(len(self.numbers), -1)
        order_of[self.sampled] = np.arange(len(self.sampled))
        wider, length = [], _STEP
        rank = np.unique(rank, return_inverse=True)[1]
        while True:
            wider.append((length, rank))
            if rank.max(initial=0) + 1 == len(rank) or length > n:
                break
            later = self.sampled + length
            next_rank = np.where(later < n + _STEP, rank[order_of[np.minimum(later, self.sampled[-1])]] + 1, 0)
            rank, length = _named(rank, next_rank), 2 * length
        self.rank = np.zeros(len(self.numbers), np.int64)
        order = np.argsort(rank, kind="stable")
        self.rank[self.sampled[order]] = np.arange(len(order))

        a, b = self.sampled[order[:-1]], self.sampled[order[1:]]
        common = np.zeros(len(a), np.int64)
        for length, names in reversed(wider):
            x, y = a + common, b + common
            inside = np.maximum(x, y) < n + _STEP
            x, y = np.where(inside, x, a), np.where(inside, y, a)
            common += np.where(inside & (names[order_of[x]] == names[order_of[y]]), length, 0)
        for width in (3, 2, 1, 0):
            x, y = np.minimum(a + common, len(self.numbers) - 1), np.minimum(b + common, len(self.numbers) - 1)
            common += np.where(blocks[width][x] == blocks[width][y], 1 << width, 0)
        self.table = [common]
        while 2 << len(self.table) - 1 <= len(common):
            half = 1 << len(self.table) - 1
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from each place a on equal those from b on; a and b differ."""
        steps = self.to_sample[a % _STEP, (b - a) % _STEP]
        common = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for step in range(_STEP):
            going = going[steps[going] > step]
            going = going[self.numbers[a[going] + step] == self.numbers[b[going] + step]]
            common[going] += 1
        synced = np.flatnonzero(common == steps)
        x, y = self.rank[a[synced] + steps[synced]], self.rank[b[synced] + steps[synced]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            mine = np.flatnonzero(level == k)
            row = self.table[k]
            common[synced[mine]] += np.minimum(row[low[mine]], row[high[mine] - (1 << int(k))])
        return common


def _shifted(names: np.ndarray, by: int) -> np.ndarray:
    """The names ``by`` places on; past the end each place counts as the last one."""
    return np.append(names[by:], np.full(by, names[-1]))


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 that order the pairs (a, b)."""
    return np.unique(a.astype(np.int64) * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def _kept_text(words: Words, runs: np.ndarray) -> pa.Array:
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 1], -1)
    stay = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    starts, ends = words.starts[stay], words.ends[stay]
    bounds = np.searchsorted(stay, words.bounds)
    # Each word with one space after it; the space after a text's last word is left out.
    sizes = ends - starts + 1
    sizes[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    offsets = np.append(0, np.cumsum(sizes))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    spaces = offsets[1:][sizes > ends - starts] - 1
    data[spaces] = 32
    text = pa.LargeStringArray.from_buffers(len(words.bounds) - 1, pa.py_buffer(offsets[bounds]), pa.py_buffer(data))
    return text.cast(pa.string())


def _as_lists(runs: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = np.searchsorted(runs[:, 0], bounds)
    start = runs[:, 0] - bounds[np.searchsorted(bounds, runs[:, 0], "right") - 1]
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                      ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)
