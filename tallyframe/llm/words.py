"""Words of whole texts as numpy arrays.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
The functions take texts as Arrow arrays, in pieces of bounded size, so that the
arrays built beside the text stay small however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Text bytes handled at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODES = _random.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of several texts in text order."""

    hashes: np.ndarray  # uint64, equal for equal words
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # text i holds words bounds[i] to bounds[i + 1]
    data: np.ndarray  # the bytes of all texts


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_BASE, PIECE_BYTES + 1)
_INVERSE_POWERS = powers(_INVERSE_BASE, PIECE_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` of about ``size`` bytes each, with the first row of each."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words of an array of word hashes."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    short = len(words) <= PIECE_BYTES
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * (_POWERS if short else powers(_BASE, len(words)))[: len(words)], out=sums[1:])
    back = _INVERSE_POWERS if short else powers(_INVERSE_BASE, len(words))
    return mixed((sums[n:] - sums[:-n]) * back[: len(words) - n + 1])


def split_words(texts: pa.Array, fold: np.ndarray | None = None, hashed: bool = True) -> Words:
    """Words of each text; ``fold`` maps each byte to another one before they are cut.

    Without ``hashed`` the hashes are left out.
    """
    data, offsets = text_bytes(texts)
    data = data if fold is None else fold[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), data)
    space = _IS_SPACE[data]
    opens, closes = np.empty(len(data), bool), np.empty(len(data), bool)
    opens[0], closes[-1] = True, True
    opens[1:], closes[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner], closes[inner - 1] = True, True
    starts, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    hashes = _hashed(data, starts, ends) if hashed else np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, from running sums over at most PIECE_BYTES."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, "right")))
        begin, n = starts[first], ends[last - 1] - starts[first]
        by_place = _POWERS if n <= PIECE_BYTES else powers(_BASE, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[begin: begin + n]] * by_place[:n], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        back = _INVERSE_POWERS if n <= PIECE_BYTES else powers(_INVERSE_BASE, n)
        out[first:last] = (sums[b] - sums[a]) * back[a]
        first = last
    return mixed(out)


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which any stretch is hashed: ``mixed((sums[end] - sums[start]) * back[start])``."""
    short = len(data) <= PIECE_BYTES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * (_POWERS if short else powers(_BASE, len(data)))[: len(data)], out=sums[1:])
    return sums, _INVERSE_POWERS if short else powers(_INVERSE_BASE, len(data) + 1)
