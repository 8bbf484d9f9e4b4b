"""Packs tokenised documents into sequences of fixed length with little padding."""

from __future__ import annotations

import base64
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# The vocabulary's one special token; its name in a text stands for its id.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
# Token ids of so many different words are kept in each Python worker.
CACHED_WORDS = 400_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def packed_pieces(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                  sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of ``sequence_tokens``.

    A document is its text's tokens (byte-level BPE of the rank file at
    ``ranks_path``; SPECIAL_TOKEN in a text is the one id SPECIAL_ID) and one
    closing id 0; null and empty texts are that id alone. A longer document is cut
    into full sequences and a remainder. Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed once each.

    Only the histogram of piece lengths, at most ``sequence_tokens`` numbers,
    reaches the driver, where shortest-pack-first packing turns it into patterns.
    Pieces find their place by their rank among the pieces of the same length: the
    rank inside their task plus the number in earlier tasks.
    """
    spark = docs.sparkSession
    pieces = checkpointed(
        docs.select(F.col(id_column).cast("long").alias("doc_id"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
        .mapInArrow(lambda batches: _cut(batches, ranks_path, sequence_tokens),
                    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, place long"))
    counts = checkpointed(pieces.groupBy("length", "part").count())
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        pack_histogram(histogram, sequence_tokens),
        "length long, first_rank long, ranks long, first_sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # A length has few slots: each pattern adds at most one for each of its lengths.
    by_length = slots.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "ranks", "first_sequence", "offset"))).alias("slots"))
    slot = F.element_at(F.filter("slots", lambda s: s.first_rank <= F.col("rank")), -1)
    return (
        ranked.join(F.broadcast(by_length), "length").withColumn("slot", slot)
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                (F.col("slot.first_sequence") + F.col("rank") - F.col("slot.first_rank")).alias("sequence_id"),
                F.col("slot.offset").alias("offset"))
    )


def pack_histogram(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first packing of ``{length: number of pieces}``.

    Lengths are placed from the longest to the shortest, each into the packs with
    the most room left (the shortest packs); all packs with the same lengths are
    one pattern with a count, so the work depends on the number of lengths only.
    Returns slots: ``length``, first rank and number of ranks placed there, the
    sequence of the first of them, and the offset in the sequence.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=None)
            pattern, count = open_packs[room].pop() if room else ((), left)
            used = min(left, count)
            if used < count:
                open_packs[room].append((pattern, count - used))
            open_packs[(room or sequence_tokens) - length].append(((*pattern, length), used))
            left -= used
    slots, next_rank, sequence = [], Counter(), 0
    for pattern, count in chain.from_iterable(open_packs.values()):
        offset = 0
        for length in pattern:
            slots.append((length, next_rank[length], count, sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return slots


class _UnevenSpace(Exception):
    """A space does not stand alone between two other characters."""


class _WordTokens(dict):
    """Token ids by word with the space before it; fills itself up to a fixed size."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnevenSpace
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS and len(word) < 40:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_tokens(ranks_path: str) -> _WordTokens:
    with open(ranks_path, "rb") as f:
        return _WordTokens(f.read())


def token_ids(text: str, words: _WordTokens) -> np.ndarray:
    """The ids of a whole text; what stands between special tokens is encoded by itself."""
    first, *rest = text.split(SPECIAL_TOKEN)
    ids = _ordinary_ids(first, words)
    if rest:
        special = np.array([SPECIAL_ID], "<u4")
        ids = np.concatenate([ids, *chain.from_iterable((special, _ordinary_ids(part, words)) for part in rest)])
    return ids


def _ordinary_ids(text: str, words: _WordTokens) -> np.ndarray:
    """The ids of a text without special tokens.

    No token reaches over a single space between two other characters except
    as its first character, so such a text is the sum of its words.
    """
    first, *rest = text.split(" ")
    if first and not first[-1].isspace():
        try:
            return np.fromiter(chain(words.encode(first), chain.from_iterable(map(words.__getitem__, rest))), "<u4")
        except _UnevenSpace:
            pass
    return np.array(words.encode(text), "<u4")


def _cut(batches: Iterator[pa.RecordBatch], ranks_path: str, size: int) -> Iterator[pa.RecordBatch]:
    words, part, placed = _word_tokens(ranks_path), TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(token_ids(text.as_py(), words), np.uint32(END_OF_DOCUMENT)).astype("<u4")
            for start in range(0, len(ids), size):
                piece = ids[start: start + size]
                rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, placed[len(piece)]))
                placed[len(piece)] += 1
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if n == "part" else pa.int64()) for n, c in zip(names, columns)], names)
